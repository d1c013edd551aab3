"""End-to-end jobs: the pipeline object and the runnable queries."""
