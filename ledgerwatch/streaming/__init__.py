"""Streaming jobs: ledger views kept current while deliveries arrive."""
