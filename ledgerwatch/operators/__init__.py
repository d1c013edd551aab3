"""DataFrame -> DataFrame operators of the anomaly pipeline."""
