"""DataFrame -> DataFrame operators: dedup, layers, profiles, drift, metrics, store."""
