"""Row-level operators of the load: upsert, cursor, lineage, checks and anomaly scores."""
