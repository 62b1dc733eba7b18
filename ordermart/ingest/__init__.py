"""Batch ingestion into the raw layer: CSV deliveries, database replication and change log merges."""
