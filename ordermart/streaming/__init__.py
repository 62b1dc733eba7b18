"""Structured Streaming jobs for the replication logs. Each run processes all available data and then stops."""
