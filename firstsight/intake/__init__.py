"""Row count reconciliation, profiling and archiving for ingested events."""
