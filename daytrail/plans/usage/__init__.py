"""Desktop usage logs: daily per-app rollups, backfill of missed reports, and activity metrics."""
