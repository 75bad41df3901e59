"""Cross-domain reports on daily user activity and data quality."""
