"""Code host activity: raw events and repository statistics, data quality checks, and the silver events table."""
