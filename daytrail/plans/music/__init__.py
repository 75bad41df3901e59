"""Music: raw plays and artists, the plays and artist history tables, and listening reports."""
