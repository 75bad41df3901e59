"""GPS points: landing, the silver table, the geocode cache, and movement reports."""
