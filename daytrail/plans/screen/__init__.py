"""Phone and desktop screen time pipeline: landing, two silver tables, and summaries."""
