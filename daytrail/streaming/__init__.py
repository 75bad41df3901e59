"""Structured Streaming jobs that update the lake as new feed files arrive.

``start_*`` functions return running queries. ``stream_*`` functions run those queries over a feed directory
until all available data is processed, and return the stored results.
"""
