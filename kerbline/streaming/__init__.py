"""Structured Streaming jobs for incoming trip files.

Trips can arrive weeks late and some timestamps are off by years, so no watermark is used: it would
drop late rows, and one bad timestamp would close every open hourly window. State is still bounded
because it is keyed by zone and calendar hour or day, never by trip.

Each job stores its checkpoint next to its output and restarts without data loss or duplicates.
Without an ``interval`` it processes the available data and stops; with one it keeps running.
"""
