"""Structured Streaming jobs.

Each ``start_*`` function takes a session and ``LiveSettings`` and returns the running query. A companion
function, named after the output, replays an archived feed through the same job and returns the published rows.
"""
