"""Idempotent sinks: reruns, replays and interrupted writes neither lose nor duplicate rows."""
