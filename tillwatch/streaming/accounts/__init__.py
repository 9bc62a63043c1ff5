"""Streaming jobs for the login and sign-up feeds."""
