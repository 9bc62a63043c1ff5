"""Readers for warehouse tables and message feeds."""
