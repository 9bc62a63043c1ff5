"""Statistics and capacity models from the archived host feed."""
