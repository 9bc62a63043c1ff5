"""Jobs that build and maintain stored warehouse tables."""
