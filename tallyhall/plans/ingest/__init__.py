"""Jobs that ingest messages and button presses and update the warehouse tables."""
