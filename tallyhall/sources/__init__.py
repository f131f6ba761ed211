"""Table definitions, readers for exported tables and feeds, and warehouse storage."""
