"""Service orchestration: the startup run and continuous operation."""
