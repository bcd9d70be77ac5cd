"""Reports on player performance."""
