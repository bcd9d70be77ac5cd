"""Reports on mini-league membership and standings."""
