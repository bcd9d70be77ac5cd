"""Reports on player ownership and co-ownership."""
