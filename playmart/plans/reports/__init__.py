"""Reports on listening activity."""
