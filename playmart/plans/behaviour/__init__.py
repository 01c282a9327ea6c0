"""Reports on how listeners use the service."""
