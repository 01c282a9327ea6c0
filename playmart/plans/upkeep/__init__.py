"""Maintenance jobs that clean or incrementally update stored tables without a full rebuild."""
