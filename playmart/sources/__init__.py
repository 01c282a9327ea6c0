"""The I/O layer: feeds, table folders and the warehouse."""
