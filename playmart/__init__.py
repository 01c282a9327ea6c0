"""A music-listening warehouse on Spark that loads JSON feeds into a star schema for reporting."""

__version__ = "0.2.0"
