"""Approximate aggregations using fixed-size sketches."""
