"""Similarity and clustering of artists and listeners."""
