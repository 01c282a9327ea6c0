"""Machine learning models trained on listening history."""
