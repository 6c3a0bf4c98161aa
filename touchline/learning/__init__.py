"""Machine learning models trained on historical match results."""
