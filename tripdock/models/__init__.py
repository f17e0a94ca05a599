"""Machine learning models trained on stored trip data."""
