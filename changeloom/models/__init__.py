"""Models trained on editing behaviour."""
