"""Models trained on the click history."""
