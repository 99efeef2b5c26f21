"""Feature ranking and selection."""
