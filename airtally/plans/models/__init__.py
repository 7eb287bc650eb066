"""Models trained on usage data. Each is evaluated on records dated after its training data."""
