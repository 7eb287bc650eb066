"""Analytics on the contact graph built from voice and SMS records."""
