"""Revenue assurance: revenue leakage, overbilling and fraud detection."""
