"""Sketch-based queries for cases where exact aggregation is too expensive."""
