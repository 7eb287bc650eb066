"""Lookup table maintenance: subscriber extracts and proposed tariffs."""
