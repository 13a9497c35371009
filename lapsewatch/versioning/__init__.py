"""Versioned CSV deliveries: parsing, content-addressed storage and version diffs."""
