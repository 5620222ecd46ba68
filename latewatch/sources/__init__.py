"""Read, parse and validate input data."""
