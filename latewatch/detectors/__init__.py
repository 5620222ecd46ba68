"""Delay anomaly detectors and tools for tuning them."""
