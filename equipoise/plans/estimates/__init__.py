"""Approximate analytics: sketches, hash-based searches, fitted models and forecasts."""
