"""Delay models: features, encoding, estimators and model storage."""
