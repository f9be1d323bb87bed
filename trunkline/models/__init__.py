"""Prediction and clustering models trained on the operational tables."""
