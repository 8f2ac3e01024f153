"""Prediction, forecasting, clustering and recommendation models trained on the marketplace tables."""
