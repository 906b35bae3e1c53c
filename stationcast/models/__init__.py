"""Forecasting models, fitted over all series together."""
