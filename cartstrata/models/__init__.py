"""Demand forecasting and purchase prediction models, each evaluated against a baseline."""
