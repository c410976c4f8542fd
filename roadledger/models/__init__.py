"""Prediction, imputation and forecasting models trained on earlier years."""
