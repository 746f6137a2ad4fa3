"""Training, saving and applying the forecasting models."""
