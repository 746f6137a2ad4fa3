"""Model training and inspection of saved models."""
