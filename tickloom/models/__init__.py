"""Models trained on the tick table, with distributed feature engineering and training."""
