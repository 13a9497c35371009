"""Training data preparation, churn model training and tuning, run logging and scoring."""
