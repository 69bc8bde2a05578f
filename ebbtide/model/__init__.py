"""Training, tuning and explainability for the churn model (MLlib gradient-boosted trees)."""
