"""Training, scoring, saving and explaining churn models."""
