"""Training, evaluation, tuning, persistence and scoring of churn classifiers."""
