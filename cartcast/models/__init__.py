"""Training, tuning, persisting, scoring and explaining purchase models."""
