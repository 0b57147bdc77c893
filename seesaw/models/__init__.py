"""Classifier training, validation, tuning, explainability and persistence."""
