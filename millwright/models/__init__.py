"""Failure classifiers: fitting, tuning, saving, loading and scoring."""
