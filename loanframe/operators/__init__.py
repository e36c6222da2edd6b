"""Reusable operators: per-entity aggregates, joins, fitted statistics, encoders,
exact ranking, folds, ROC evaluation and model training."""
