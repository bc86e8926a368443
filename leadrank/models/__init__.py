"""Classifier training, scoring, persistence and cross-validation on Spark."""
