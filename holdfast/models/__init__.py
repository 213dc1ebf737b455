"""Classifier training, tuning, validation, calibration and scoring."""
