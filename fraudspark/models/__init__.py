"""Classifiers and anomaly detectors: fitting, scoring, saving and loading."""
