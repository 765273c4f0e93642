"""Recurrent trajectory classifiers: training, scoring and evaluation."""
