"""Composite jobs: preparation, training and selection, batch evaluation, the daily run."""
