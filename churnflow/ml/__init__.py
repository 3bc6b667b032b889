"""Preprocessing stages, model fitting and tuning, bundles."""
