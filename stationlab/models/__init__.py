"""Precipitation regression: splits, fitting, scoring and evaluation."""
