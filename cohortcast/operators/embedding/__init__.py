"""Dimensionality reduction operators."""
