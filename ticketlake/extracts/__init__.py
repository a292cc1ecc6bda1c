"""Analyst extracts built from the generic reshaping operators and column functions."""
