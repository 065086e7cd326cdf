"""Reusable DataFrame operators: interval sweeps, measures, Type 2 replay,
data-quality checks and browsing."""
