"""Tablewright turns raw tabular files into reports and fitted models on stock Spark."""

__version__ = "0.1.0"
