"""Data lake layers, indicator marts and reports for a monthly household health survey."""

__version__ = "0.1.0"
