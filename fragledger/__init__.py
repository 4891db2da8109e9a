"""PySpark kill-feed analytics that computes player and clan statistics from chat messages."""

__version__ = "0.1.0"
