"""Turn user event logs and app lists into features, models and predictions with Spark."""

__version__ = "0.1.0"
