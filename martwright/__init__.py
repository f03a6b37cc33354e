"""Turn raw tables into tested, analysis-ready ones with Spark."""

__version__ = "0.1.0"
