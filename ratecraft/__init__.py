"""ratecraft: clean tabular data and measure how a binary outcome varies across segments, on Spark."""

__version__ = "0.1.0"
