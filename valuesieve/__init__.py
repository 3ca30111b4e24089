"""Market-wide company fundamentals, share prices and value screens on Spark."""

__version__ = "0.1.0"
