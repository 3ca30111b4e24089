"""Models fitted on market-wide data."""
