"""Day-ahead electricity price forecasting for many bidding zones, as Spark jobs."""

__version__ = "0.1.0"
