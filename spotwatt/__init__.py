"""Day-ahead electricity price forecasting on Spark, from market feeds to served predictions."""

__version__ = "0.1.0"
