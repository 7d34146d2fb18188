"""cosecha: Spark jobs for weekly customs export records of fresh and processed produce.

The package lands raw weekly batches, formats them into a typed fact table, curates product
codes, builds per-product daily price and volume series, detects calendar seasonality,
decomposes the series into trend and seasonal regressors and backtests forecasting models.
Every operator takes and returns a Spark DataFrame holding all products at once.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
