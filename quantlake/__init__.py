"""quantlake: market-data analytics on Spark.

Batch jobs turn landed one-minute candles into a Parquet lake partitioned by coin and
year and compute daily statistics, yearly extremes, return anomalies and pairwise
correlations for every coin at once. Tick jobs decode exchange ticker messages, keep
200-tick moving-average buy/sell signals, the latest-price board and cross-provider
price gaps, in batch and as Structured Streaming queries with checkpointed state.

Every function takes and returns DataFrames (or starts streaming queries); nothing is
collected to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
