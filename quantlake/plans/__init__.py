"""Runnable jobs: each takes a SparkSession and the folder holding the landed tables
(``candle_csv``, ``ohlcv_pages``, ``tick_messages``, ``ticker_polls``,
``subscriptions``, ``consumer_commits``, one Parquet table each) and returns the
job's result as a DataFrame."""
