"""Readers and writers: landed candle files, the Parquet candle lake, exchange pages,
broker records and ticker snapshots."""
