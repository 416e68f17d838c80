"""Structured Streaming versions of the live consumers.

Sources are broker records (Kafka, or offline a folder of files with Kafka's
columns) and landed ticker snapshot files. The consumers keep the ticks they have read as a
log by day, from which a restarted query continues exactly where the previous run stopped.
"""
