"""Column-level building blocks: time keys, exact statistics, ticker JSON and text."""
