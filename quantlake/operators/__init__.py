"""DataFrame-to-DataFrame operators. Each handles every coin (or market) and year in one
plan; a single coin or year is just a filter on the input."""
