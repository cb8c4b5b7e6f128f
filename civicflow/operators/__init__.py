"""DataFrame-to-DataFrame operators: cleaning, loads, quality, history, dedup, search, analytics."""
