"""Models trained on historical data. Each is trained on data before a cutoff and evaluated on data after it."""
