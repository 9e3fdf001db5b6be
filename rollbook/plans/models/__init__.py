"""Jobs that train models on the history tables."""
