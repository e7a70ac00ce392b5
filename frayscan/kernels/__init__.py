"""NumPy and byte-level helpers that run inside Spark tasks, one Arrow batch at a time."""
