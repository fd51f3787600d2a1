"""Column expressions and small NumPy helpers that run inside Spark tasks."""
