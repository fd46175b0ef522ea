"""Batch jobs. Each takes paths, composes operators, writes its results and is safe to rerun."""
