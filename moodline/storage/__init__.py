"""Parquet output storage that tolerates failed runs, replayed batches and executor loss.

This package never overwrites or deletes a caller-supplied location.
"""
