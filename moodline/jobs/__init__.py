"""Batch jobs that read from storage, transform the data and publish the results."""
