"""Batch jobs that chain operators, validate the results and write them to storage."""
