"""Batch jobs that load data from the source bucket into the warehouse."""
