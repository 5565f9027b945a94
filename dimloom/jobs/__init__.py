"""Batch jobs that read feeds as DataFrames and write to the dimension store."""
