"""Idempotent batch jobs that read DataFrames or stored tables and write to a `Store`."""
