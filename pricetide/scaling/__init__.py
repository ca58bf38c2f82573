"""Utilities that preserve parallelism under heavy key skew."""
