"""Batch jobs composed from operators, and their output tables."""
