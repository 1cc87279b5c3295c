"""Structured Streaming jobs that check data as it arrives."""
