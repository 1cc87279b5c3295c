"""Table sources and result storage."""
