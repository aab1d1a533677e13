"""Structured Streaming jobs that keep page tables and statistics current."""
