"""Structured Streaming jobs over landed capture archives and reply logs."""
