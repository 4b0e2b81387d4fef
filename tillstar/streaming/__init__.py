"""Structured Streaming loads: landing sales files and the store change feed."""
