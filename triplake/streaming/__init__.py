"""Structured Streaming jobs that keep results current as trip rows and landed lines arrive."""
