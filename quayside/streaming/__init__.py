"""Structured Streaming jobs. Each processes all available data exactly once, then stops."""
