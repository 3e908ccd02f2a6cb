"""Building blocks for Structured Streaming jobs."""
