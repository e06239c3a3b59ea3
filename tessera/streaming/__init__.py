"""The loads run as Structured Streaming jobs."""
