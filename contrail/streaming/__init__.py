"""Structured Streaming jobs over the completed-flight message topic and landed loads."""
