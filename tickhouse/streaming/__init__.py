"""Structured Streaming jobs: topic to Bronze, Silver, Gold, and continuous alerting."""
