"""Structured Streaming operators and restartable sinks."""
