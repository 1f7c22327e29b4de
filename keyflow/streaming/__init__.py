"""Structured Streaming operators, sinks and snapshot stores."""
