"""Structured Streaming jobs for arriving telemetry and landing files."""
