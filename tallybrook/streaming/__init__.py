"""Lifecycle, state management and changelog publishing for Structured Streaming jobs."""
