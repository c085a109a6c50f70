"""Structured Streaming jobs for the order topic. All can be safely restarted at any point."""
