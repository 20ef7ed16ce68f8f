"""Structured Streaming jobs that keep written tables current as staged rows arrive."""
