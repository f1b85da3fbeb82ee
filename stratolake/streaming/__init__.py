"""Structured Streaming jobs over landings and fetch attempts."""
