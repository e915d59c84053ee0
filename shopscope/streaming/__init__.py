"""Structured Streaming jobs over invoice lines arriving as files in a landing folder."""
