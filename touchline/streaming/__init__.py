"""Structured Streaming loads: results files arriving in a landing folder."""
