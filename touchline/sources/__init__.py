"""Readers for the raw match feed and the hand-uploaded CSV text."""
