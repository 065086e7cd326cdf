"""Structured Streaming intakes of the inbox folders."""
