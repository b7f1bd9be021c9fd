"""Structured Streaming: keep the requests table current from landed load files."""
