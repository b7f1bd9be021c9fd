"""Readers: the landed feed, the API page log and the check configuration."""
