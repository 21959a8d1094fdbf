"""Readers and writers for the violation feed, result tables and camera data."""
