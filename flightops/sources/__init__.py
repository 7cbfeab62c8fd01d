"""Readers and writers for the flight tables and result files."""
