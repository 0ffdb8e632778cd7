"""Loaders for the raw line tables and writers for reports and tables."""
