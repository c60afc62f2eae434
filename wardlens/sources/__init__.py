"""Readers for input tables and writers for results and intermediate data."""
