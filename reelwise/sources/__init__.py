"""Readers for input tables, CSV files and documents; storage for output and intermediate tables."""
