"""Readers and writers for input tables, incoming CSV files and published results."""
