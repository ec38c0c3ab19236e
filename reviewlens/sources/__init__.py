"""Readers and writers for input tables, raw JSON and CSV, output tables and databases."""
