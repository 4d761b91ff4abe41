"""Readers for the input tables, record layouts and settlement text files."""
