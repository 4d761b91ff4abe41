"""Comparison of HOT files, the fixed-width sales reports sent to airlines."""
