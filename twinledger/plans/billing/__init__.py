"""Reconciliation of billing statistics between the two systems."""
