"""Ticket-level comparison of the amounts calculated by the two systems."""
