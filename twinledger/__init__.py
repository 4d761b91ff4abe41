"""Reconcile the output of an airline settlement system with that of its replacement, on Spark."""

from twinledger.scope import Scope

__all__ = ["Scope"]
