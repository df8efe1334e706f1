"""Reusable DataFrame operators: survivor selection, keyed lookups and table profiles."""
