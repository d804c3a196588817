"""Reusable DataFrame operators, independent of storage layout and specific jobs."""
