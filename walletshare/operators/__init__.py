"""Reusable relational operators: survivor selection,
top-1 per group, profiling aggregates, bag differences and check reports."""
