"""Reusable relational operators: guards, upserts, type-2 history, ordered neighbours and time bands."""
