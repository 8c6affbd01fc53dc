"""Reusable DataFrame operators that tolerate heavy key skew in very large tables."""
