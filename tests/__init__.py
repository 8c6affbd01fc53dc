"""Tests for the leadlake library."""
