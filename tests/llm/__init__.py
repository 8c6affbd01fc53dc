"""Tests for the operators that prepare a text corpus for training."""
