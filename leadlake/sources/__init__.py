"""Data sources and sinks: API pages, CSV shards, stored tables and databases."""
