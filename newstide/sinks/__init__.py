"""Sinks for raw feeds, merged tables and published results."""
