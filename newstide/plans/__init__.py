"""Analyses, each exposed as a DataFrame transformation and as a named query over a data directory."""
