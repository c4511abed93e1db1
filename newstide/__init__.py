"""Newstide: loading, analysing and publishing world-news event feeds with Spark."""
