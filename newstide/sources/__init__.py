"""Readers for the stored feeds, the feed index, the downloads and the region lookup table."""
