"""Readers for fetched listing pages and for the stored tables."""
