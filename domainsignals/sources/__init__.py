"""Readers for the feed, the status store, recorded responses and evidence tables."""
