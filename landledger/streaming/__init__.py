"""Structured Streaming queries: listing rows, current detail records, new links and standing-search alerts."""
