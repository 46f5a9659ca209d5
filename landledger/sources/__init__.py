"""Readers and writers: page tables and the page archive, saved searches, code dictionaries and exported feeds."""
