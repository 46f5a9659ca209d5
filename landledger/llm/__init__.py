"""Preparing text for training language models: filtering, de-duplication, mixing, tokenizing and vector search.

Each module holds one operator on DataFrames; ``jobs`` applies them to a
folder of tables. Nothing outside this package imports it.
"""
