"""Preparing text corpora for training language models: filters, near-duplicates, mixing, tokens."""
