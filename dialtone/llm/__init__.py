"""Preparing text corpora for training language models: cleaning, de-duplication, scoring, encoding and packing."""
