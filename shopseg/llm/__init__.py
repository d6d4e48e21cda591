"""Preparing text corpora for training: tokens, filters, duplicates and packing."""
