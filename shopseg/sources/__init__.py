"""Readers and writers: sales history, delivered CSV lines, embeddings, segments, model tables."""
