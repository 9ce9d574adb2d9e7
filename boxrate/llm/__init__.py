"""Operators that prepare text corpora, web archives and embeddings for model training."""
