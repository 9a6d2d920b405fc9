"""Operators that prepare text corpora, web pages and embeddings for language-model training."""
