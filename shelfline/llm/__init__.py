"""Operators that prepare text and embeddings for language-model training."""
