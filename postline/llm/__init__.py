"""Operators that prepare documents, conversations and embeddings for model training."""
