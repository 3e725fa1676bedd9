"""Operators that turn a corpus of documents and embeddings into training data."""
