"""Operators that turn raw web text and embeddings into training data for language models."""
