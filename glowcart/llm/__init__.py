"""Operators that prepare text corpora, chat logs and embeddings for training language models."""
