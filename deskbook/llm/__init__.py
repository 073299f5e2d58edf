"""Operators for preparing language-model training data: documents, pages and embeddings."""
