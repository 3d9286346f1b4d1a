"""Operators and jobs for building language-model training data from documents, pages and embeddings."""
