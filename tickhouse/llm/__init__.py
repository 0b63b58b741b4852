"""Operators for preparing language-model training data: filters, dedup, search, tokens, mixing."""
