"""Operators for preparing language-model training data: language, copies, mixing, tokens, pages, archives, search."""
