"""Operators that prepare language-model training data: scoring, filtering, de-duplication, packing and token files."""
