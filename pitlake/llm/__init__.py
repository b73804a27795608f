"""Operators for preparing language-model training data: de-duplication, filtering, mixing and output."""
