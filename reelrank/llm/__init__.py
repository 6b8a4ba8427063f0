"""Preparation of text corpora for language-model training: filters, duplicate removal, tokens and search."""
