"""Preparing text corpora for language-model training: duplicates, quality, leaks, licences, mixing."""
