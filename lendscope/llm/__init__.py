"""Preparing text corpora for language-model training: quality, copies, leaks, secrets, mixing."""
