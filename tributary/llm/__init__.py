"""Preparing text corpora for language-model training: de-duplication, filtering, scans, conversations and packing."""
