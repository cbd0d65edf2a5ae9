"""Preparing text for language-model training: filtering, deduplication, tokenisation and formatting."""
