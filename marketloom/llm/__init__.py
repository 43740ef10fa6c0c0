"""Preprocessing of text corpora and conversations for language model training."""
