"""Corpus preprocessing for model training: filtering, near-duplicate removal, mixing, tokenization and sharding."""
