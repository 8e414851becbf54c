"""Operators for preparing language-model training data: filtering, near-duplicate
removal, privacy, sharding and packing of documents."""
