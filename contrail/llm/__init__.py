"""Operators for preparing training corpora: filtering, deduplication, mixing, scoring and packing of documents."""
