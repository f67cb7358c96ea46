"""Preparation of text corpora: filtering, de-duplication, archives, token
counting and packing of document tables."""
