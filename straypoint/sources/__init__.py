"""Readers for the landed tables and text files, and the CSV sinks."""
