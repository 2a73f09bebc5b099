"""Readers for the tabular corpus and uploaded files, and the document sink."""
