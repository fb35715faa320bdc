"""Corpus operators for preparing training text: filtering, de-duplication, scanning and mixing."""
