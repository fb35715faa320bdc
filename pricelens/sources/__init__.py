"""Landed feed tables: readers, de-duplication, payload parsing and feed monitoring."""
