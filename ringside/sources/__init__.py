"""Readers and writers: raw scraped tables, snapshot documents, storage listings."""

from ringside.sources.tables import read_table

__all__ = ["read_table"]
