"""Readers and writers for the message-log tables."""

from paystream.sources.logs import read_table, stream_table

__all__ = ["read_table", "stream_table"]
