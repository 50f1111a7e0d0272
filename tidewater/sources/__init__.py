"""Readers: landed tables, text files, generated sequences, Kafka and sockets."""

from tidewater.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
