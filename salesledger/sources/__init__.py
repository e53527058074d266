"""Readers for order tables and the change log, batch and streaming."""

from salesledger.sources.tables import (
    TableSet, read_change_log, read_consumer_offsets, read_rep_roster, read_source_orders,
    read_source_orders_jdbc, read_staged_orders,
)
from salesledger.sources.change_stream import read_change_stream, committed_positions

__all__ = [
    "TableSet", "read_change_log", "read_consumer_offsets", "read_rep_roster",
    "read_source_orders", "read_source_orders_jdbc", "read_staged_orders",
    "read_change_stream", "committed_positions",
]
