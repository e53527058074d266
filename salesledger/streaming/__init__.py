"""Structured Streaming jobs over the change log.

``consumer`` stages and loads each accepted change event on its own, as a per-event
consumer would, and keeps failed events in a dead-letter table.  ``incremental_kpis``
keeps one KPI row per order day up to date from the same events.  Both write only
through idempotent partition replacement, so a replayed micro-batch changes nothing.
"""

from salesledger.streaming.consumer import ConsumerTables, capture_change_log, run_change_consumer
from salesledger.streaming.incremental_kpis import IncrementalKpiTables, run_incremental_kpis

__all__ = ["ConsumerTables", "capture_change_log", "run_change_consumer",
           "IncrementalKpiTables", "run_incremental_kpis"]
