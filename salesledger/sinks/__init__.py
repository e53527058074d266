"""Writers: staging and warehouse tables, namespaces and single-file CSV reports."""

from salesledger.sinks.tables import (
    ensure_namespaces, replace_partitions, replace_table, table_exists,
)
from salesledger.sinks.reports import write_single_csv

__all__ = ["ensure_namespaces", "replace_partitions", "replace_table", "table_exists",
           "write_single_csv"]
