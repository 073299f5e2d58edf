"""Scans, seeds and sinks."""

from deskbook.sources.tables import (
    load_seed,
    publish_view,
    read_source,
    store_for_reuse,
    write_seed_csv,
    write_table,
)

__all__ = [
    "load_seed",
    "publish_view",
    "read_source",
    "store_for_reuse",
    "write_seed_csv",
    "write_table",
]
