"""Readers: feed tables, landing folders and the raw layer."""

from paddock.sources.drops import FeedTables, LandingFolders
from paddock.sources.raw_tables import raw_row_counts, register_raw_layer, register_raw_table
from paddock.sources.readers import scan_landing

__all__ = [
    "FeedTables",
    "LandingFolders",
    "raw_row_counts",
    "register_raw_layer",
    "register_raw_table",
    "scan_landing",
]
