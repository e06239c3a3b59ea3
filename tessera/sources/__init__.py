"""Inputs and storage: extracts, the load schedule and the warehouse folder."""

from tessera.sources.extracts import (
    LoadRun,
    read_orc_extract,
    read_extract_run,
    read_table,
    require_schema,
    schedule,
)
from tessera.sources.warehouse import Warehouse, work_root

__all__ = [
    "LoadRun",
    "Warehouse",
    "read_orc_extract",
    "read_extract_run",
    "read_table",
    "require_schema",
    "schedule",
    "work_root",
]
