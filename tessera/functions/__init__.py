"""Column expressions shared by the operators."""

from tessera.functions.columns import (
    END_OF_TIME,
    INITIAL_DATE,
    minus_one_second,
    seconds_since_epoch,
    to_second,
    ts_lit,
)
from tessera.functions.hashing import bk_hash, compat_row_hash, row_hash

__all__ = [
    "END_OF_TIME",
    "INITIAL_DATE",
    "bk_hash",
    "compat_row_hash",
    "minus_one_second",
    "row_hash",
    "seconds_since_epoch",
    "to_second",
    "ts_lit",
]
