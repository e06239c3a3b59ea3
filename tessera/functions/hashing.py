"""Row hashes used for change detection.

Two encodings exist:

* ``row_hash`` (default) writes every field as ``<length>:<text>`` and a NULL as
  ``N``, so ``('a', NULL)`` and ``(NULL, 'a')`` hash differently.
* ``compat_row_hash`` reproduces the established warehouse formula: the fields'
  canonical text joined with a separator, NULL fields skipped, a trailing empty
  field (so every field is followed by the separator), encoded as UTF-16LE,
  SHA-256, first 40 hex digits in upper case.

Canonical text: decimals keep their scale, dates are ``yyyy-MM-dd``, timestamps
``yyyy-MM-dd HH:mm:ss.SSS``, booleans ``1``/``0``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "~"


def q(name: str) -> str:
    """Quote a column name for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def canonical_sql(df: DataFrame, name: str, fraction: str = "SSS") -> str:
    dtype = df.schema[name].dataType
    c = q(name)
    if isinstance(dtype, T.BooleanType):
        return f"CAST(CAST({c} AS INT) AS STRING)"
    if isinstance(dtype, T.DateType):
        return f"date_format({c}, 'yyyy-MM-dd')"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return f"date_format({c}, 'yyyy-MM-dd HH:mm:ss.{fraction}')"
    if isinstance(dtype, T.BinaryType):
        return f"hex({c})"
    return f"CAST({c} AS STRING)"


def _hex40_sql(binary: str) -> str:
    return f"upper(substring(sha2({binary}, 256), 1, 40))"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def compat_row_hash(df: DataFrame, columns: Sequence[str], sep: str = SEPARATOR, trailing: bool = True) -> Column:
    parts = [canonical_sql(df, c) for c in columns]
    if trailing:
        parts.append("''")
    text = f"concat_ws({_lit(sep)}, {', '.join(parts)})"
    return F.expr(_hex40_sql(f"encode({text}, 'UTF-16LE')"))


def row_hash(df: DataFrame, columns: Sequence[str], sep: str = SEPARATOR) -> Column:
    parts = []
    for c in columns:
        t = canonical_sql(df, c, "SSSSSS")
        parts.append(f"CASE WHEN {t} IS NULL THEN 'N' ELSE concat(CAST(length({t}) AS STRING), ':', {t}) END")
    text = f"concat_ws({_lit(sep)}, {', '.join(parts)})"
    return F.expr(_hex40_sql(f"encode({text}, 'UTF-8')"))


def bk_hash(system_code: Column, business_key: Column, sep: str = SEPARATOR) -> Column:
    """Hash of a (system, business key) pair, as used to look up master keys."""
    return F.upper(F.substring(F.sha2(F.encode(F.concat(system_code, F.lit(sep), business_key), "UTF-16LE"), 256), 1, 40))
