"""Comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow as pa

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int((v - EPOCH) / dt.timedelta(microseconds=1)))
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_value(x) for x in v.values())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(row, digits):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{round(v, digits):.{digits}f}" if math.isfinite(v) else str(v))
        return (1, str(v))

    return tuple(k(v) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(table: pa.Table) -> list[tuple]:
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return [tuple(_value(c[i]) for c in cols) for i in range(table.num_rows)]


def frames_equal(spark_df, duck_table: pa.Table, digits: int = 4, tol: float = 1e-6, ordered: bool = False):
    """Assert a Spark DataFrame and a DuckDB Arrow result hold the same rows.

    Rows compare as a multiset unless ``ordered``; floats compare with a
    relative and absolute tolerance, ints and floats by value.
    """
    left = spark_df.toArrow()
    if isinstance(duck_table, pa.RecordBatchReader):
        duck_table = duck_table.read_all()
    assert left.column_names == duck_table.column_names, (left.column_names, duck_table.column_names)
    a, b = rows_of(left), rows_of(duck_table)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    if not ordered:
        a = sorted(a, key=lambda r: _sort_key(r, digits))
        b = sorted(b, key=lambda r: _sort_key(r, digits))
    bad = [i for i in range(len(a)) if not all(_close(x, y, tol) for x, y in zip(a[i], b[i]))]
    if bad:
        i = bad[0]
        raise AssertionError(
            f"{len(bad)} of {len(a)} rows differ; first:\nspark  {a[i]}\nduckdb {b[i]}"
        )
