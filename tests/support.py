"""Helpers for comparing Spark results with the same query in DuckDB SQL."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd
import pyarrow as pa

TABLES = ("transactions", "products", "customers", "regions", "daily_units", "order_lines", "districts")


def data_dir(name: str) -> str:
    """A dataset folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(sql: str, root: str) -> pa.Table:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).to_arrow_table()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, Decimal) and value == value.to_integral_value():
        return int(value)
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return datetime.datetime(value.year, value.month, value.day)
    if isinstance(value, pd._libs.missing.NAType):
        return None
    return value


def rows_of(table: pa.Table, nan_is_null: bool) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return [tuple(None if nan_is_null and v != v else _norm(v) for v in row) for row in rows]


def kind(type_: pa.DataType) -> str:
    """What a column holds, without its width: SQL engines widen results differently."""
    if pa.types.is_integer(type_) or pa.types.is_decimal(type_) and type_.scale == 0:
        return "integer"
    if pa.types.is_floating(type_) or pa.types.is_decimal(type_):
        return "fraction"
    if pa.types.is_temporal(type_):
        return "time"
    return "text" if pa.types.is_string(type_) or pa.types.is_large_string(type_) else str(type_)


def _key(row):
    out = []
    for v in row:
        if v is None or v != v:
            out.append((0, 0.0, str(v)))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 4), ""))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def same_values(a, b, rel: float = 1e-9, abs_: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a != a or b != b:
        return a != a and b != b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same_rows(spark_df, expected: pa.Table | pd.DataFrame, ordered: bool = False) -> None:
    """Rows equal as a multiset (or in order), floats within a tolerance.

    Against an Arrow table the kinds of columns must agree too, and NaN differs
    from null; pandas can't tell those apart.
    """
    got = spark_df.toArrow()
    exact = isinstance(expected, pa.Table)
    if not exact:
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    assert got.column_names == expected.column_names, (got.column_names, expected.column_names)
    if exact:
        assert [kind(t) for t in got.schema.types] == [kind(t) for t in expected.schema.types], (got.schema, expected.schema)
    g, e = rows_of(got, not exact), rows_of(expected, not exact)
    assert len(g) == len(e), (len(g), len(e))
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    for x, y in zip(g, e):
        assert len(x) == len(y)
        assert all(same_values(u, v) for u, v in zip(x, y)), (x, y)
