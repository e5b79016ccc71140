"""Comparing a Spark result with a DuckDB formulation over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = ("claims", "enrollment", "claim_batch", "payer", "provider_org", "service_category", "condition_group")

SPARK_TO_DUCK = {
    "string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "boolean": "BOOLEAN",
    "date": "DATE", "timestamp": "TIMESTAMP", "timestamp_ntz": "TIMESTAMP",
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(df: DataFrame, folder: str, sql: str, digits: int = 9, check_types: bool = True) -> int:
    """Assert the Spark frame and the SQL give the same columns, types and multiset of rows."""
    con = duck(folder)
    rel = con.sql(sql)
    duck_cols = list(rel.columns)
    duck_types = [str(t) for t in rel.types]
    expected = rel.fetchall()
    assert df.columns == duck_cols, (df.columns, duck_cols)
    if check_types:
        for f, dt in zip(df.schema.fields, duck_types):
            s = f.dataType.simpleString()
            want = SPARK_TO_DUCK.get(s, s.upper().replace(" ", ""))
            assert want == dt.replace(" ", ""), f"{f.name}: spark {s} vs duckdb {dt}"
    got = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v, digits) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert g == e, f"first difference:\n spark  {g}\n duckdb {e}"
    return len(got)
