"""Reading the raw tables.

``read_table`` applies a declared schema to files whose columns may be text or already typed:
each column is converted with ``try_cast`` so that an unreadable date or amount becomes null
instead of failing the job, while strings pass through untouched. ``load_tables`` gives the
lazy DataFrames of one folder of Parquet files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Tables:
    """The claims job's inputs. Only the tables an operator reads need to be present."""

    claims: DataFrame | None = None
    enrollment: DataFrame | None = None
    payer: DataFrame | None = None
    provider_org: DataFrame | None = None
    service_category: DataFrame | None = None
    condition_group: DataFrame | None = None
    claim_batch: DataFrame | None = None

    def replace(self, **changes: DataFrame | None) -> "Tables":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return Tables(**values)


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{fmt}")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order, declared types, unreadable values null.

    A column already of the declared type is kept as is (so strings keep their case and spaces);
    any other column goes through ``try_cast``. Columns the input lacks are an error.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if present[f.name] != f.dataType:
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(cols)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table from ``path`` in the declared schema of table ``name``.

    ``fmt`` is ``parquet`` or ``csv`` (headed, every column read as text first, quotes
    inside a quoted value doubled). A missing path
    is an error, raised when the plan is built.
    """
    schema = SCHEMAS[name]
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    return conform(raw, schema)


def load_tables(spark: SparkSession, folder: str, names: tuple[str, ...] | None = None, fmt: str = "parquet") -> Tables:
    """Lazily read the named tables (all seven by default) from ``folder/<name>.<fmt>``."""
    wanted = names or tuple(SCHEMAS)
    return Tables(**{n: read_table(spark, table_path(folder, n, fmt), n, fmt) for n in wanted})
