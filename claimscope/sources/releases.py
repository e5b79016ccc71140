"""Tables that change all at once.

Below one root, writers put data into new folders, which never change afterwards. A numbered manifest, itself a
small table, names the folder of every part of every table. Writing the next manifest is the one step that puts new
data in force; Spark marks it complete with a single file. Readers take the last complete manifest, so a job stopped
at any point leaves all tables as they were.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from claimscope.sources.sinks import complete_folders, remove_folder, subfolders

MANIFESTS = "_manifests"
PART = "_part"
WHOLE = ""

Parts = dict[tuple[str, str], str]  # (table, part) to a folder below the root


def current_parts(spark: SparkSession, root: str) -> Parts:
    """The folder of every part of every table in force; a few rows a table, however large the tables are."""
    manifests = complete_folders(spark, os.path.join(root, MANIFESTS))
    if not manifests:
        return {}
    rows = spark.read.schema("name string, part string, folder string").parquet(os.path.join(root, MANIFESTS, manifests[-1]))
    return {(r["name"], r["part"]): r["folder"] for r in rows.collect()}


def put_in_force(spark: SparkSession, root: str, parts: Parts) -> None:
    """Make ``parts`` the tables' content from now on. Of two writers at the same time one fails."""
    written = subfolders(spark, os.path.join(root, MANIFESTS))  # with those that stopped writers left
    number = int(written[-1].split("=")[1]) + 1 if written else 0
    rows = [(name, part, folder) for (name, part), folder in parts.items()]
    manifest = spark.createDataFrame(rows, "name string, part string, folder string").coalesce(1)
    manifest.write.mode("errorifexists").parquet(os.path.join(root, MANIFESTS, f"number={number:08d}"))


@contextmanager
def new_data(spark: SparkSession, root: str) -> Iterator[str]:
    """Name of a new folder below ``root`` for data to come; deleted again if the writer fails."""
    folder = f"data-{uuid4().hex}"
    try:
        yield folder
    except BaseException:
        remove_folder(spark, os.path.join(root, folder))
        raise


def write_parts(df: DataFrame, root: str, folder: str, name: str, part: Column) -> Parts:
    """Write a table into a folder for each value of ``part``, in files of even size also where one part is large."""
    path = os.path.join(root, folder, name)
    df.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(path)
    found = [f for f in subfolders(df.sparkSession, path) if f.startswith(f"{PART}=")]
    return {(name, unquote(f.split("=", 1)[1])): os.path.join(folder, name, f) for f in found}


def read_released(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of a table that are in force."""
    folders = [os.path.join(root, folder) for (table, _), folder in current_parts(spark, root).items() if table == name]
    if not folders:
        if schema is None:
            raise FileNotFoundError(f"{root} has no table {name}")
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(*folders)


def superseded(spark: SparkSession, root: str) -> list[str]:
    """Data folders that no table in force uses; whoever sets how long old data is kept may delete them."""
    used = {folder.split("/")[0] for folder in current_parts(spark, root).values()}
    return [f for f in subfolders(spark, root) if f.startswith("data-") and f not in used]
