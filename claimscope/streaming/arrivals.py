"""Streams of claims files that know which claims and batches have come before.

The stream's state store counts the rows of every claim id and batch id. A micro-batch gets the counts of its own
ids along with its rows, so what it costs depends on its size, not on how many claims are loaded. The counts are
versioned with the stream's progress: a micro-batch that runs again after a stop gets the same answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimscope.functions.key_marks import mark_keys
from claimscope.operators.cleaning import REPEATED, copy_order
from claimscope.sources.schemas import CLAIMS
from claimscope.sources.sinks import staging
from claimscope.sources.tables import conform

ID, VALUE, TIMES, ROW = "_id", "_value", "_times", "_row"
# Keeps the counts on the executors' disks, so they may outgrow memory.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def with_counts(claims: DataFrame) -> DataFrame:
    """A stream's rows and, for each claim id and batch id among them, one row with its number of rows so far."""
    ids = F.stack(F.lit(2), F.lit("claim_id"), F.col("claim_id"), F.lit("batch_id"), F.col("batch_id").cast("string"))
    counts = claims.select(ids.alias(ID, VALUE)).groupBy(ID, VALUE).agg(F.count(F.lit(1)).alias(TIMES))
    return claims.unionByName(counts, allowMissingColumns=True)


def mark_arrivals(arrived: DataFrame) -> DataFrame:
    """The claims rows of a stored micro-batch with two marks.

    ``duplicate``: the row is not the first copy of its claim, be the first in this micro-batch (by ``batch_id``, then the other columns)
    or in an earlier one. ``replayed``: the row's whole batch came before. Only claims on several rows are shuffled and
    compared, and copies are reduced before.
    """
    rows = arrived.where(F.col(ID).isNull()).select(*CLAIMS.fieldNames(), ROW)
    count = lambda name: arrived.where((F.col(ID) == name) & (F.col(TIMES) > 1)).select(
        F.col(VALUE).cast(CLAIMS[name].dataType).alias(name), TIMES)
    repeated = count("claim_id")
    marked = mark_keys(rows, "claim_id", repeated.select(F.xxhash64("claim_id").alias("_hash")), REPEATED)
    several = marked.where(REPEATED).select(rows.columns)
    copies = several.join(repeated, "claim_id").groupBy("claim_id", TIMES).agg(
        F.min(F.struct(*copy_order(CLAIMS.fieldNames()), ROW)).alias("first"), F.count(F.lit(1)).alias("here"))
    kept = copies.select("claim_id", F.when(F.col("here") == F.col(TIMES), F.col(f"first.{ROW}")).otherwise(-1).alias("kept"))
    batches = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("here")).join(count("batch_id"), "batch_id")
    old = batches.where(F.col("here") < F.col(TIMES)).select("batch_id", F.lit(True).alias("replayed"))
    duplicate = F.coalesce(F.col("kept") != F.col(ROW), F.lit(False))
    judged = marked.where(~F.col(REPEATED)).select(*CLAIMS.fieldNames(), F.lit(False).alias("duplicate")).unionByName(
        several.join(kept, "claim_id", "left").select(*CLAIMS.fieldNames(), duplicate.alias("duplicate")))
    return judged.join(F.broadcast(old), "batch_id", "left").select(
        *CLAIMS.fieldNames(), "duplicate", F.coalesce("replayed", F.lit(False)).alias("replayed"))


def start_arrivals(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, load: Callable[[DataFrame, int], None],
    files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Stream the claims files of ``landing_dir`` and call ``load`` with each micro-batch's marked rows and its number.

    ``load`` may run again for the same number after a stop and has to replace what it wrote then. Files must land in
    batch order and hold whole batches. A micro-batch is first stored below ``table_dir``, as its rows are read
    several times.
    """

    def take(arrived: DataFrame, epoch: int) -> None:
        with staging(arrived.sparkSession, table_dir) as store:
            load(mark_arrivals(store(arrived.withColumn(ROW, F.monotonically_increasing_id()), "arrived")), epoch)

    reader = spark.readStream.schema(CLAIMS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = with_counts(conform(reader.parquet(landing_dir), CLAIMS))
    writer = stream.writeStream.outputMode("update").foreachBatch(take).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    before = spark.conf.get(STATE_STORE[0])
    spark.conf.set(*STATE_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE[0], before)
