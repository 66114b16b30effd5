"""Contiguous shards of near-equal byte size.

Documents are put in id order over range partitions. Each partition adds up
the sizes of its own rows; one row per partition then gives every partition
the bytes and rows before it, and so each document its place in the whole
corpus. Cutting that byte line at equal targets gives the shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.llm.rows import written


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes and rows before each row within this partition."""
    n_bytes = n_rows = 0
    for batch in batches:
        size = batch.column("size").to_numpy()
        ends = n_bytes + np.cumsum(size)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("size"), batch.column("text_crc32"), batch.column("part"),
             pa.array(ends - size), pa.array(n_rows + np.arange(len(size)))],
            ["doc_id", "size", "text_crc32", "part", "bytes_before", "rows_before"])
        n_rows += len(size)
        n_bytes = int(ends[-1]) if len(size) else n_bytes


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``
    (doc_id, text; other columns are ignored).

    ``size`` is the text's UTF-8 length plus one; a null text counts as empty.
    A document belongs to the shard in which the middle of its bytes falls, so
    shards differ from the equal target by less than one document, and a
    document larger than a shard may leave a neighbour empty. ``slot`` numbers
    a shard's documents from 0 in id order. Null ids come first; rows that
    repeat an id are kept, each with its own slot. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"),
                        F.monotonically_increasing_id().alias("tie"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (sized.repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
               .withColumn("part", F.spark_partition_id()))
    rows = written(ordered.mapInArrow(
        _running_totals, "doc_id long, size long, text_crc32 long, part int, bytes_before long, rows_before long"),
        "shards")

    totals = rows.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count(F.lit(1)).alias("part_rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select("part", F.coalesce(F.sum("part_bytes").over(earlier), F.lit(0)).alias("part_byte"),
                            F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("part_row"),
                            F.sum("part_bytes").over(everything).alias("total"))
    middle = "cast(part_byte + bytes_before + size div 2 as decimal(38, 0))"
    # One row per range partition, so this broadcast stays small at any size.
    placed = rows.join(F.broadcast(offsets), "part").select(
        "doc_id", "size", "text_crc32", (F.col("part_row") + F.col("rows_before")).alias("place"),
        F.expr(f"cast({middle} * {shards} div total as int)").alias("shard"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return (placed.join(F.broadcast(firsts), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write ``docs`` as one folder per shard, each file in slot order. Ids must
    be unique here, because they join the documents to their places."""
    places = assign_shards(docs, shards).select("doc_id", "shard", "slot")
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    (docs.select(*kept).join(places, "doc_id")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
