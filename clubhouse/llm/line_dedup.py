"""Removing lines that an earlier document already has.

The lines seen so far are kept as levelled runs of line hashes: tables bucketed and
sorted by hash. A new batch of documents is merged against the runs, for which only the
batch is shuffled: lines found there go, as do lines that a smaller id of the same
batch holds. The hashes the
batch is first to bring become a new run of level 0. Once a level has
``fan_in`` runs they are merged into one run of the next level, so a hash is
rewritten only as often as there are levels and a batch meets few runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubhouse.llm.rows import ascii_lower, boxed, unboxed
from clubhouse.session import fresh_dir

#: The characters 0x20 and 0x09 to 0x0D.
WHITE_SPACE = " \t\n\x0b\x0c\r"
_HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without white space at its ends, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


class LineRuns:
    """The runs of line hashes. ``runs`` lists (level, folder, buckets) and may be kept by
    the caller to go on in a later session. Each run is also a table of the
    session's catalog, from which Spark knows its buckets; merged runs leave it."""

    def __init__(self, spark: SparkSession, runs: list[tuple[int, str, int]] | None = None, fan_in: int = 3):
        self.spark, self.runs, self.fan_in = spark, list(runs or []), fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    @staticmethod
    def _table(path: str) -> str:
        return path.rsplit("/", 1)[1].replace("-", "_")

    def _add(self, hashes: DataFrame, level: int) -> tuple[int, str, int]:
        run = (level, fresh_dir(self.spark, f"line-run-{level}"), self.buckets)
        hashes.write.bucketBy(self.buckets, *_HASH).sortBy(*_HASH).option("path", run[1]).saveAsTable(self._table(run[1]))
        self.runs.append(run)
        return run

    def _read(self, run: tuple[int, str, int]) -> DataFrame:
        _, path, buckets = run
        by = ", ".join(_HASH)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._table(path)} (h1 BIGINT, h2 BIGINT, owner BIGINT) USING parquet "
                       f"CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{path}'")
        return self.spark.table(self._table(path))

    def _compact(self) -> None:
        level = 0
        while len(full := [r for r in self.runs if r[0] == level]) >= self.fan_in:
            self.runs = [r for r in self.runs if r[0] != level]
            # No hash is in two runs; grouping brings their equal buckets together.
            self._add(reduce(DataFrame.unionByName, map(self._read, full)).groupBy(*_HASH).agg(F.min("owner").alias("owner")), level + 1)
            for _, path, _ in full:
                self.spark.sql(f"DROP TABLE {self._table(path)}")  # its files stay, as results not yet computed may read them
            level += 1

    def dedup(self, batch: DataFrame, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """The batch with repeated lines taken out of its texts, and with ``n_lines``
        (before) and ``n_dropped``.

        Only lines whose key has at least ``min_chars`` characters are compared. A
        line stays in the smallest id of the first batch that has it, there with
        all its repeats. Rows with the same id count as one document, null ids
        together as one that comes last. A null or empty text is one empty line.
        """
        doc = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
        text = F.coalesce(F.col(text_col), F.lit(""))
        rows = boxed(batch, doc=doc, body=F.xxhash64(text), lines=F.split(text, "\n"))
        key = line_key(F.col("line"))
        # Two hashes with different seeds make 128 bits, so that distinct lines don't meet at any corpus size.
        hashed = (rows.select("doc", "body", F.posexplode("lines").alias("at", "line")).filter(F.char_length(key) >= min_chars)
                  .select("doc", "body", "at", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")))
        first = hashed.groupBy(*_HASH).agg(F.min("doc").alias("owner"))
        for run in self.runs:
            first = first.join(self._read(run), _HASH, "left_anti")
        owners = self._read(self._add(first, 0))
        self._compact()

        repeated = (hashed.join(owners, _HASH, "left").filter(F.col("owner").isNull() | (F.col("owner") != F.col("doc")))
                    .groupBy("doc", "body").agg(F.collect_set("at").alias("dropped")))
        left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
        kept = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(
            F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
        return unboxed(rows.join(repeated, ["doc", "body"], "left"), batch.columns, **{
            text_col: kept, "n_lines": F.size("lines").cast("long"),
            "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long")})


def dedup_lines(docs: DataFrame, batches: int = 4, min_chars: int = 10) -> DataFrame:
    """Line dedup of a whole table as successive batches of ascending ids, so that
    each repeated line stays in the smallest id that has it. Documents keep
    their columns; the text loses its repeated lines, and ``n_lines`` and
    ``n_dropped`` are added. An empty table gives an empty result."""
    shares = [i / batches for i in range(1, batches)] or [1.0]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] or []))
    runs = LineRuns(docs.sparkSession)
    done = []
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = docs
        if low is not None:
            part = part.filter((F.col("doc_id") > low) | F.col("doc_id").isNull() if high is None else F.col("doc_id") > low)
        if high is not None:
            part = part.filter(F.col("doc_id") <= high)
        done.append(runs.dedup(part, min_chars))
    return reduce(DataFrame.unionByName, done)
