"""A document table cleaned and tokenized in five stages.

Each stage gets what the one before it kept, written as Parquet and reread, so
a failed run loses one stage at most. All but the last return the columns of
the document table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubhouse.llm import byte_bpe, decontaminate, languages, line_dedup, simhash
from clubhouse.llm.rows import written


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; ``lang`` becomes the language found.
    Texts without letters go. The model learns from the table's own labels; if there
    are none, all texts with letters stay as they are."""
    model = languages.fit(docs)
    if not model.names:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", model.predict(F.col("text")).getField("lang"))
    return found.filter(F.col("_found") != languages.UNKNOWN).withColumn("lang", F.col("_found")).select(*docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each repeated line stays in the first document that has it. Documents of which
    nothing is left go."""
    kept = line_dedup.dedup_lines(docs)
    return (kept.filter((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(line_dedup.WHITE_SPACE)) != ""))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies. Rows are numbered, so that
    one row stays even where ids are missing or repeated; missing ids come last."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("number"))
    found = simhash.near_duplicates(docs.withColumn("_row", row), id_col="_row")
    return found.filter(F.col("_row.number") == F.col("component_id.number")).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = decontaminate.benchmark_overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.filter(F.size("overlaps") == 0).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their byte-level token ids."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return docs.withColumn("token_ids", byte_bpe.encode(F.col("text"), ranks))


STAGES = [
    ("language ID", known_languages),
    ("line dedup", unrepeated_lines),
    ("near-duplicate removal", one_of_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus")
    return docs
