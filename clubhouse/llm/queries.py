"""The corpus operators applied to whole tables: functions of (spark, folder).

``tokenizers`` is the folder with the tokenizer files; TOKENIZER_DIR names it
unless the caller does."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubhouse.llm import byte_bpe, decontaminate, languages, licenses, line_dedup, sentence_pieces, sharding, simhash, token_files
from clubhouse.session import fresh_dir


def _documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", *columns)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    return simhash.near_duplicates(_documents(spark, root, "text")).select("doc_id", "fingerprint", "component_id")


def byte_bpe_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = _documents(spark, root, "text").select("doc_id", byte_bpe.encode(F.coalesce("text", F.lit("")), ranks).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def sentence_piece_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids, end id included, and of the text decoded from them."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = _documents(spark, root, "text").select("doc_id", sentence_pieces.encode(F.col("text"), model, end_id=2).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2(sentence_pieces.decode(F.col("ids"), model), 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the benchmark items found in it."""
    found = decontaminate.benchmark_overlaps(_documents(spark, root, "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", (F.size("overlaps") > 0).alias("contaminated"), "overlaps")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in 16 contiguous shards of near-equal size."""
    return sharding.assign_shards(_documents(spark, root, "text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the licences named in it."""
    return _documents(spark, root, "text").select("doc_id", licenses.licenses(F.col("text")).alias("licenses"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = _documents(spark, root, "text", "lang").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = languages.fit(docs.filter(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", model.predict(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.mixture"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What line dedup drops from each document, and a digest of what it keeps."""
    return line_dedup.dedup_lines(_documents(spark, root, "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's place and checksum in the token table, as read back from it."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as definition:
        encoder = token_files.word_tokenizer(definition.read())
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(_documents(spark, root, "text"), path, encoder, end_id=1)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), token_files.checksum(F.col("ids")).alias("ids_crc32"))
