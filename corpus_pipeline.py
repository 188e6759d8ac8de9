"""Corpus preparation: five stages that turn raw documents into token ids.

Language identification, near-duplicate removal, removal of repeated strings, mixing of sources and
encoding. Every stage takes ``(spark, docs, sf_dir)`` and works on all that the one before it kept;
all but the last return the columns of ``documents``. Null and empty texts leave at the first stage, so
an empty table passes through as an empty one.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.llm import bpe, jobs, language, mixing, simhash, suffixes
from retention.session import scratch_path


#: What the stages read and change; every other column passes through, whatever its name.
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def keeping_other_columns(stage):
    """The stage over the documents' own columns, with all others held in one that no operator uses."""

    @functools.wraps(stage)
    def kept(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        own, others = [c for c in docs.columns if c in DOCUMENT], [c for c in docs.columns if c not in DOCUMENT]
        if not others:
            return stage(spark, docs, sf_dir)
        packed = docs.select(*own, F.struct(*[F.col(f"`{c}`") for c in others]).alias("_other_columns"))
        out = stage(spark, packed, sf_dir)
        return out.select(*[F.col(c) if c in own else F.col("_other_columns")[c].alias(c) for c in docs.columns])

    return kept


@keeping_other_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, and set ``lang`` where it is missing."""
    judged = language.predict(docs, language.train(docs))
    return (judged.where(F.col("lang_pred") != language.UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns))


@keeping_other_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, once."""
    return simhash.one_of_each_group(docs, jobs.SHINGLE, jobs.MOST_BITS)


@keeping_other_columns
def drop_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out strings that the corpus holds more than once; a character cut in two goes as a whole."""
    cut = suffixes.remove_repeated_strings(docs, jobs.REPEATED_BYTES)

    @F.arrow_udf("string")
    def readable(kept):
        import pyarrow as pa
        return pa.array([k.decode("utf-8", "ignore") for k in kept.to_pylist()], pa.string())

    changed = F.size("removed") > 0
    return (cut.withColumn("text", F.when(changed, readable("kept")).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns))


@keeping_other_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources' words come near their targets."""
    copies = mixing.mix(docs).where(F.col("copies") > 0).select(
        F.col("doc_id").alias("own_id"), F.col("source").alias("own_source"), F.col("size").alias("own_size"), "copies").distinct()
    same = (F.col("own_id").eqNullSafe(F.col("doc_id")) & F.col("own_source").eqNullSafe(F.col("source"))
            & (F.col("own_size") == mixing.word_count(F.col("text"))))
    return (docs.join(copies, same).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(docs.columns))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, jobs.ranks()).select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-string removal", drop_repeated_strings),
    ("source mixing", mix_sources),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
