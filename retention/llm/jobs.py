"""Jobs over a table folder: each takes ``(spark, folder)`` and returns one row per document or hit."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.llm import bpe, codes, language, licenses, mixing, neighbours, passages, scoring, search, simhash, suffixes, toxicity
from retention.llm.storage import settle
from retention.llm.text import crc_fold, table
from retention.operators.attach import null_safe_join

RANKS = "byte_bpe_multi_50k.tiktoken"
SHINGLE, MOST_BITS = 4, 4
REPEATED_BYTES, REPEATED_WORDS = 200, 35
TOXIC_FROM = 0.3


def ranks(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual rank file from ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return (neighbours.nearest_neighbours(vectors, vectors.where(F.col("id") % 20 == 0), 20)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three of four folds of the labelled ones."""
    docs = table(spark, folder, "documents").withColumn("held_out", crc_fold(F.col("doc_id"), 4) == 2)
    model = language.train(docs.where(~F.col("held_out")))
    return (language.predict(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from labelled examples of three of four folds."""
    docs = table(spark, folder, "documents").select("doc_id", "text", (crc_fold(F.col("doc_id"), 4) == 2).alias("held_out"))
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    index = toxicity.build_index(docs.where(~F.col("held_out")).join(labels, "doc_id"), docs)
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    own = ranks()
    coded = bpe.decode(bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), own), own)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), SHINGLE, MOST_BITS)


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    cut = suffixes.remove_repeated_strings(table(spark, folder, "documents").select("doc_id", "text"), REPEATED_BYTES)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mixing.mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 35-word passages that occur more than once."""
    cut = passages.remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"), REPEATED_WORDS)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match every twentieth document's text best."""
    docs = table(spark, folder, "documents")
    return search.search_documents(docs, docs.where(F.col("doc_id") % 20 == 0), 10)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learnt from six of seven folds."""
    scored = scoring.score_texts(table(spark, folder, "documents"), crc_fold(F.col("doc_id"), 7) != 2)
    return scored.withColumn("held_out", ~F.col("learnt")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def _labels(places: Column) -> Column:
    return F.transform(places, lambda p: p["label"])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names, and where a few plain names stand."""
    found = licenses.find_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    starts = F.transform("phrases", lambda p: p["start"])
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        joined(_labels(F.col("phrases"))).alias("base_labels"),
                        joined(F.concat(_labels(F.col("phrases")), _labels(F.col("licenses")))).alias("labels"),
                        F.col("certainty").alias("score"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code of every embedding, with its squared error and the total error of its label."""
    coded, books = codes.compress(table(spark, folder, "embeddings").select("vec_id", "embedding", "label"), "embedding", "vec_id")
    coded = settle(coded)
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return null_safe_join(coded, totals, ["label"]).select(
        "vec_id", F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
