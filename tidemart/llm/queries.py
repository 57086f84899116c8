"""Ready-made jobs over a folder of corpus tables.

Each function takes (spark, folder), reads ``<table>.parquet`` there and applies
one operator with its production parameters to the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import (decontaminate, language, nearest, packing, page_text, pii, repeats, simhash,
                          toxicity, url_filter, vector_codes)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is in the fifth of the corpus that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(table(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block verdict of every page's URL under the standard rules."""
    return url_filter.judge_urls(table(spark, folder, "pages"), url_filter.default_rules(spark), key="page_id")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps without the long strings that earlier documents hold."""
    return repeats.remove_repeats(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group it is chained to."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside the held-out fifth."""
    documents = table(spark, folder, "documents")
    index = toxicity.train(documents, table(spark, folder, "labels").where(~held_out()))
    scored = toxicity.score_documents(documents, index)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers in every document, disguised ones included."""
    return pii.find_identifiers(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the texts outside the held-out fifth."""
    documents = table(spark, folder, "documents")
    model = language.train(documents.where(~held_out()))
    named = language.identify(documents, model)
    return named.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat passages of the benchmark, and the items they come from."""
    found = decontaminate.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        "items_sha256", "contaminated")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_path())


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Short code of every embedding, with its error and that of all embeddings with the same label."""
    vectors = table(spark, folder, "embeddings")
    books = vector_codes.train(vectors)
    coded = vector_codes.with_group_error(vector_codes.encode(vectors, books))
    return coded.select("vec_id", "code", "error", "label_error",
                        F.lit(books.digest() if books else "").alias("codebooks_sha256"))
