"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is stored
as Parquet and read back before the next stage. All stages but the last return
the columns of the documents table. Rows without a ``doc_id`` cannot be told
apart and leave at the duplicates stage; rows that share one leave or stay
together until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.llm import decontaminate, packing, pii, simhash, toxicity
from tidemart.llm.components import stored
from tidemart.llm.queries import held_out, table, tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents predicted to be toxic, as learned from the labels outside the held-out fifth."""
    index = toxicity.train(docs, table(spark, folder, "labels").where(~held_out()))
    toxic = toxicity.score_documents(docs, index).where("predicted = 1").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    kept = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which at least a twentieth repeats passages of the benchmark."""
    found = decontaminate.find_contamination(docs, table(spark, folder, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_identifiers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal identifiers in the texts by their kind."""
    return pii.redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("identifiers", redact_identifiers),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
