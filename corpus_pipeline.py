"""From raw documents to training sequences.

Toxic documents go, one document of each near-duplicate group stays, documents
with benchmark items go, personal data is replaced, and the rest is packed. Each
stage takes (spark, documents, root) and works on all that the one before kept;
`root` is the folder of the tables that a stage needs besides.

Rows that share a doc_id count as one document where a stage decides about
documents: they stay or go together. Rows without id are judged by their text
alone, so they can go as toxic but not as duplicates or leaks. Other columns of
`documents` pass through all stages but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.llm import decontamination, packing, reports, simhash, surrogates, toxicity
from carecall.llm.tables import read_table, saved


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = reports.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < reports.TOXIC_FROM)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group."""
    found = simhash.near_duplicates(docs, reports.SHINGLE_WORDS, reports.MAX_DISTANCE)
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    found = decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    text = surrogates.pseudonymized(F.col("text"), reports.pseudonym_key())["text"]
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, reports.tokenizer(), reports.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, with each result written to the shared folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
