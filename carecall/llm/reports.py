"""The corpus operators applied to whole tables, each `f(spark, root) -> DataFrame`."""

from __future__ import annotations

import hashlib
import os
import secrets
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.llm import archives, chunks, decontamination, frames, notices, packing, ranked_search, secret_scan, sharding, simhash, sketch, surrogates, toxicity
from carecall.llm.tables import read_table, saved

TOXIC_FROM = 0.7
SHINGLE_WORDS, MAX_DISTANCE = 4, 4
SHARD_BYTES = 128 << 20
SEQUENCE_TOKENS = 2048
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")
ITEM_DOCUMENTS = 50
FIM_SEED, FIM_PERCENT, SUFFIX_FIRST_PERCENT = 7, 100, 50


def pseudonym_key() -> str:
    """The secret that surrogates depend on: PSEUDONYM_KEY, or a new one for each run, which nobody can repeat."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def tokenizer() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def held_out(doc_id: Column) -> Column:
    """The third of documents whose labels are kept for judging a model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit(documents, labels.where(~held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and toxic passages of every document."""
    documents = read_table(spark, root, "documents")
    model = toxicity_model(documents, read_table(spark, root, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= TOXIC_FROM).cast("int").alias("predicted"), "t.passages")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the archives of all pages hold: each payload's length and digest, and what a revisit refers to."""
    records = archives.archive_pages(read_table(spark, root, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), SHINGLE_WORDS, MAX_DISTANCE)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, and how alike they and the next document are.

    The edited version's second half is replaced by the beginning of the next document.
    """

    def compare(text: str, following: str) -> tuple:
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        old, new, other = map(sketch.fingerprint, (text, edited, following))  # `following` last: it is the next `text`
        return (len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), old, new,
                sketch.likeness(old, new), sketch.likeness(old, other))

    return sketch.with_successor(
        read_table(spark, root, "documents"), compare, "n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secret_scan.scan(read_table(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(secret_scan.written(F.col("base")), 256).alias("base_sha256"),
                        secret_scan.written(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents written by shard, with all shards under one size limit: where each document went."""
    return sharding.write_shards(read_table(spark, root, "documents"), SHARD_BYTES)


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced, and the number of replacements by type."""
    found = read_table(spark, root, "documents").select("doc_id", surrogates.pseudonymized(F.col("text"), pseudonym_key()).alias("p"))
    return found.select("doc_id", "p.text", "p.entities")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that several documents share, one row for each document and passage."""
    return chunks.repeated_passages(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.pack(read_table(spark, root, "documents"), tokenizer(), SEQUENCE_TOKENS)


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold, also with other numbers and names."""
    return decontamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices of every document; `base` ones are exact copies of three short phrases."""
    found = read_table(spark, root, "documents").select("doc_id", notices.notices(F.col("text")).alias("f")).select(
        "doc_id", "f.words", "f.notices", F.filter("f.notices", lambda n: n["wording"].isin(*BASE_NOTICES) & (n["edits"] == 0)).alias("base"))

    def labels(column: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{column}.label"))), ",")

    likeness = F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["wording"]))
    return found.select("doc_id", F.col("words").alias("n_words"), F.size("base").cast("long").alias("n_base"),
                        F.array_min("base.first_word").alias("first_word"), F.array_max("base.first_word").alias("last_word"),
                        labels("base").alias("base_labels"), labels("notices").alias("labels"),
                        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"), "notices")


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The documents whose words fit each benchmark item best."""
    return ranked_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), ITEM_DOCUMENTS)


def fill_in_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its middle lines moved to the end; a hash of its id chooses the cuts and the order of parts."""
    stored = saved(read_table(spark, root, "documents").select("doc_id", frames.store(F.col("text")).alias("frames")), "frames")
    hashed = F.sha2(F.concat(F.lit(f"{FIM_SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def drawn(nth: int, below: Column | int) -> Column:
        return F.conv(F.substring(hashed, 8 * nth + 1, 8), 16, 10).cast("long") % below

    places = frames.unit_count(F.col("frames")) + 1
    form = (F.when(drawn(2, 100) >= FIM_PERCENT, frames.PLAIN).when(drawn(3, 100) < SUFFIX_FIRST_PERCENT, frames.SUFFIX_FIRST)
            .otherwise(frames.PREFIX_FIRST))
    made = stored.select("doc_id", frames.fill_in_middle(F.col("frames"), drawn(0, places), drawn(1, places), form).alias("f"))
    return made.select("doc_id", F.col("f.units").alias("n"), "f.form", "f.prefix_chars", "f.middle_chars", "f.output_sha256", "f.restored_sha256")
