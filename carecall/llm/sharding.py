"""Shards of limited size by extendible hashing, in DataFrame operations only.

Documents belong to buckets named by the first bits of their id's hash. The
sizes start from one bucket of depth 0, and only buckets over the byte limit
split on their next bit, until every shard fits. The directory is indexed by as
many bits as the shallowest bucket has; each entry lists the buckets below it.
A document's shard follows from its id and the directory alone, so another file
layout of the same documents gives the same shards.

Rules for odd input: a NULL text counts as 0 bytes; NULL ids hash like a value
of their own; an id whose rows exceed the limit together is the exception to the
rule above: its rows are spread by a salt; a row larger than the limit ends in a
shard without other large rows and is marked `oversized`; an empty table gives
an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecall.llm.tables import new_folder, saved

HASH_BITS = 62
LEVELS_AT_ONCE = 8
ROOT = "s"  # shards are named by this letter and the bits of their prefix


def prefix(hashed: Column, depth: Column | int) -> Column:
    """The first `depth` bits of a hash of HASH_BITS bits."""
    return F.call_function("shiftright", hashed, F.lit(HASH_BITS) - depth)


def hashed_id(doc_id: Column, *salt: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(doc_id.cast("string"), F.lit("null")), *salt), 64 - HASH_BITS)


def with_hash(documents: DataFrame, limit_bytes: int) -> DataFrame:
    """(document, bytes, hashed): each row with its size and the hash that places it.

    The rows of ids that are too large for one shard are written out with their
    salt, so that a repeated task cannot move a row.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")
    rows = documents.select(F.struct("*").alias("document"), size, hashed_id(F.col("doc_id")).alias("hashed"))
    large = saved(rows.groupBy("hashed").agg(F.sum("bytes").alias("total"), F.count("*").alias("rows"))
                  .where((F.col("total") > limit_bytes) & (F.col("rows") > 1)).select("hashed"), "large-ids")
    if large.isEmpty():
        return rows
    salted = hashed_id(F.col("document.doc_id"), F.monotonically_increasing_id())
    spread = saved(rows.join(large, "hashed", "left_semi").select("document", "bytes", salted.alias("hashed")), "salted")
    return rows.join(large, "hashed", "left_anti").select("document", "bytes", "hashed").unionByName(spread)


def bucket_sizes(rows: DataFrame, limit_bytes: int) -> DataFrame:
    """The buckets (depth, bits, shard_bytes) that `rows` (hashed, bytes) split into.

    The sizes of up to LEVELS_AT_ONCE further bits are summed in one pass over what still sits in oversized buckets.
    """
    # One row for each hash: repeated ids stay together, so they split no further.
    waiting = saved(rows.groupBy("hashed").agg(F.sum("bytes").alias("bytes")), "sizes")
    found, depth = [], 0
    while True:
        deepest = min(depth + LEVELS_AT_ONCE, HASH_BITS)
        levels = F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("depth")
        sizes = saved(waiting.select("hashed", "bytes", levels)
                      .groupBy("depth", prefix(F.col("hashed"), F.col("depth")).alias("bits"))
                      .agg(F.sum("bytes").alias("shard_bytes"), F.count("*").alias("hashes")), "buckets")
        # A bucket stays whole when it fits or holds a single id; its parent was split.
        whole = (F.col("shard_bytes") <= limit_bytes) | (F.col("hashes") == 1) | (F.col("depth") == HASH_BITS)
        split = sizes.where(~whole).select((F.col("depth") + 1).alias("depth"), F.col("bits").alias("parent"))
        fits = sizes.where(whole).withColumn("parent", F.call_function("shiftright", F.col("bits"), F.lit(1)))
        found.append(fits.where(F.col("depth") == 0).unionByName(fits.join(split, ["depth", "parent"], "left_semi"))
                     .drop("parent", "hashes"))
        over = sizes.where(~whole & (F.col("depth") == deepest)).select("bits")
        if over.isEmpty():
            break
        waiting = saved(waiting.withColumn("bits", prefix(F.col("hashed"), deepest))
                        .join(over, "bits", "left_semi").select("hashed", "bytes"), "oversized")
        depth = deepest
    return reduce(DataFrame.unionByName, found)


def write_shards(documents: DataFrame, limit_bytes: int) -> DataFrame:
    """Write `documents` (doc_id, text, any other columns) by shard; one row for each, with its place.

    Returns (doc_id, bytes, depth, shard, shard_bytes, oversized, path). `path` is the folder of
    the shard's Parquet file, which holds all columns of `documents`.
    """
    rows = with_hash(documents, limit_bytes)
    name = F.concat(F.lit(ROOT), F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("bits"), F.col("depth"), F.lit("0"))))
    buckets = saved(bucket_sizes(rows, limit_bytes).withColumn("shard", name), "directory")
    shallowest = buckets.agg(F.min("depth")).first()[0] or 0
    entry = F.call_function("shiftright", F.col("bits"), F.col("depth") - shallowest).alias("entry")
    directory = saved(buckets.groupBy(entry).agg(F.collect_list(F.struct("depth", "bits", "shard")).alias("below")), "directory-entries")
    own = F.filter("below", lambda b: prefix(F.col("hashed"), b["depth"]) == b["bits"])[0]["shard"]
    column = "shard"
    while column in map(str.lower, documents.columns):
        column += "_"
    folder = new_folder(documents.sparkSession, "shards")
    (rows.withColumn("entry", prefix(F.col("hashed"), shallowest)).join(directory, "entry").select("document.*", own.alias(column))
     .repartition(column).write.partitionBy(column).parquet(folder))
    schema = documents.select("doc_id", "text").schema.add(column, "string")
    written = documents.sparkSession.read.schema(schema).parquet(folder)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")
    return (written.select("doc_id", size, F.col(column).alias("shard")).join(buckets, "shard")
            .select("doc_id", "bytes", "depth", "shard", "shard_bytes", (F.col("shard_bytes") > limit_bytes).alias("oversized"),
                    F.concat(F.lit(f"{folder}/{column}="), "shard").alias("path")))
