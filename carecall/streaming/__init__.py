"""Structured Streaming jobs over the change feed and posted documents.

Each job reads its source with `readStream` and writes each micro-batch with
`foreachBatch` as a Parquet version named by its batch id in the shared
folder, so a replayed batch rewrites the same version from the same inputs,
and the stream's checkpoint records which batches are done. Order-insensitive
jobs are streaming aggregations whose per-key state lives in Spark's state
store; each batch writes only the keys it changed. The feed may be
delivered late and repeated; every job's final tables are the same for any
split of the feed into batches.
"""
