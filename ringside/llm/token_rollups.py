"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A change to the corpus never recounts it. Inserts add to the totals, deletes
subtract, and a revised count adds the difference. A rollup is a table of such
signed sums, one set per batch, and a list of the batches that were written to
their end; the totals are the sums of these. So a batch counts whole or not at
all. After a lost driver it is committed again, which changes nothing if it was
complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.llm import tokens
from ringside.session import stored

KEYS = ["source", "lang", "tokenizer"]
SUMS = "attempt string, source string, lang string, tokenizer string, documents long, tokens long"
COMMITS = "batch_id string, attempt string"


def create_rollup(spark: SparkSession, path: str) -> None:
    """An empty rollup at ``path``, which must not exist yet."""
    spark.createDataFrame([], SUMS).write.parquet(f"{path}/sums")
    spark.createDataFrame([], COMMITS).write.parquet(f"{path}/commits")


def _commits(spark: SparkSession, path: str) -> DataFrame:
    """The attempt that counts of each batch; two writers may have completed the same one."""
    return (spark.read.schema(COMMITS).parquet(f"{path}/commits")
            .groupBy("batch_id").agg(F.min("attempt").alias("attempt")))


def commit_changes(changes: DataFrame, path: str, batch_id: str) -> None:
    """Add one batch of document changes to the rollup at ``path``.

    ``changes`` has ``action`` (insert, delete or revise), the keys ``source``,
    ``lang`` and ``tokenizer``, ``tokens`` and, for revisions, ``old_tokens``.
    A null count is 0 and null keys are a group of their own; any other action
    adds nothing. Each row is one change, so repeated rows count repeatedly. A
    batch that the rollup already holds is left as it is; what a run that broke
    off has left behind never counts.
    """
    spark = changes.sparkSession
    if not _commits(spark, path).where(F.col("batch_id") == batch_id).isEmpty():
        return
    attempt = uuid.uuid4().hex
    new, old = (F.coalesce(c, F.lit(0)) for c in ("tokens", "old_tokens"))
    signed = (changes.withColumn("d", F.expr("case action when 'insert' then 1 when 'delete' then -1 else 0 end"))
              .withColumn("t", F.when(F.col("action") == "revise", new - old).otherwise(F.col("d") * new)))
    delta = (signed.groupBy(*KEYS)
             .agg(F.sum("d").cast("long").alias("documents"), F.sum("t").cast("long").alias("tokens"))
             .select(F.lit(attempt).alias("attempt"), *KEYS, "documents", "tokens"))
    delta.write.mode("append").parquet(f"{path}/sums")
    # One row is one file, which appears whole.
    spark.createDataFrame([(batch_id, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version, over all complete batches."""
    return (spark.read.schema(SUMS).parquet(f"{path}/sums").join(_commits(spark, path), "attempt", "left_semi")
            .groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")))


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` without its text, with ``provisional`` and exact ``tokens`` of each text.

    The provisional count is a quarter of the text's UTF-8 length, which needs
    no tokenizer. Null and empty texts have no tokens.
    """
    rough = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4).alias("provisional")
    return tokens.counted(docs.select("doc_id", "source", "lang", rough, "text"), tokenizer)


def load_documents(docs: DataFrame, path: str, tokenizer: str, version: str, batch_id: str) -> DataFrame:
    """Commit new documents to the rollup, then their exact counts; returns the totals.

    ``docs`` needs ``doc_id``, ``text``, ``source`` and ``lang``. The documents
    count from the first commit on with provisional token counts, and a second
    batch revises these to what the tokenizer gives.
    """
    counts = stored(token_counts(docs, tokenizer).withColumn("tokenizer", F.lit(version)), "token-counts")
    commit_changes(counts.select(F.lit("insert").alias("action"), *KEYS, F.col("provisional").alias("tokens"),
                                 F.lit(0).alias("old_tokens")), path, f"{batch_id}-arrival")
    commit_changes(counts.select(F.lit("revise").alias("action"), *KEYS, "tokens",
                                 F.col("provisional").alias("old_tokens")), path, f"{batch_id}-counts")
    return totals(docs.sparkSession, path)
