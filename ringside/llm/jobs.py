"""One job per corpus operator, each over the whole tables of a data folder.

Every function takes the session and the folder that holds ``documents``,
``labels`` and ``embeddings`` as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.llm import (
    alignment, exact_copies, jaccard_join, language_model, minhash_forest, mixing, nearest_vectors, packing,
    personal_data, secret_scan, token_rollups, toxicity, whitening,
)
from ringside.session import scratch_path

#: Vocabulary file in the folder that TOKENIZER_DIR names, and its end-of-document id.
VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
#: The other tokenizer's model in the same folder.
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024

#: Half of a mixture's tokens come from long texts and half from short ones, and
#: other languages weigh more than their share of the corpus.
MIX_WEIGHTS = {"domain": {"long": 1.0, "short": 1.0}, "lang": {"en": 3.0}}
LONG_TEXT = 2000


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_form(text: Column) -> Column:
    """The domain of a document: long or short text."""
    return F.when(F.length(text) >= LONG_TEXT, "long").otherwise("short")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.find_personal_data(_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=90)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version.

    Loads the documents into a new rollup and returns its totals.
    """
    path = scratch_path(spark, "token-rollup")
    token_rollups.create_rollup(spark, path)
    return token_rollups.load_documents(_table(spark, data_dir, "documents"), path, tokenizer_path(),
                                        version="byte_bpe_50k", batch_id="documents")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its exact copies, the latest."""
    return exact_copies.exact_copies(_table(spark, data_dir, "documents"), keep="largest")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document, and whether its language's limit accepts it."""
    return language_model.classify_quality(_table(spark, data_dir, "documents"), trusted_ids(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken into a mixture of half the corpus's size."""
    docs = _table(spark, data_dir, "documents")
    return (mixing.mix_sources(docs, text_form(F.col("text")), tokenizer_path(), weights=MIX_WEIGHTS, epochs=3)
            .select("doc_id", "lang", "source", "copies"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"),
                        "spans", "n_random")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path(), END_ID, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 3 != 1
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), learn)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four strongest directions, whitened.

    ``deviation`` is null where it exceeds a long.
    """
    found = whitening.whiten(_table(spark, data_dir, "embeddings"), components=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document; groups as a digest."""
    found = alignment.align_tokenizers(_table(spark, data_dir, "documents"), tokenizer_path(),
                                       os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def near_duplicate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their two-word shingles, and who stays of each."""
    return minhash_forest.near_duplicates(_table(spark, data_dir, "documents"), words=2, percent=80)
