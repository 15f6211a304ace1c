"""Learned operators on held-out rows, and the vector search against brute force."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringside.llm import jobs, language_model, nearest_vectors, toxicity


@pytest.fixture(scope="module")
def folder(sf_small):
    return sf_small.replace("sf0.001", "sf0.01")


def test_vectors_find_nine_tenths_of_the_nearest(spark):
    x = np.random.default_rng(3).normal(size=(600, 32))
    x[5:10] = x[4]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest_vectors(vectors, F.col("vec_id") % 5 == 0, 10).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        score = x @ x[query]
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != query][:10]
        hits += len(set(best) & set(found["vec_id"]))
        assert list(found.sort_values("rank")["rank"]) == list(range(1, 11))
    assert got["query_id"].nunique() == 120 and hits >= 0.9 * 1200


@pytest.mark.parametrize("spread, longest", [(0.5, 1), (0, 50)])
def test_vectors_of_uneven_length_are_found(spark, spread, longest):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(8000, 32)) * rng.lognormal(0, spread, (8000, 1))
    x[7] *= longest
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest_vectors(vectors, F.col("vec_id") % 40 == 0, 10).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        best = [i for i in np.argsort(-(x @ x[query])) if i != query][:10]
        hits += len(set(best) & set(found["vec_id"]))
    assert hits >= 0.9 * 2000


def test_trusted_text_is_accepted_and_most_junk_is_not(spark, folder):
    judged = jobs.document_quality(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert judged.loc[judged["quality"] == 1, "accepted"].mean() >= 0.98
    assert judged.loc[judged["quality"] == 0, "accepted"].mean() <= 0.5


@pytest.mark.parametrize("kind", [r"(?<!\S)(?P<word>\S+)(?: (?P=word)){4}", r"[%&$#*]{3}", "!!", r"\|.*\|"])
def test_each_kind_of_junk_is_rejected(judged_junk, kind):
    accepted = judged_junk.loc[[re.search(kind, text) is not None for text in judged_junk["text"]], "accepted"]
    assert len(accepted) >= 5 and accepted.mean() <= 0.2


@pytest.fixture(scope="module")
def judged_junk(spark, folder):
    return jobs.document_quality(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet").where("quality = 0"), "doc_id").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), "doc_id").toPandas()


@pytest.mark.parametrize("first, blank", [(0x430, " "), (0x4E00, "")])
def test_junk_in_other_scripts_is_rejected(spark, first, blank):
    # Made-up words: trusted texts share 30 of them, and junk has others of the same script.
    rng = np.random.default_rng(5)
    words = ["".join(chr(first + c) for c in rng.integers(0, 30, 4)) if blank else chr(first + i) for i in range(60)]
    rows = [(i, blank.join(rng.choice(words[30:] if i >= 100 else words[:30], 80)), "xx") for i in range(110)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_model.classify_quality(docs, docs.where("doc_id < 90").select("doc_id")).toPandas()
    assert got.loc[got["doc_id"] < 100, "accepted"].mean() >= 0.95
    assert not got.loc[got["doc_id"] >= 100, "accepted"].any()


def test_perplexity_is_that_of_the_smoothed_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PRIOR", 0)
    rng = np.random.default_rng(6)
    texts = [" ".join(w for w, x in zip("abcdefghijkl", rng.random(12)) if x < 0.5) + " z" for _ in range(60)]
    counts = [Counter(), Counter(), Counter()]
    for text in texts:
        marked = ["<", "<", *text.split(), ">"]
        counts[2].update(zip(marked, marked[1:], marked[2:]))
    for k in (1, 0):
        counts[k].update(gram[1:] for gram in counts[k + 1])

    def discount(found, n):
        few = [sum(x == k for x in found.values()) for k in (1, 2, 3, 4)]
        ratio = few[0] / (few[0] + 2 * few[1]) if few[0] and few[1] else 0.5
        k = min(n, 3)
        return min(max(k - (k + 1) * ratio * (few[k] / few[k - 1] if few[k - 1] else 0.5), 0.1), k - 0.1)

    def chance(gram):
        if not gram:
            return 1 / (len(counts[0]) + 1)
        found = counts[len(gram) - 1]
        same = {g: n for g, n in found.items() if g[:-1] == gram[:-1]}
        if not same:
            return chance(gram[1:])
        own = found[gram] - discount(found, found[gram]) if gram in found else 0
        return (own + sum(discount(found, n) for n in same.values()) * chance(gram[1:])) / sum(same.values())

    new = ["a c b q z", "l k", "b d f z", "q"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts + new)], "doc_id long, text string, lang string")
    got = language_model.classify_quality(docs, docs.where(f"doc_id < {len(texts)}").select("doc_id")).toPandas()
    got = got.set_index("doc_id")["perplexity"]
    for i, text in enumerate(new, len(texts)):
        marked = ["<", "<", *text.split(), ">"]
        logs = [math.log(chance(gram)) for gram in zip(marked, marked[1:], marked[2:])]
        assert got[i] == pytest.approx(math.exp(-sum(logs) / len(logs)))


def test_quality_without_trusted_text_accepts(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    nobody = spark.createDataFrame([], "doc_id long")
    got = {r["doc_id"]: r["accepted"] for r in language_model.classify_quality(docs, nobody).collect()}
    assert got == {1: True, 2: False}


def test_insults_are_found_in_held_out_texts_even_when_spaced_out(spark, folder):
    scores = jobs.toxicity_scores(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    held = scores[scores["held_out"] & (scores["lang"] == "en")]
    assert held.loc[held["toxic"] == 1, "predicted"].mean() >= 0.8
    assert held.loc[held["toxic"] == 0, "predicted"].mean() <= 0.02


def test_toxicity_without_labels_gives_one_score(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels, F.lit(True)).collect()
    assert len(got) == 2 and len({r["score"] for r in got}) == 1
