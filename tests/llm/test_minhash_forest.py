"""The forest against all pairs of made-up texts, and against the exact join on documents."""

import os
import re

import numpy as np

from ringside.llm import jaccard_join, minhash_forest

SCHEMA = "doc_id long, text string, n long, signature string, component string"


def all_pairs(texts, words, percent):
    """Set size and component of each text, by comparing every pair."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, "own", "column") for i, t in enumerate(texts)], SCHEMA)


def test_components_match_all_pairs(spark):
    # Made-up texts: groups of near copies of four originals, unrelated ones, copies and odd rows.
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(5000)]
    texts = [None, "", " \n\t ", "one", "One", "one", "a b", "a  B", "b a"]
    for _ in range(4):
        base = random.choice(words, 200)
        for _ in range(60):
            copy = base.copy()
            copy[random.integers(0, 200, random.integers(0, 9))] = "changed"
            texts.append(" ".join(copy))
    texts += [" ".join(random.choice(words, random.integers(1, 300))) for _ in range(200)]
    texts.append(" ".join(random.choice(words, 60_000)))
    rows = minhash_forest.near_duplicates(table(spark, texts), words=2, percent=80).collect()
    want = all_pairs(texts, 2, 80)
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_documents_have_the_components_of_the_exact_join(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    exact = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(docs, 2, 80).collect()}
    found = {r["doc_id"]: r["component_id"] for r in minhash_forest.near_duplicates(docs, 2, 80).collect()}
    assert found.keys() == exact.keys() and len(set(exact.values())) < len(exact)
    assert sum(found[k] == exact[k] for k in exact) >= 0.999 * len(exact)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "alone here", 0, "", ""), (7, "same text", 0, "", ""), (7, "same text", 0, "", ""),
            (None, "same text", 0, "", ""), (7, "other words", 0, "", "")]
    found = minhash_forest.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == {(None, 1, None, True), (7, 1, 7, True), (None, 1, 7, False)}
    assert minhash_forest.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
