"""Document operators against brute-force versions on small tables with odd rows.

All texts, addresses, numbers and keys here are made up for the tests.
"""

import hashlib
import os
import re
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ringside.llm import exact_copies, jaccard_join, mixing, packing, personal_data, secret_scan, token_rollups
from ringside.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, _id string, digest string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark, texts):
    """Documents with ids from 0, a repeated row, a null id, and columns that could clash."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    words = [f"w{i}" for i in range(120)]
    long = " ".join(words)
    near = [" ".join([*words[:k], f"new{k}", *words[k + 1:]]) for k in range(0, 120, 3)]
    return table(spark, [long, long.upper(), *near, None, "", "  \n ", "one", "One", "Élan é", "élan é",
                         " ".join(words[::-1] * 40), "a b c", "a  b c"])


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies_match_brute_force(docs):
    groups = {}
    rows = [(r["doc_id"], fold(r["text"])) for r in docs.collect()]
    for doc_id, text in rows:
        groups.setdefault(text, []).append(doc_id)
    got = exact_copies.exact_copies(docs, "largest").collect()
    assert len(got) == len(rows) and sum(r["kept"] for r in got) == len(groups)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_digest[r["text_sha256"]]
        assert r["group_size"] == len(ids) and r["doc_id"] in ids
        assert r["keep_id"] == max((i for i in ids if i is not None), default=None)


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, words, percent):
    docs = docs.where("doc_id is not null")
    sets, root = {}, {}
    for r in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", fold(r["text"]))
        sets[r["doc_id"]] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
        root[r["doc_id"]] = r["doc_id"]
    for a in sorted(sets):
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = jaccard_join.near_duplicates(docs, words, percent).collect()
    assert len(got) == docs.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        k: (len(sets[k]), root[k]) for k in sets}


def test_packing_round_trip(docs):
    docs = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    bpe, pieces, bins = Tokenizer.from_file(VOCABULARY), {}, {}
    for r in packing.pack_documents(docs, VOCABULARY, 2, 64).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for r in docs.collect():
        ids, at = np.array([*bpe.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for k, p in enumerate(sorted(pieces[r["doc_id"]], key=lambda p: p["piece"])):
            assert (p["piece"], p["start"]) == (k, at) and (k == 0 or p["length"] == 64)
            assert zlib.crc32(ids[at:at + p["length"]].tobytes()) == p["ids_crc32"]
            at += p["length"]
        assert at == len(ids)
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_bins_are_few():
    counts = {int(k): int(n) for k, n in enumerate(np.random.default_rng(1).integers(0, 40, 101)) if k}
    rows = packing.plan_bins(counts, 100)
    placed = {}
    for length, first, last, *_ in rows:
        placed[length] = placed.get(length, 0) + last - first
    assert placed == {k: n for k, n in counts.items() if n}
    bins = max(b + -(-(last - first) // per) for _, first, last, b, per, _ in rows)
    # Pieces over half a bin are apart; what is at least t long fits only beside those up to 100 - t.
    least = max(sum(n for k, n in counts.items() if k > 50) + max(0, -(-(
        sum(k * n for k, n in counts.items() if t <= k <= 50)
        - sum((100 - k) * n for k, n in counts.items() if 50 < k <= 100 - t)) // 100)) for t in range(1, 51))
    assert bins <= 1.02 * least + 1


def test_mixture_meets_budgets_and_passes_shortages_to_siblings(spark):
    rows = [(i, "abcd" * 10, "en" if i % 4 else "de", f"s{i % 2}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix_sources(docs, F.lit("all"), VOCABULARY, 0.8, epochs=1)
    got = {r["lang"]: r["n"] for r in mixed.groupBy("lang").agg(F.sum("copies").alias("n")).collect()}
    assert got["de"] == 1000 and 2190 <= got["en"] <= 2200
    again = {r["doc_id"] for r in mixing.mix_sources(docs, F.lit("all"), VOCABULARY, 0.8, epochs=1).where("copies = 1").collect()}
    assert again == {r["doc_id"] for r in mixed.where("copies = 1").collect()}


def test_rollup_takes_each_batch_once(spark):
    path = scratch_path(spark, "rollup")
    token_rollups.create_rollup(spark, path)
    changes = spark.createDataFrame(
        [("insert", "a", None, "v1", 10, None), ("insert", "a", None, "v1", 5, None),
         ("revise", "a", None, "v1", 7, 5), ("delete", "a", None, "v1", 10, None), ("odd", "b", "en", "v1", 9, None)],
        "action string, source string, lang string, tokenizer string, tokens long, old_tokens long")
    for _ in range(2):
        token_rollups.commit_changes(changes, path, "one")
    rows = {r["source"]: (r["documents"], r["tokens"]) for r in token_rollups.totals(spark, path).collect()}
    assert rows == {"a": (1, 7), "b": (0, 0)}


def test_a_batch_that_was_broken_off_is_committed_whole_later(spark):
    path = scratch_path(spark, "rollup")
    token_rollups.create_rollup(spark, path)
    # Made up: what is left of a run that ended before it listed its batch.
    spark.createDataFrame([("lost", "a", "en", "v1", 3, 99)], token_rollups.SUMS).write.mode("append").parquet(f"{path}/sums")
    assert token_rollups.totals(spark, path).isEmpty()
    changes = spark.createDataFrame([("insert", s, "en", "v1", 10, None) for s in "ab"],
                                    "action string, source string, lang string, tokenizer string, tokens long, old_tokens long")
    token_rollups.commit_changes(changes, path, "one")
    assert sorted(map(tuple, token_rollups.totals(spark, path).collect())) == [
        ("a", "en", "v1", 1, 10), ("b", "en", "v1", 1, 10)]


def test_loaded_documents_have_the_totals_of_a_plain_count(spark, docs):
    encode = Tokenizer.from_file(VOCABULARY).encode
    want = {}
    for r in docs.collect():
        n, tokens = want.get((r["source"], r["lang"]), (0, 0))
        want[r["source"], r["lang"]] = n + 1, tokens + len(encode(r["text"] or "", add_special_tokens=False).ids)
    for table, expected in ((docs, want), (docs.limit(0), {})):
        path = scratch_path(spark, "rollup")
        token_rollups.create_rollup(spark, path)
        got = token_rollups.load_documents(table, path, VOCABULARY, "v1", "all").collect()
        assert {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in got} == expected


def test_mixture_takes_odd_rows_with_their_leaves(spark, docs):
    """Null languages and sources, empty texts, repeated rows and a column named like the result's."""
    mixed = mixing.mix_sources(docs.withColumn("copies", F.lit("mine")), F.lit(None).cast("string"), VOCABULARY, 1.0)
    assert mixed.columns == [*docs.columns, "copies"] and mixed.count() == docs.count()
    assert mixed.where("text != ''").agg(F.min("copies"), F.max("copies")).first() == (1, 1)


def test_personal_data_forms_and_tagger(spark):
    texts = ["mail a@b.example.c@d.example or _x@y", "at 1.2.3.4.5.6.7.8 and 300.1.1.1", None, "",
             "é pay 4111 1111 1111 1111 or 4111111111111112", "call +1 (212) 555-0142, not (212) 555-0143 now"]
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert got[0]["base_sha256"] == hashlib.sha256(
        ",".join(f"email:{m.start()}:{m.end()}" for m in email.finditer(texts[0])).encode()).hexdigest()
    assert got[1]["n_ip"] == 2 and got[2]["spans"] == got[3]["spans"] == ""
    assert got[4]["n_card"] == 1 and got[4]["spans"] == "card:6:25,card:29:45"
    assert got[5]["n_phone"] == 1 and got[5]["n_tagged"] == 1


def test_secret_forms_and_random_strings(spark):
    texts = ["é token = 'abcdefgh' token=short", "AKIA" + "A1" * 6 + " " + "0af3" * 8, None, "",
             "key Zk3+x9Qp/7LmT2vB8nRw5YhJ4sDf6GaC1eUo0iXt", "the thisisaverylongidentifiername " + "ab" * 30]
    got = {r["doc_id"]: r["spans"] for r in secret_scan.find_secrets(table(spark, texts)).collect()}
    assert got[0] == "assign:2:19" and got[1] == "access:0:16,hex:17:49"
    assert got[4] == "random:4:44" and "random" not in got[5]
    assert got[2] == got[3] == ""


@pytest.mark.parametrize("alphabet, length", [
    (string.digits, 31), ("0123456789abcdef", 31), (string.ascii_uppercase + "234567", 100),
    (string.ascii_uppercase, 100), (string.ascii_lowercase, 100), (string.ascii_letters + string.digits + "+/", 100)])
def test_random_keys_of_every_encoding_are_found(spark, alphabet, length):
    rng = np.random.default_rng(8)
    keys = ["".join(rng.choice(list(alphabet), length)) for _ in range(20)]
    written = "thequickbrownfoxjumpsoverthelazydogandthenthefoxsleepsintheshadeofthetreesuntiltheeveningcomes"
    patterned = ["0123456789" * 3, "a" * 50 + "z" * 50, written, written.upper()]
    got = {r["doc_id"]: r["n_random"] for r in secret_scan.find_secrets(table(spark, keys + patterned)).collect()}
    assert sum(got[i] for i in range(20)) >= (18 if length == 100 else 10) and not any(got[i] for i in range(20, 24))


def test_empty_table(spark):
    none = table(spark, ["x"]).limit(0)
    for found in (exact_copies.exact_copies(none), jaccard_join.near_duplicates(none),
                  packing.pack_documents(none, VOCABULARY, 2, 64), secret_scan.find_secrets(none),
                  personal_data.find_personal_data(none), mixing.mix_sources(none, F.lit("a"), VOCABULARY)):
        assert found.count() == 0
