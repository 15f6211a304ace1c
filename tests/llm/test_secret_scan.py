"""Known forms against plain patterns, and texts with very many keys."""

import random
import re
import time

from ringside.llm import secret_scan

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def plain_spans(text):
    """All known forms, found with one pattern each and sorted."""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_known_forms_match_the_plain_patterns(spark):
    rng = random.Random(5)
    # Made-up fragments of credentials in every combination.
    pieces = ["token", "API_KEY", "secret", "=", ":", " ", "'", '"', "AKIA", "B2C3D4E5F6G7", "0af3" * 7, "9b1c", "é",
              "😀", "\n", "abcdefgh", "x.y/z", "ſecret"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(3000)]
    texts.append(" ".join(texts))  # more matches than are placed together
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["base_spans"] for r in secret_scan.find_secrets(docs).collect()}
    assert got == {i: plain_spans(text) for i, text in enumerate(texts)}


def test_a_megabyte_of_keys_is_scanned_in_seconds(spark):
    rng = random.Random(6)
    # Made-up keys, all different, half of them behind a name.
    text = " ".join(("token=" if i % 2 else "") + f"{rng.getrandbits(160):040x}" for i in range(23_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    row = secret_scan.find_secrets(docs).first()
    assert row["base_spans"] == plain_spans(text) and row["n_hex"] == 23_000
    assert time.monotonic() - began < 60
