"""Aligned tokenizers against a plain version that compares every pair of tokens."""

import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ringside.llm import alignment

SCHEMA = "doc_id long, text string, block string"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def byte_characters():
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def spans(ids, as_bytes):
    ends = np.cumsum([0, *[len(as_bytes(i)) for i in ids]]).tolist()
    return list(zip(ids, ends[:-1], ends[1:])), b"".join(map(as_bytes, ids))


def plain_alignment(texts, files):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    of_char = byte_characters()

    def a_bytes(i):
        return bytes(of_char[c] for c in first.id_to_token(i))

    def b_bytes(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    read = []
    for text in texts:
        a, all_a = spans(first.encode(" " + (text or ""), add_special_tokens=False).ids, a_bytes)
        b, all_b = spans(second.encode(text or ""), b_bytes)
        if not text or not all_a == all_b == b" " + text.encode():
            a, b = [], []
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for *_, e in a} & {f for *_, f in b})
        groups = [",".join(str(i) for i, _, e in a if low < e <= high) + "|"
                  + ",".join(str(j) for j, _, f in b if low < f <= high) for low, high in zip([0, *cuts], cuts)]
        read.append((a, b, groups, links))
    count, best = {}, {}
    for *_, links in read:
        for pair in set(links):
            count[pair] = count.get(pair, 0) + 1
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    return [(len(a), len(b), len(groups), len(links), sum(count[p] == best[p[0]] for p in links),
             sum(count[p] for p in links), ";".join(groups)) for a, b, groups, links in read]


def check(spark, texts, files, partitions=3):
    docs = spark.createDataFrame([(i, t, "own column") for i, t in enumerate(texts)], SCHEMA).repartition(partitions)
    rows = alignment.align_tokenizers(docs, *files).collect()
    got = {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups"])
           for r in rows}
    assert len(rows) == len(texts) and got == dict(enumerate(plain_alignment(texts, files)))


def test_odd_texts(spark, files):
    # Made-up texts with every kind of blank, script and token name.
    check(spark, [None, "", " ", "  ", "a", "a  b", " a ", "a\n\n b\t c", "<|endoftext|> <s> </s> <unk> <0x41>",
                  "▁x kept apart", "café naïve", "日本語 рус", "\U0001f600\U0001f601 !", "\x00a",
                  "same words again", "same words again", "123456 7.89", "don't", "　wide", "x" * 300], files)


def test_random_texts(spark, files):
    random = np.random.default_rng(5)
    parts = ["the", " ", " ", "  ", "unbelievable", "tokenizer", "ing", "\n", "é", "中", "7", "42", "'s", ".", ",", "Qz", "\U0001f4a9"]
    check(spark, ["".join(random.choice(parts, random.integers(1, 40))) for _ in range(300)], files, partitions=5)


def test_forgotten_windows_do_not_change_results(files):
    texts = [f"text {i} about {i % 7} things" for i in range(60)]
    aligner = alignment._Aligner(*_content(files))
    whole = alignment._block(aligner, list(range(60)), texts, True)
    aligner.forget()
    again = alignment._block(aligner, list(range(60)), texts, True)
    assert all(np.array_equal(whole[k], again[k]) for k in whole)


def _content(files):
    from ringside.llm import tokens
    with open(files[0], encoding="utf-8") as f, open(files[1], "rb") as m:
        text, model = f.read(), m.read()

    class Reader:  # stands in for a session that reads the one file
        read = property(lambda self: self)
        text = staticmethod(lambda path, wholetext: Reader())
        first = staticmethod(lambda: [text])
    return text, tokens.read_vocabulary(Reader(), files[0])["ranks"], model


def test_very_long_texts(files):
    aligner = alignment._Aligner(*_content(files))
    for text in ("word " * 200_000, "\n" * 1_200_000, "a" * 300_000):
        row = alignment._block(aligner, [1], [text], False)
        assert min(row["n_a"][0], row["n_b"][0], len(row["groups"][0])) > 1000


def test_empty_table(spark, files):
    assert alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), *files).collect() == []
