"""Which tokens of one tokenizer cover the same text as which of another.

Both tokenize a whole text, with words that were met before looked up; the places where both end a token cut it into groups.
Most of these places lie before a space, between words. They split a text into
windows of few tokens, and the same windows come back all the time: each is aligned
once and then looked up by its two tuples of ids.

How often two ids meet across the corpus is needed for every text. Tasks handle
texts in blocks, ask for the counts of the id pairs of a whole block at once, and
get them by a join, so no task ever holds the corpus's table of pairs.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ringside.llm import textblocks as tb
from ringside.llm import tokens as tk
from ringside.session import ship_package, stored

#: Words and windows that a worker process remembers between blocks.
REMEMBERED = 150_000
#: Bytes of text in a block.
BLOCK_BYTES = 2 << 20
#: Runs of white space from this length on are too long for the faster encoder's pattern.
LONG_BLANK = re.compile(r"\s{100000}")

#: The space before a word: one that follows no other white space.
WORD_START = re.compile(r"(?<=\S) (?=[\s\S])")

#: A block of texts: what is known of each text, then the id pairs of all of them and
#: in how many texts each is held, then which texts hold which pairs how many times.
BLOCK_SCHEMA = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
                "n_links array<long>, groups array<string>, pairs array<long>, held array<long>, "
                "text_ends array<long>, text_pairs binary, times binary")
_PER_TEXT = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
RESULT_SCHEMA = ", ".join(f"{c} long" for c in [*_PER_TEXT, "n_best", "count_sum"]) + ", groups string"


def _weave(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """One array of stretches: entries of ``a`` up to its first end, those of ``b`` up to its first end, ..."""
    out = np.empty(len(a) + len(b), np.result_type(a, b))
    a_counts, b_counts = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    out[np.arange(len(a)) + np.repeat(b_ends - b_counts, a_counts)] = a
    out[np.arange(len(b)) + np.repeat(a_ends, b_counts)] = b
    return out


def _entries(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all entries of lists with the given starts and sizes, one list after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class _Aligner:
    """Both encoders, and every window met so far by its ids of both tokenizers."""

    def __init__(self, vocabulary: str, ranks: bytes, model: bytes):
        known = {base64.b64decode(t): int(i) for t, i in (line.split(b" ") for line in ranks.split(b"\n"))}
        self.vocabulary, self.patient = vocabulary, None
        self.bytewise = tiktoken.Encoding("plain", pat_str=tk.SPLIT, mergeable_ranks=known, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(known.values()) + 1)
        for token, i in known.items():
            self.a_bytes[i] = token
        names = self.pieces.id_to_piece(list(range(self.pieces.get_piece_size())))
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        # Byte-level tokens never hold a space after another sign. If pieces do not either,
        # a text's tokens are those of its words.
        self.by_word = not any(re.search("[^▁]▁", name) for name in names)
        # Every id as text, followed by each of the signs that may follow it.
        self.ids = max(len(self.a_bytes), len(self.b_bytes))
        self.names = np.array([f"{i}{sign}" for sign in ",|;" for i in range(self.ids)], object)
        self.name_sizes = np.array([len(name) for name in self.names])
        self.forget()

    def forget(self) -> None:
        self.a_ids: dict[str, bytes | None] = {}
        self.b_ids: dict[str, bytes] = {}
        self.windows: dict[bytes, int] = {}
        self.groups: list[str] = []
        self.pair_numbers: dict[int, int] = {}
        self.n_groups = self.n_links = self.first_link = self.links = np.zeros(0, np.int64)

    def learn(self, words: set[str]) -> None:
        """Remember the ids of new words, each with a space before it."""
        for word, b in zip(words, self.pieces.encode(list(words), num_threads=1)):
            data = b" " + word.encode()
            a = (self.bytewise.encode_ordinary(" " + word) if len(word) < 100_000 or not LONG_BLANK.search(word)
                 else self.encode_patiently(" " + word))
            same = (b"".join(map(self.a_bytes.__getitem__, a)) == data
                    and b"".join(map(self.b_bytes.__getitem__, b)) == data)
            self.a_ids[word] = array("I", a).tobytes() if same else None
            self.b_ids[word] = array("I", b).tobytes()

    def encode_patiently(self, text: str) -> list[int]:
        if self.patient is None:
            self.patient = Tokenizer.from_str(self.vocabulary)
            self.patient.encode_special_tokens = True
        return self.patient.encode(text, add_special_tokens=False).ids

    def encode(self, text: str | None) -> tuple[bytes, bytes, bytes]:
        """A space and the text as bytes, and its ids by both tokenizers as 32-bit numbers.

        All are empty for texts without tokens: those whose tokens do not give back their bytes.
        """
        if not text:
            return b"", b"", b""
        words = WORD_START.split(text) if self.by_word else [text]
        new = set(words).difference(self.a_ids)
        if new:
            self.learn(new)
        a = list(map(self.a_ids.__getitem__, words))
        if None in a:
            return b"", b"", b""
        return b" " + text.encode(), b"".join(a), b"".join(map(self.b_ids.__getitem__, words))

    def align(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> None:
        """Remember the groups and overlapping id pairs of new windows, which end at the given cuts.

        Each stretch between two neighbouring token ends, of whichever tokenizer, lies
        in one token of both: these are the pairs that overlap.
        """
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.union1d(a_ends, b_ends)
        at_a, at_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        a_shared, b_shared = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        text = _weave(a + self.ids * a_shared, b + 2 * self.ids * b_shared,
                      np.flatnonzero(a_shared) + 1, np.flatnonzero(b_shared) + 1)
        joined, upto = "".join(self.names[text].tolist()), np.cumsum(self.name_sizes[text])[a_cuts + b_cuts - 1]
        self.groups += map(joined.__getitem__, map(slice, [0, *upto[:-1].tolist()], (upto - 1).tolist()))
        last = a_ends[a_cuts - 1]
        n_links = np.diff(np.searchsorted(ends, last, "right"), prepend=0)
        pairs, which = np.unique(a[at_a] << 32 | b[at_b], return_inverse=True)
        numbers = np.array([self.pair_numbers.setdefault(p, len(self.pair_numbers)) for p in pairs.tolist()], np.int64)
        self.first_link = np.append(self.first_link, len(self.links) + np.cumsum(n_links) - n_links)
        self.n_links = np.append(self.n_links, n_links)
        self.n_groups = np.append(self.n_groups, np.diff(np.cumsum(a_shared)[a_cuts - 1], prepend=0))
        self.links = np.append(self.links, numbers[which])

    def find(self, data: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows of whole token sequences over the same bytes, and the last byte's end of each.

        A window ends where both have a token end and the next byte is a space, or none.
        """
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        anchor = np.zeros(len(data) + 1, bool)
        anchor[b_ends] = True
        anchor[:-1] &= data == 32
        a_cuts = np.flatnonzero(anchor[a_ends]) + 1
        ends = a_ends[a_cuts - 1]
        b_cuts = np.searchsorted(b_ends, ends) + 1
        # The ids of a window as one key; those of the second tokenizer are marked.
        ids = _weave(a, b | 1 << 31, a_cuts, b_cuts).astype(np.uint32).tobytes()
        at = ((a_cuts + b_cuts) * 4).tolist()
        keys = list(map(ids.__getitem__, map(slice, [0, *at[:-1]], at)))
        first_new = len(self.windows)
        found = np.array([self.windows.setdefault(key, len(self.windows)) for key in keys], np.int64)
        new = np.unique(found, return_index=True)
        new = new[1][new[0] >= first_new]
        if len(new):
            a_counts, b_counts = np.diff(a_cuts, prepend=0)[new], np.diff(b_cuts, prepend=0)[new]
            self.align(a[_entries(a_cuts[new] - a_counts, a_counts)], b[_entries(b_cuts[new] - b_counts, b_counts)],
                       np.cumsum(a_counts), np.cumsum(b_counts))
        return found, ends


@lru_cache(maxsize=1)
def _aligner(vocabulary: str, ranks: bytes, model: bytes) -> _Aligner:
    """One worker process's aligner, kept from task to task."""
    return _Aligner(vocabulary, ranks, model)


def _small(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, each as short as the largest allows."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0))).tobytes()


def _numbers(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // max(count, 1) or 1}").astype(np.int64)


def _block(aligner: _Aligner, ids: list, texts: list, digest: bool) -> dict:
    """The row of one block of texts, without its number."""
    data, a, b = zip(*map(aligner.encode, texts))
    window, ends = aligner.find(np.frombuffer(b"".join(data), np.uint8),
                                *(np.frombuffer(b"".join(ids), np.uint32).astype(np.int64) for ids in (a, b)))
    last = np.searchsorted(ends, np.cumsum([len(d) for d in data]), "right")
    parts = list(map(aligner.groups.__getitem__, window.tolist()))
    groups = [";".join(parts[i:j]) for i, j in zip([0, *last[:-1].tolist()], last.tolist())]
    if digest:
        groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]

    def per_text(of_window: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(of_window)))[last], prepend=0)

    sizes = aligner.n_links[window]
    n_links = per_text(sizes)
    links = aligner.links[_entries(aligner.first_link[window], sizes)]
    # Pairs of this block, numbered in the order of the worker's own numbers.
    own = np.bincount(links, minlength=len(aligner.pair_numbers)) > 0
    number = np.cumsum(own) - 1
    pairs = np.fromiter(aligner.pair_numbers, np.int64, len(own))[own]
    held, times = np.unique(np.repeat(np.arange(len(texts)), n_links) * max(len(pairs), 1) + number[links],
                            return_counts=True)
    text, pair = np.divmod(held, max(len(pairs), 1))
    return {"doc_id": ids, "n_a": [len(x) // 4 for x in a], "n_b": [len(x) // 4 for x in b],
            "n_groups": per_text(aligner.n_groups[window]), "n_links": n_links, "groups": groups,
            "pairs": pairs, "held": np.bincount(pair, minlength=len(pairs)),
            "text_ends": np.searchsorted(text, np.arange(len(texts)), "right"),
            "text_pairs": _small(pair), "times": _small(times)}


def _totals(ends: np.ndarray, pairs: bytes, times: bytes, values: list[np.ndarray]) -> list[np.ndarray]:
    """Sums over the links of each text of a block, for values given by pair."""
    pairs, times = _numbers(pairs, ends[-1]), _numbers(times, ends[-1])
    return [np.diff(np.concatenate(([0], np.cumsum(v[pairs] * times)))[ends], prepend=0) for v in values]


def align_tokenizers(docs: DataFrame, vocabulary_path: str, model_path: str, digest: bool = False) -> DataFrame:
    """Groups of tokens of two tokenizers that cover the same bytes of each text.

    ``docs`` needs ``doc_id`` (long) and ``text``. Tokenizer A is a byte-level BPE
    vocabulary in the ``tokenizers`` JSON format and reads a space before the text;
    tokenizer B is a ``sentencepiece`` model, which adds that space itself. Names of
    special tokens inside a text are ordinary text.

    Output, one row per row of ``docs``: ``doc_id``, the numbers of tokens ``n_a`` and
    ``n_b``, of groups ``n_groups`` and of overlapping token pairs ``n_links``;
    ``n_best``, the links whose id pair is held by as many texts as any pair of the same
    A id; ``count_sum``, the number of texts that hold the id pair, summed over links;
    and ``groups`` as ``a1,a2|b1;a3|b2,b3``, or with ``digest`` its SHA-256 in
    hexadecimal, which takes less room.

    Texts that are null or empty, or whose tokens do not give back their bytes, have
    zeros and an empty ``groups``. Repeated rows count as texts of their own. Texts of any
    length are aligned whole. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.read.text(vocabulary_path, wholetext=True).first()[0]
    ranks = tk.read_vocabulary(spark, vocabulary_path)["ranks"]
    model = bytes(spark.read.format("binaryFile").load(model_path).select("content").first()[0])
    # Vocabularies have a fixed size.
    shared = spark.sparkContext.broadcast((content, ranks, model))
    schema = pa.schema([(f.name, _arrow(f.dataType.simpleString())) for f in
                        spark.createDataFrame([], BLOCK_SCHEMA).schema])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for first, last, _, _ in tb.blocks(texts, BLOCK_BYTES):
                if max(len(aligner.windows), len(aligner.a_ids)) > REMEMBERED:
                    aligner.forget()
                rows = slice(first, last)
                row = _block(aligner, ids[rows].to_pylist(), texts[rows].to_pylist(), digest) | {"block": number}
                number += 1
                yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                answers = row["answers"].values
                values = ([answers.field(c).cast(pa.int64()).to_numpy() for c in ("n", "best")]
                          if answers is not None else [np.zeros(0, np.int64)] * 2)
                count, best = _totals(row["text_ends"].values.to_numpy(), row["text_pairs"].as_py(),
                                      row["times"].as_py(), values)
                yield pa.RecordBatch.from_arrays(
                    [*[row[c].values for c in _PER_TEXT], pa.array(best), pa.array(count), row["groups"].values],
                    [*_PER_TEXT, "n_best", "count_sum", "groups"])

    blocks = stored(docs.select("doc_id", "text").mapInArrow(read, BLOCK_SCHEMA), "token-blocks")
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("at", "pair")).select(
        "block", "at", "pair.pairs", "pair.held")
    # A pair is one number, the A id in its upper half; an A id has at most as many pairs as B has ids.
    same_a = Window.partitionBy(F.shiftright("pairs", 32))
    counts = (asked.groupBy("pairs").agg(F.sum("held").alias("n"))
              .withColumn("best", F.col("n") == F.max("n").over(same_a)))
    answers = asked.join(counts, "pairs").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("at", "n", "best"))).alias("answers"))
    return blocks.drop("pairs", "held").join(answers, "block", "left").mapInArrow(finish, RESULT_SCHEMA)


def _arrow(kind: str) -> pa.DataType:
    plain = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.list_(plain[kind[6:-1]]) if kind.startswith("array") else plain[kind]
