"""Byte-level BPE token ids of whole texts, many texts at a time.

A token never spans the place where a blank follows a visible character, so a
text can be cut there and the pieces encoded on their own. Natural text repeats
such pieces, and each distinct piece of a block is encoded once.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from ringside.llm import textblocks as tb
from ringside.session import ship_package

#: How this tokenizer family splits text before merging bytes.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")

#: Of each byte: 1 visible ASCII, 2 more for a letter, 4 blank or line feed,
#: 8 more for a comma or full stop.
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = 1
_KINDS[[*range(65, 91), *range(97, 123)]] = 3
_KINDS[[10, 32]] = 4
_KINDS[[44, 46]] = 9

#: Pieces whose ids a worker process remembers between blocks.
REMEMBERED = 500_000

_ENCODERS: dict[int, tuple[tiktoken.Encoding, dict[int, bytes]]] = {}


def read_vocabulary(spark: SparkSession, path: str) -> dict:
    """Ranks and special tokens of a ``tokenizers`` JSON file with byte-level BPE.

    The file is read through Spark, so it may be in any store the session
    reads. A vocabulary has a fixed size and can be broadcast.
    """
    content = json.loads(spark.read.text(path, wholetext=True).first()[0])
    special = {t["content"]: t["id"] for t in content["added_tokens"] if t["special"]}
    # The format writes bytes as printable characters: these stand for themselves,
    # the others follow from code point 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    as_byte = {chr(b): b for b in plain}
    as_byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    ranks = {bytes(as_byte[c] for c in token): i
             for token, i in content["model"]["vocab"].items() if token not in special}
    return {"ranks": b"\n".join(base64.b64encode(t) + b" %d" % i for t, i in ranks.items()),
            "special": special}


def encoder(vocabulary: dict) -> tuple[tiktoken.Encoding, dict[int, bytes]]:
    """A vocabulary's encoder and remembered pieces, kept per worker process."""
    key = hash(vocabulary["ranks"])
    if key not in _ENCODERS:
        ranks = {base64.b64decode(t): int(i)
                 for t, i in (line.split(b" ") for line in vocabulary["ranks"].split(b"\n"))}
        bpe = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                                special_tokens=vocabulary["special"])
        _ENCODERS[key] = bpe, {}
    return _ENCODERS[key]


def _cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts of the pieces that can be encoded on their own.

    A cut is safe before a blank or line feed that follows a visible ASCII
    character or a Latin letter of two bytes, and between an ASCII letter and a
    comma or full stop. Other characters may be blanks themselves and are never
    cut after.
    """
    kind = _KINDS[data]
    visible = (kind & 3) > 0
    visible[1:] |= data[:-1] == 0xC3
    cut = np.zeros(len(data), bool)
    cut[1:] = ((kind[1:] == 4) & visible[:-1]) | ((kind[1:] == 9) & (kind[:-1] == 3))
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(cut)


def _encode(bpe: tiktoken.Encoding, pieces: list[bytes], special: tuple[bytes, ...]) -> list[bytes]:
    """Each piece's ids as bytes.

    The pieces are encoded in one call, joined by carriage returns. That is a
    token of its own between pieces which neither hold one nor end in a blank;
    other pieces, and those with special tokens, are encoded alone.
    """
    joined = b"\r".join(pieces)
    odd = {i for i, p in enumerate(pieces) if p[-1] in b" \n\t\v\f" or p[-1] > 127 and p[-2:-1] != b"\xc3"}
    if b"\r" in joined.replace(b"\r", b"", len(pieces) - 1) or any(s in joined for s in special):
        odd |= {i for i, p in enumerate(pieces) if b"\r" in p or any(s in p for s in special)}
    alone = {i: np.array(bpe.encode(pieces[i].decode(), allowed_special="all"), np.uint32).tobytes()
             for i in odd}
    plain = [p for i, p in enumerate(pieces) if i not in alone] if alone else pieces
    if not plain:
        return list(alone.values())
    ids = np.asarray(bpe.encode_to_numpy(b"\r".join(plain).decode(), disallowed_special=()), np.uint32)
    cuts = np.flatnonzero(ids == bpe.encode_single_token("\r"))
    raw, a = ids.tobytes(), np.concatenate(([0], cuts + 1)) * 4
    found = map(lambda x, y: raw[x:y], a.tolist(), np.append(cuts, len(ids)).__mul__(4).tolist())
    return [alone[i] if i in alone else next(found) for i in range(len(pieces))] if alone else list(found)


def token_blocks(column: pa.Array, vocabulary: dict
                 ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with their token ids: first row, row after the last, ids, bounds.

    Strings of special tokens in a text become the special ids. Null and empty
    texts have no ids.
    """
    bpe, known = encoder(vocabulary)
    special = tuple(s.encode() for s in vocabulary["special"])
    for first, last, data, bounds in tb.blocks(column):
        starts = _cuts(data, bounds)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        which, distinct = pd.factorize(tb.hash_spans(data, starts, ends, fold=False))
        one = np.empty(len(distinct), np.int64)
        one[which] = np.arange(len(which))
        raw = data.tobytes()
        if len(known) > REMEMBERED:
            known.clear()
        keys = distinct.tolist()
        new = [(key, raw[a:b]) for key, a, b in zip(keys, starts[one].tolist(), ends[one].tolist())
               if key not in known]
        known.update(zip((key for key, _ in new), _encode(bpe, [piece for _, piece in new], special)))
        encoded = [known[key] for key in keys]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        flat = np.frombuffer(b"".join(encoded), np.uint32)
        begins = np.cumsum(sizes) - sizes
        taken = sizes[which]
        total = np.concatenate(([0], np.cumsum(taken)))
        ids = flat[np.arange(total[-1]) + np.repeat(begins[which] - total[:-1], taken)]
        yield first, last, ids, total[np.searchsorted(starts, bounds)]


def counted(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``tokens``, the number of tokens of each text, in place of ``text``.

    Null and empty texts have none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = read_vocabulary(spark, tokenizer)
    others = [f for f in docs.schema.fields if f.name != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(bounds) for _, _, _, bounds in token_blocks(batch.column(len(others)), vocabulary)]
            sizes = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sizes, pa.int64())],
                                             [*[f.name for f in others], "tokens"])

    return (docs.select(*[f.name for f in others], "text")
            .mapInArrow(count, StructType([*others, StructField("tokens", LongType())])))
