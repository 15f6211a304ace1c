"""Personal data in texts: fixed forms, and what a conditional random field adds.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual
forms are found by pattern. A linear-chain conditional random field over word
shapes (Lafferty et al., 2001) then tags what is written differently, such as a
phone number without a country code or a mistyped card number. It is trained in
moments from a small labelled table.

A shape says what a word is made of, not which word it is. Words without digits
and @ have the same shape everywhere, so chains are the stretches of text around
other words, and a batch of many chains is decoded together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ringside.llm import textblocks as tb
from ringside.llm.personal_data_examples import EXAMPLES
from ringside.session import ship_package

KINDS = ["email", "ip", "card", "phone"]
#: Plain words kept on either side of a word with digits or @.
CONTEXT = 2

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int, int]  # kind, start, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and domain, found from the @ outwards in linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            end = domain.end()
        at = text.find("@", max(end, at + 1))


def _luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def fixed_forms(text: str) -> list[Span]:
    """Personal data in its usual forms, by kind and then start."""
    spans = [(0, a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((3, *m.span()))
    return spans


_IS = {name: np.isin(np.arange(256), list(chars)) for name, chars in {
    "digit": b"0123456789", "at": b"@", "dot": b".", "hyphen": b"-",
    "letter": bytes([*range(65, 91), *range(97, 123), *range(128, 256)])}.items()}
_TELLING = _IS["digit"] | _IS["at"]
_FIRST = np.full(256, 4)
_FIRST[_IS["digit"]], _FIRST[ord("+")], _FIRST[ord("(")], _FIRST[_IS["letter"]] = 0, 1, 2, 3
#: Upper ends of the ranges into which digit counts fall.
_DIGITS = np.array([0, 1, 2, 3, 4, 7, 12, 15, 19])
#: Values of each feature: digits of the word, of the ones before and after,
#: letters and @, dots, hyphens, first character.
SIZES = [10, 11, 11, 6, 5, 4, 5]
OFFSETS = np.concatenate(([0], np.cumsum(SIZES)[:-1]))


def _counts(data: np.ndarray, which: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many bytes of a class each of the words has."""
    total = np.concatenate(([0], np.cumsum(which[data], dtype=np.int32)))
    return total[ends] - total[starts]


def chains(data: np.ndarray, bounds: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words around telling ones: starts, ends, rows, and whether a word starts a chain."""
    starts, ends, first = tb.words(data, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    telling = np.flatnonzero(_counts(data, _TELLING, starts, ends))
    near = telling[:, None] + np.arange(-CONTEXT, CONTEXT + 1)
    near = np.clip(near, first[row[telling]][:, None], first[row[telling] + 1][:, None] - 1)
    kept = np.unique(near)
    new = np.ones(len(kept), bool)
    new[1:] = (np.diff(kept) > 1) | (np.diff(row[kept]) > 0)
    return starts[kept], ends[kept], row[kept], new


def shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, new: np.ndarray) -> np.ndarray:
    """The features of each word of the chains, as columns of the weight table."""
    count = {name: _counts(data, which, starts, ends) for name, which in _IS.items()}
    digits = np.searchsorted(_DIGITS, count["digit"])
    before, after = np.full(len(digits), 10), np.full(len(digits), 10)
    before[1:] = np.where(new[1:], 10, digits[:-1])
    after[:-1] = np.where(new[1:], 10, digits[1:])
    makeup = 3 * (count["letter"] > 0) + np.minimum(count["at"], 2)
    return np.stack([digits, before, after, makeup, np.minimum(count["dot"], 4),
                     np.minimum(count["hyphen"], 3), _FIRST[data[starts]]], 1) + OFFSETS


def _aligned(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of each chain, longest first."""
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(new)))
    order = np.argsort(-length, kind="stable")
    return first[order], length[order]


def decode(features: np.ndarray, new: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best labels of all chains (Viterbi), one step for all chains at a time."""
    emission = weights[features].sum(1)
    label = np.zeros(len(new), np.int64)
    if not len(new):
        return label
    first, length = _aligned(new)
    score, back = emission[first], np.zeros(emission.shape, np.int8)
    alive = np.searchsorted(-length, -np.arange(1, length[0] + 1), "right")
    for t in range(1, length[0]):
        n = alive[t]
        step = score[:n, :, None] + moves
        back[first[:n] + t] = step.argmax(1)
        score[:n] = step.max(1) + emission[first[:n] + t]
    label[first + length - 1] = score.argmax(1)
    for t in range(length[0] - 1, 0, -1):
        at = first[:alive[t]] + t
        label[at - 1] = back[at, label[at]]
    return label


def _gradient(features: np.ndarray, new: np.ndarray, gold: np.ndarray, weights: np.ndarray,
              moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed minus expected counts of features and moves (forward-backward)."""
    emission = np.exp(weights[features].sum(1))
    table, labels = np.exp(moves), emission.shape[1]
    up, down = np.zeros_like(weights), np.zeros_like(moves)
    np.add.at(up, (features, gold[:, None]), 1)
    inside = np.flatnonzero(~new)
    np.add.at(down, (gold[inside - 1], gold[inside]), 1)
    for first, length in zip(*_aligned(new)):
        e = emission[first:first + length]
        alpha, beta = np.empty((length, labels)), np.ones((length, labels))
        alpha[0] = e[0] / e[0].sum()
        for t in range(1, length):
            alpha[t] = alpha[t - 1] @ table * e[t]
            alpha[t] /= alpha[t].sum()
        for t in range(length - 2, -1, -1):
            beta[t] = table @ (e[t + 1] * beta[t + 1])
            beta[t] /= beta[t].sum()
        state = alpha * beta
        np.subtract.at(up, features[first:first + length], (state / state.sum(1, keepdims=True))[:, None])
        for t in range(1, length):
            pair = alpha[t - 1][:, None] * table * (e[t] * beta[t])
            down -= pair / pair.sum()
    return up, down


def train(examples: Sequence[str], steps: int = 150, decay: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and of moves between labels; label 0 is anything else."""
    texts, marks = [], []
    for line in examples:
        text, spans = "", []
        for part in re.split(r"(\{[^}]*\})", line):
            if part.startswith("{"):
                kind, words = part[1:-1].split(" ", 1)
                spans.append((len(text), len(text) + len(words), KINDS.index(kind) + 1))
                part = words
            text += part
        texts.append(text)
        marks.append(spans)
    data, bounds = tb.text_bytes(pa.array(texts))
    starts, ends, row, new = chains(data, bounds)
    gold = np.array([next((k for a, b, k in marks[r] if s < b and a < e), 0)
                     for r, s, e in zip(row, starts - bounds[row], ends - bounds[row])])
    features = shapes(data, starts, ends, new)
    labels = len(KINDS) + 1
    weights, moves = np.zeros((sum(SIZES), labels)), np.zeros((labels, labels))
    speed = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(steps):  # gradient ascent with steps scaled by past gradients
        for x, g, seen in zip((weights, moves), _gradient(features, new, gold, weights, moves), speed):
            g -= decay * x
            seen += g * g
            x += 0.5 * g / np.sqrt(seen + 1e-9)
    return weights, moves


def _trimmed(text: str, a: int, b: int) -> tuple[int, int]:
    """The span without punctuation around it."""
    while a < b and not (text[a].isalnum() or text[a] in "+("):
        a += 1
    while a < b and not text[b - 1].isalnum():
        b -= 1
    return a, b


def _tagged(texts: list[str], picked: pa.Array, weights: np.ndarray, moves: np.ndarray) -> list[list[Span]]:
    """What the random field finds in each text, in code points."""
    found: list[list[Span]] = [[] for _ in texts]
    for low, _, data, bounds in tb.blocks(picked):
        starts, ends, row, new = chains(data, bounds)
        label = decode(shapes(data, starts, ends, new), new, weights, moves)
        opens = np.flatnonzero((label > 0) & (new | (np.roll(label, 1) != label)))
        closes = np.flatnonzero((label > 0) & (np.append(new[1:], True) | (np.roll(label, -1) != label)))
        points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        for i, j in zip(opens, closes):
            base = points[bounds[row[i]]]
            text = texts[low + row[i]]
            a, b = _trimmed(text, int(points[starts[i]] - base), int(points[ends[j]] - base))
            if a < b:
                found[low + row[i]].append((int(label[i]) - 1, a, b))
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_personal_data(docs: DataFrame, examples: Sequence[str] = tuple(EXAMPLES.splitlines())) -> DataFrame:
    """Personal data in every document.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    ``examples`` are labelled sentences in the form of ``EXAMPLES``.

    Output, one row per input row: ``doc_id``; ``n_email``, ``n_ip``, ``n_card``
    and ``n_phone``, the number of spans in fixed form; ``base_sha256``, the
    digest of these spans; ``n_tagged``, the number of spans that only the random
    field found; and ``spans``, all of them. A span is ``kind:start:end`` in code
    points with the end exclusive, in order of kind and then start, joined by
    commas. Spans of the random field that touch a fixed form are left out.

    Null and empty texts have no spans. Repeated rows give repeated results, and
    null ids stay null. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    weights, moves = train(examples)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = hashlib.sha256(b"").hexdigest()
        for batch in batches:
            rows = batch.num_rows
            telling = np.zeros(rows, bool)
            for low, high, data, bounds in tb.blocks(batch.column(1)):
                total = np.concatenate(([0], np.cumsum(_TELLING[data], dtype=np.int32)))
                telling[low:high] = np.diff(total[bounds]) > 0
            counts = np.zeros((rows, len(KINDS)), np.int64)
            tagged, digest, spans = np.zeros(rows, np.int64), [nothing] * rows, [""] * rows
            at = np.flatnonzero(telling)  # no other text can hold a span
            picked = batch.column(1).take(pa.array(at))
            texts = picked.to_pylist()
            for i, text, more in zip(at, texts, _tagged(texts, picked, weights, moves)):
                base = fixed_forms(text)
                more = [s for s in more if all(s[2] <= a or b <= s[1] for _, a, b in base)]
                counts[i] = np.bincount([k for k, _, _ in base], minlength=len(KINDS))
                digest[i] = hashlib.sha256(_joined(base).encode()).hexdigest()
                tagged[i], spans[i] = len(more), _joined(base + more)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts.T.copy()), pa.array(digest, pa.string()),
                 pa.array(tagged), pa.array(spans, pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "n_tagged", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
              "n_tagged long, spans string")
