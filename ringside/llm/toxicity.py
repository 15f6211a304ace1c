"""Toxicity scores from a support vector machine with a string subsequence kernel.

Two strings are alike in the kernel when they share subsequences of three
letters, with up to ``GAP`` characters in between that each cost a factor (after
Lodhi et al., "Text Classification using String Kernels", 2002). An insult with
inserted or spaced-out characters keeps most of its subsequences. The kernel is
reduced to landmark strings by Nystrom's method, so the trained machine is one
weight per subsequence, and a text is scored in one pass over its bytes: its
score is that of its most toxic stretch of ``WINDOW`` characters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.llm import textblocks as tb
from ringside.session import ship_package

GAP, DECAY, WINDOW = 2, 0.5, 16
LANDMARKS = 300
NEGATIVES = 20

#: Classes of bytes: 0 to 25 for letters of either case, 26 to 30 for the second
#: byte of other letters. Class 31 is never part of a subsequence.
_NONE = 31
_CLASS = np.full(256, _NONE, np.uint16)
_CLASS[65:91] = _CLASS[97:123] = np.arange(26)
_CLASS[128:192] = 26 + np.arange(64) % 5


def _padded(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the bytes with a gap after every text, and where each text starts."""
    size = np.diff(bounds)
    starts = bounds[:-1] + WINDOW * np.arange(len(size))
    classes = np.full(len(data) + WINDOW * len(size), _NONE, np.uint16)
    classes[np.arange(len(data)) + np.repeat(starts - bounds[:-1], size)] = _CLASS[data]
    return classes, starts


def _subsequences(classes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For every pattern of gaps: codes of the subsequences by last byte, and their factor."""
    for second in range(GAP + 1):
        for first in range(GAP + 1):
            code = np.full(len(classes), (1 << 15) - 1, np.uint16)
            b, a = second + 1, second + first + 2
            if len(classes) > a:
                code[a:] = (classes[:-a] << 10) | (classes[a - b:-b] << 5) | classes[a:]
            yield code, DECAY ** (first + second)


def _usable() -> np.ndarray:
    code = np.arange(1 << 15)
    return ((code & 31) != _NONE) & ((code >> 5 & 31) != _NONE) & (code >> 10 != _NONE)


def window_scores(data: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's highest score of a window, and the byte at which that window ends."""
    classes, starts = _padded(data, bounds)
    each = np.zeros(len(classes), np.float32)
    for code, factor in _subsequences(classes):
        each += np.float32(factor) * weights[code]
    total = np.cumsum(each, dtype=np.float64)
    total[WINDOW:] -= total[:-WINDOW].copy()
    best = np.maximum.reduceat(total, starts)
    hit = np.flatnonzero(total == np.repeat(best, np.diff(np.append(starts, len(classes)))))
    return best, hit[np.searchsorted(hit, starts)] - starts


def _features(strings: list[bytes]) -> np.ndarray:
    """One row of weighted subsequence counts per string."""
    rows = np.zeros((len(strings), 1 << 15), np.float32)
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in strings])))
    classes, starts = _padded(np.frombuffer(b"".join(strings), np.uint8), bounds)
    row = np.repeat(np.arange(len(strings)), np.diff(np.append(starts, len(classes))))
    for code, factor in _subsequences(classes):
        np.add.at(rows, (row, code), np.float32(factor))
    rows[:, ~_usable()] = 0
    return rows


def _machine(x: np.ndarray, y: np.ndarray, cost: float) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * len(y) * cost
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        active = y * (x @ w) < 1
        xa = x[active] * share[active, None]
        new = np.linalg.solve(ridge + xa.T @ x[active], xa.T @ y[active])
        done = np.allclose(new, w, atol=1e-8)
        w = new
        if done:
            break
    return w[:-1], w[-1]


def _telling_words(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Words that stand in many toxic and hardly any clean texts, with their log odds."""
    seen = Counter(), Counter()
    for text, label in zip(texts, toxic):
        seen[int(label)].update(set(re.findall(r"[^\W\d_]{3,}", text.lower())))
    many, few = max(1, toxic.sum()), max(1, (~toxic).sum())
    odds = {w: np.log((n + 0.5) / many) - np.log((seen[0][w] + 0.5) / few) for w, n in seen[1].items() if n > 2}
    return {w: o for w, o in odds.items() if o > 2.5}


def train(texts: list[str], toxic: np.ndarray, seed: int = 0) -> tuple[np.ndarray, float, float]:
    """Weights per subsequence, and slope and offset that turn a score into log odds.

    Labels of whole texts become labels of stretches: in toxic texts, those with
    a telling word are toxic; in clean texts all are clean. After a first fit,
    the most toxic-looking stretches of clean texts are added as examples.
    """
    random = np.random.default_rng(seed)
    odds = _telling_words(texts, toxic)
    if not odds or toxic.all():
        return np.zeros(1 << 15, np.float32), 0.0, float(np.log((toxic.sum() + 1) / ((~toxic).sum() + 1)))
    bad, good = [], []
    for text, label in zip(texts, toxic):
        raw = text.encode()
        if label:
            for m in re.finditer(r"[^\W\d_]{3,}", text):
                if m[0].lower() in odds:
                    a = len(text[:m.start()].encode())
                    bad.append(raw[max(0, a - int(random.integers(0, 5))):][:WINDOW])
        elif len(raw):
            good += [raw[a:a + WINDOW] for a in random.integers(0, len(raw), NEGATIVES)]
    pick = lambda items, n: [items[i] for i in random.permutation(len(items))[:n]]
    # Where all clean texts are empty, a blank stands for them.
    bad, good = pick(bad, 3000), pick(good, 6000) or [b" "]

    common = sorted(odds, key=lambda w: -odds[w])[:LANDMARKS * 2 // 3]
    landmarks = _features([w.encode() for w in common] + pick(good, LANDMARKS - len(common)))
    landmarks /= np.maximum(np.linalg.norm(landmarks, axis=1, keepdims=True), 1e-9)
    value, vector = np.linalg.eigh(landmarks @ landmarks.T)
    keep = value > 1e-4 * value[-1]
    root = vector[:, keep] / np.sqrt(value[keep])

    def project(strings: list[bytes]) -> np.ndarray:
        return np.vstack([_features(strings[i:i + 250]) @ landmarks.T for i in range(0, len(strings), 250)]) @ root

    column = pa.array(texts)
    data, bounds = tb.text_bytes(column)
    raw = data.tobytes()
    x, y = np.vstack([project(bad), project(good)]), np.repeat([1.0, -1.0], [len(bad), len(good)])
    for step in range(4):
        beta, _ = _machine(x, y, 1.0)
        weights = ((root @ beta) @ landmarks).astype(np.float32)
        weights[~_usable()] = 0
        parts = [window_scores(some, limits, weights) for _, _, some, limits in tb.blocks(column)]
        best, end = (np.concatenate(part) for part in zip(*parts))
        if step < 3:
            hard = np.flatnonzero(~toxic)[np.argsort(-best[~toxic])[:2000]]
            more = [raw[bounds[i] + max(0, end[i] - WINDOW + 1):min(bounds[i] + end[i] + 1, bounds[i + 1])] or b" "
                    for i in hard]
            x, y = np.vstack([x, project(more)]), np.append(y, -np.ones(len(more)))
    slope, offset = _log_odds(best, toxic)
    return weights, slope, offset


def _log_odds(score: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic fit of the labels on one score, with a slight pull to zero."""
    middle, scale = score.mean(), score.std() + 1e-9
    x, w = np.stack([(score - middle) / scale, np.ones(len(score))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (toxic - p) - 0.01 * w)
    return float(w[0] / scale), float(w[1] - w[0] * middle / scale)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, sample: int = 3000,
                   threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document from 0 to 1.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1). The machine learns from at most ``sample`` toxic and
    ``sample`` clean documents for which ``learn``, a condition on ``doc_id``,
    holds; which ones depends on a hash of the id.

    Output, one row per input row: ``doc_id``, ``held_out`` (``learn`` does not
    hold), ``score`` and ``predicted`` (1 from ``threshold`` on). A null text
    counts as empty, and an empty text has the score of a text without any
    telling sequence. Null ids and labels are not learned from. Without labels
    of both kinds all texts get the same score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    usable = labels.where("doc_id is not null").where(learn).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = (usable.where("toxic = 1").orderBy(order).limit(sample)
              .union(usable.where("toxic = 0").orderBy(order).limit(sample)))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.coalesce("text", F.lit("")).alias("text"), "toxic").toPandas())
    rows = rows.drop_duplicates().sort_values(["text", "toxic"])
    weights, slope, offset = train(list(rows["text"]), rows["toxic"].to_numpy() == 1)
    shared = spark.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [window_scores(data, bounds, shared.value)[0]
                     for _, _, data, bounds in tb.blocks(batch.column(2), tb.BLOCK_BYTES // 4)]
            values = np.concatenate(found) if found else np.zeros(0)
            values = 1 / (1 + np.exp(-np.clip(slope * values + offset, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values)],
                                             ["doc_id", "held_out", "score"])

    return (docs.select("doc_id", (~F.coalesce(learn, F.lit(False))).alias("held_out"), "text")
            .mapInArrow(score, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
