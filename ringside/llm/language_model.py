"""Quality classifier: perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model of three-word sequences,
after Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1999). Counts come from every trusted text. They grow with the corpus,
so counts, probabilities and the sequences of the documents all stay in tables
that are dealt out by sequence and joined.

The log probability of a text is a sum over its sequences of all lengths: each
adds what it changes against the estimate from shorter ones, and one never seen
adds nothing. So one join and one sum per text are enough.

A document is rejected if its perplexity lies beyond a high quantile of the
trusted documents of its language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.llm import textblocks as tb
from ringside.session import ship_package, stored

#: Trusted ids up to this number are broadcast to mark texts; more are joined.
BROADCAST_IDS = 1_000_000

#: Average words that every text is taken to have besides its own.
PRIOR = 20

#: Marks before and after a text. A word that stands there for the k-th time in a
#: row is predicted as the number k, from 2: long runs are rare in written text,
#: however common the word itself.
_START, _END = np.array([1 << 63, 1], np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, and each text's first one (one more entry than texts).

    Chinese and Japanese do not put blanks between words, so each of their
    characters (U+3000 to U+9FFF, three bytes each) is a word.
    """
    starts, ends, first = tb.words(data, bounds)
    signs = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    if len(signs):
        begin = np.unique(np.concatenate((starts, signs, signs + 3)))
        word = np.searchsorted(starts, begin, "right") - 1
        inside = begin < ends[word]
        begin, word = begin[inside], word[inside]
        starts, ends = begin, np.minimum(np.append(begin[1:], len(data)), ends[word])
        first = np.searchsorted(starts, bounds)
    return tb.hash_spans(data, starts, ends, fold=False), first


def _sequences(data: np.ndarray, bounds: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """What is predicted at each word and mark, and what the next ones are predicted from.

    Returns the text and the place in it, whether the word repeats the one before,
    the sequences of one to three that end there, and those of one and two as
    contexts, which differ from the former only at repeated words. Two marks
    stand before each text and one after it.
    """
    word, first = _words(data, bounds)
    count = np.diff(first)
    row = np.repeat(np.arange(len(count)), count + 3)
    place = np.arange(len(row)) - (first[:-1] + 3 * np.arange(len(count)))[row]
    token = np.full(len(row), _START)
    token[place == count[row] + 2] = _END
    is_word = (place >= 2) & (place < count[row] + 2)
    token[is_word] = word
    again = np.zeros(len(row), bool)
    again[1:] = is_word[1:] & (place[1:] > 2) & (token[1:] == token[:-1])
    at = np.arange(len(row))
    run = at - np.maximum.accumulate(np.where(again, 0, at)) + 1
    target = np.where(again, run.astype(np.uint64), token)
    contexts = [tb.mix(token * _BASE)]
    contexts.append(tb.mix(np.roll(contexts[0], 1) * _BASE + token))
    grams = [tb.mix(target * _BASE), *[tb.mix(np.roll(c, 1) * _BASE + target) for c in contexts]]
    return row, place, again, [g.view(np.int64) for g in grams], [c.view(np.int64) for c in contexts]


def sequence_counts(texts: DataFrame) -> DataFrame:
    """How often each three-word sequence occurs in the column ``text``.

    ``gram``, its first two words (``context``), last two (``tail``), middle and
    last one, ``n``, and the smallest and largest ``key`` of texts that have it.
    """
    names = ["gram", "context", "tail", "middle", "last", "key"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).to_numpy()
            for a, b, data, bounds in tb.blocks(batch.column(0), tb.BLOCK_BYTES // 4):
                row, place, _, (one, two, three), (middle, context) = _sequences(data, bounds)
                at = np.flatnonzero(place >= 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (three[at], context[at - 1], two[at], middle[at - 1], one[at], keys[a:b][row[at]])],
                    names)

    found = texts.select("text", "key").mapInArrow(count, ", ".join(f"{name} long" for name in names))
    return found.groupBy("gram").agg(
        *[F.first(name).alias(name) for name in names[1:5]], F.count(F.lit(1)).alias("n"),
        F.min("key").alias("low"), F.max("key").alias("high"))


def _discount(counts: DataFrame) -> Column:
    """What is taken off a count and given to sequences that were never seen."""
    n1, n2, n3, n4 = counts.select(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
    ratio = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    # Small corpora may lack some counts of counts; discounts stay within 0 and the count.
    discounts = [min(max(k - (k + 1) * ratio * (more / few if few else 0.5), 0.1), k - 0.1)
                 for k, few, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return F.element_at(F.array(*map(F.lit, discounts)), F.least("n", F.lit(3)).cast("int"))


def train(texts: DataFrame) -> tuple[DataFrame, float]:
    """(gram, seen, shared): what each sequence adds to the log probability of a text.

    ``shared`` leaves out what only a single text has, and so judges that text
    as if it were new. Also returns the log probability of an unknown word.
    """
    three = stored(sequence_counts(texts), "sequence-counts")
    ends = F.min("low").alias("low"), F.max("high").alias("high")
    # Shorter sequences count by the different words before them.
    two = stored(three.groupBy(F.col("tail").alias("gram")).agg(
        F.first("middle").alias("context"), F.first("last").alias("tail"), F.count(F.lit(1)).alias("n"), *ends),
        "sequence-counts")
    one = stored(two.groupBy(F.col("tail").alias("gram")).agg(F.count(F.lit(1)).alias("n"), *ends), "sequence-counts")

    cut = one.withColumn("d", _discount(one))
    total, saved, known = cut.agg(F.sum("n"), F.sum("d"), F.count(F.lit(1))).first()
    unknown = saved / total / (known + 1) if known else 0.5
    lower = stored(cut.select("gram", ((F.col("n") - F.col("d")) / F.lit(total or 1) + unknown).alias("p"),
                              "low", "high"), "sequence-model")
    parts = [lower.select("gram", (F.log("p") - math.log(unknown)).alias("value"), "low", "high")]
    for counts in (two, three):
        cut = counts.withColumn("d", _discount(counts))
        contexts = cut.groupBy("context").agg((F.sum("d") / F.sum("n")).alias("rest"), F.sum("n").alias("total"), *ends)
        guess = F.col("rest") * F.col("lower")
        lower = stored(
            cut.join(contexts.select("context", "rest", "total"), "context")
            .join(lower.select(F.col("gram").alias("tail"), F.col("p").alias("lower")), "tail")
            .select("gram", ((F.col("n") - F.col("d")) / F.col("total") + guess).alias("p"), guess.alias("guess"),
                    "low", "high"), "sequence-model")
        parts += [lower.select("gram", F.log(F.col("p") / F.col("guess")).alias("value"), "low", "high"),
                  contexts.select(F.col("context").alias("gram"), F.log("rest").alias("value"), "low", "high")]
        if counts is two:  # a repeated word is a context without having been predicted as itself
            parts.append(contexts.select(F.bitwise_not("context").alias("gram"), F.log("rest").alias("value"),
                                         "low", "high"))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("gram").agg(
        F.sum("value").alias("seen"),
        F.sum(F.when(F.col("low") < F.col("high"), F.col("value")).otherwise(0.0)).alias("shared")), math.log(unknown)


def perplexities(docs: DataFrame, model: DataFrame, unknown: float) -> DataFrame:
    """(key, trusted, perplexity) of all texts that have words.

    A few words say little, so every text counts ``PRIOR`` more words of the
    mean log probability of trusted text.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, trusted = batch.column(1).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            for a, b, data, bounds in tb.blocks(batch.column(0), tb.BLOCK_BYTES // 4):
                row, place, again, grams, (one, two) = _sequences(data, bounds)
                length = np.bincount(row, minlength=b - a) - 2
                for gram, at in ((grams[0], np.flatnonzero(place >= 1)), (grams[1], np.flatnonzero(place >= 1)),
                                 (grams[2], np.flatnonzero(place >= 2)),
                                 (~one, np.flatnonzero(again)), (two, np.flatnonzero(again))):
                    # Once per text, with its count: common words then make no long runs of equal rows.
                    _, index, n = np.unique(tb.mix(gram[at].view(np.uint64) + row[at].astype(np.uint64) * _BASE),
                                            return_index=True, return_counts=True)
                    at = at[index]
                    words = np.where((place[at] == 1) & (gram is grams[0]), length[row[at]], 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (keys[a:b][row[at]], trusted[a:b][row[at]], gram[at], n, words)],
                        ["key", "trusted", "gram", "n", "words"])

    found = docs.select("text", "key", "trusted").mapInArrow(
        split, "key long, trusted boolean, gram long, n long, words long")
    value = F.coalesce(F.when(F.col("trusted"), F.col("shared")).otherwise(F.col("seen")), F.lit(0.0))
    # Equal texts have the same key; their sums are divided by their number.
    sums = stored(found.join(model, "gram", "left").groupBy("key", "trusted").agg(
        F.sum(F.col("n") * value).alias("value"), F.sum("words").alias("words"),
        F.count_if(F.col("words") > 0).alias("texts"))
        .select("key", "trusted", (F.col("words") / F.col("texts")).alias("words"),
                (F.col("value") / F.col("texts") + F.col("words") / F.col("texts") * unknown).alias("log"))
        .where("words > 1"), "text-sums")
    mean = sums.where("trusted").agg(F.sum("log") / F.sum("words")).first()[0] or 0.0
    return sums.select("key", "trusted", F.exp(
        -(F.col("log") + PRIOR * mean) / (F.col("words") + PRIOR)).alias("perplexity"))


def classify_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, slack: float = 1.1) -> DataFrame:
    """Perplexity of every document, and whether its language's limit accepts it.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``trusted`` has the
    ``doc_id`` of documents known to be good, which train the model. The limit
    of a language is ``slack`` times the given quantile of its trusted
    documents; a language without any uses that of all trusted documents.

    Output, one row per input row: ``doc_id``, ``lang``, ``perplexity``,
    ``limit`` and ``accepted``. Texts without words have no perplexity and are
    rejected. A null language counts as one of its own. Without any trusted
    text nothing can be judged: limits are null, and all texts that have
    words are accepted. Repeated rows and ids give repeated results.
    """
    ship_package(docs.sparkSession)
    good = trusted.select(F.col("doc_id").alias("good_id")).where("good_id is not null").distinct()
    if good.count() <= BROADCAST_IDS:
        good = F.broadcast(good)
    marked = (docs.select("doc_id", "lang", "text").join(good, F.col("doc_id") == F.col("good_id"), "left")
              .withColumn("trusted", F.col("good_id").isNotNull()).drop("good_id")
              .withColumn("key", F.xxhash64("text")))
    found = perplexities(marked, *train(marked.where("trusted")))
    scores = stored(marked.drop("text").join(found, ["key", "trusted"], "left").drop("key"), "perplexities")

    known = scores.where("trusted and perplexity is not null")
    at = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)) * slack
    by_lang = known.groupBy(F.coalesce("lang", F.lit("")).alias("key")).agg(at.alias("own_limit"))
    overall = known.agg(at).first()[0]
    limit = F.coalesce("own_limit", F.lit(overall).cast("double"))
    return (scores.withColumn("key", F.coalesce("lang", F.lit(""))).join(by_lang, "key", "left")
            .select("doc_id", "lang", "perplexity", limit.alias("limit"),
                    (F.col("perplexity").isNotNull()
                     & F.coalesce(F.col("perplexity") <= limit, F.lit(True))).alias("accepted")))
