"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Assignments of passwords and tokens, access keys and long hex digests have
known forms. Other keys show only in that nobody would write them: every long
string of code characters goes through three tests for its inferred encoding
(evenness of the alphabet by chi-squared, runs in its halves or character classes,
and serial correlation). The null hypothesis of each is written or patterned text, so a
string counts as random only where all three reject it. Among the strings of
similar length a false-discovery rate bounds how many accepted ones are wrong.

Only DataFrame functions are used, and every text is scanned whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.session import stored

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A run of these is greedy, so asking for its least length right away finds the
#: same matches as finding all runs and dropping short ones.
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}+"
VALUE_LENGTH = 8
#: Matches of a text that are placed together. Only the time depends on it.
PART = 256

_DIGITS, _SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_CAPITALS = _SMALL.upper()


def _halves(alphabet: str) -> tuple[str, str]:
    """The alphabet, and for each of its characters the half that it is in."""
    return alphabet, "".join("01"[2 * i >= len(alphabet)] for i in range(len(alphabet)))


#: Per encoding: pattern, characters in its alphabet, what written or patterned
#: text has instead of randomness (excess of squared frequencies per character,
#: and share of neighbours of different groups), and the groups. Keys of one
#: character class change only between the halves of their alphabet; mixed ones
#: change more often between classes.
ENCODINGS = [
    (r"^[0-9]+$", 10, 1.0, 0.2, _halves(_DIGITS)),
    (r"^[0-9a-f]+$", 16, 2.2, 0.2, _halves(_DIGITS + "abcdef")),
    (r"^[A-Z0-9]+$", 36, 1.4, 0.2, _halves(_DIGITS + _CAPITALS)),
    (r"^[a-z]+$", 26, 0.7, 0.2, _halves(_SMALL)),
    (r"^.*$", 64, 3.2, 0.25, (_DIGITS + _CAPITALS + _SMALL + "+/_=-", "0" * 10 + "A" * 26 + "a" * 26 + "+" * 5)),
]
#: Serial correlation from which on a string counts as patterned.
PATTERNED = 0.6
FALSE_DISCOVERIES = 0.01
#: P-values are compared by tenths of their decimal logarithm.
STEPS = 10


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _parts(items: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of each run of ``PART`` items, so that no step copies a whole long array."""
    return _let(items, lambda all_items: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_items) / PART).cast("int")),
        lambda i: use(F.slice(all_items, i * PART + 1, F.lit(PART)))))


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, match), in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What stands between the matches gives their places.
    gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), F.length)
    span = "array<struct<a:int,b:int,s:string>>"

    def place(seen: Column, x: Column) -> Column:
        a = seen["at"] + x["gap"]
        b = a + F.length(x["s"])
        return F.struct(b.alias("at"), F.concat(
            seen["out"], F.array(F.struct(a.alias("a"), b.alias("b"), x["s"].alias("s")))).alias("out"))

    def shift(seen: Column, part: Column) -> Column:
        moved = F.transform(part["out"], lambda x: F.struct(
            (x["a"] + seen["at"]).alias("a"), (x["b"] + seen["at"]).alias("b"), x["s"].alias("s")))
        return F.struct((seen["at"] + part["at"]).alias("at"), F.concat(seen["out"], F.array(moved)).alias("out"))

    def start(kind: str) -> Column:
        return F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("out"))

    # Places are counted within each part first, then from the start of the text.
    parts = _parts(F.arrays_zip(gaps.alias("gap"), found.alias("s")),
                   lambda part: F.aggregate(part, start(span), place))
    placed = F.flatten(F.aggregate(parts, start(f"array<{span}>"), shift, lambda x: x["out"]))
    return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(span))


def _untouched(candidates: Column, known: Column) -> Column:
    """The candidates that overlap no known span.

    Known spans are in order within each kind, so most parts of them lie wholly elsewhere.
    """
    parts = F.filter(_parts(known, lambda part: F.struct(
        F.array_min(part["a"]).alias("a"), F.array_max(part["b"]).alias("b"), part.alias("spans"))),
        lambda part: part["a"].isNotNull())

    def meet(x: Column, y: Column) -> Column:
        return (x["a"] < y["b"]) & (y["a"] < x["b"])

    return _let(parts, lambda all_parts: F.filter(candidates, lambda c: ~F.exists(
        all_parts, lambda part: meet(part, c) & F.exists(part["spans"], lambda k: meet(k, c)))))


def _normal(z: Column) -> Column:
    """The normal distribution function, to about three digits."""
    return _let(z, lambda x: 1 / (1 + F.exp(-(1.5976 * x + 0.07056 * x * x * x))))


def _traits(s: Column) -> Column:
    """Length, sum of squared character frequencies and serial correlation of ``s``."""
    codes = F.transform(F.filter(F.split(s, ""), lambda c: c != ""), lambda c: F.ascii(c).cast("double"))
    # Sum of squared frequencies: along the sorted characters, the i-th of a kind adds 2 i - 1.
    squares = F.aggregate(
        F.array_sort(codes),
        F.struct(F.lit(-1.0).alias("c"), F.lit(0).alias("k"), F.lit(0.0).alias("sum")),
        lambda seen, c: F.struct(
            c.alias("c"), F.when(c == seen["c"], seen["k"] + 1).otherwise(1).alias("k"),
            (seen["sum"] + F.when(c == seen["c"], 2 * seen["k"] + 1).otherwise(1)).alias("sum")),
        lambda seen: seen["sum"])

    def serial(x: Column) -> Column:
        """``x`` has the characters less their mean."""
        spread = F.aggregate(x, F.lit(0.0), lambda t, c: t + c * c)
        products = F.aggregate(
            x, F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("sum")),
            lambda seen, c: F.struct(c.alias("last"), (seen["sum"] + seen["last"] * c).alias("sum")),
            lambda seen: seen["sum"])
        return _let(spread, lambda total: F.when(total > 0, products / total).otherwise(1.0))

    n = F.length(s).cast("double")
    mean = F.aggregate(codes, F.lit(0.0), lambda t, c: t + c) / n
    centred = _let(mean, lambda m: F.transform(codes, lambda c: c - m))
    return F.struct(n.alias("n"), squares.alias("squares"),
                    F.least(F.greatest(_let(centred, serial), F.lit(-0.999)), F.lit(0.999)).alias("serial"))


def _p_value(s: Column) -> Column:
    """How well ``s`` agrees with written or patterned text."""

    def judge(traits: Column) -> Column:
        n = traits["n"]
        tied = (F.atanh(traits["serial"]) - F.atanh(F.lit(PATTERNED))) * F.sqrt(n - 3)
        result = F.lit(1.0)
        for pattern, size, excess, turns, groups in reversed(ENCODINGS):
            changes = F.length(F.regexp_replace(F.translate(s, *groups), r"(.)\1*", "x")) - 1
            chi = size / n * traits["squares"] - n
            even = (chi - (size - 1) - n * excess) / F.sqrt(2 * (size - 1) + 4 * n * excess)
            runs = ((n - 1) * turns - changes) / F.sqrt((n - 1) * turns * (1 - turns))
            result = F.when(s.rlike(pattern), F.greatest(even, runs, tied)).otherwise(result)
        return _normal(result)

    return _let(_traits(s), judge)


def _named(spans: Column, order: int, kind: str) -> Column:
    return F.transform(spans, lambda x: F.struct(
        x["a"].alias("a"), F.lit(order).alias("order"), x["b"].alias("b"), F.lit(kind).alias("kind")))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans),
                                    lambda x: F.concat_ws(":", x["kind"], x["a"], x["b"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document: counts per known form, and all spans.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Output,
    one row per input row: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``,
    ``n_random``, ``base_spans`` and ``spans``. A span is ``kind:start:end`` in
    code points with the end exclusive; spans are in order of their start, then
    as the counts are listed, joined by commas. ``base_spans`` has the known
    forms only. Random strings that touch a known form are not listed again.

    Null and empty texts have no spans. Repeated rows give repeated results. The
    false-discovery rate is over the strings of the whole table.
    """
    text = F.coalesce("text", F.lit(""))
    assign = F.filter(_matches(text, ASSIGN),
                      lambda x: F.length(F.regexp_extract(x["s"], ASSIGN, 2)) >= VALUE_LENGTH)
    found = docs.select("doc_id", assign.alias("assign"),
                        _matches(text, ACCESS).alias("access"), _matches(text, HEX).alias("hex"),
                        _matches(text, CANDIDATE).alias("candidates"))
    known = F.concat(_named(F.col("assign"), 0, "assign"), _named(F.col("access"), 1, "access"),
                     _named(F.col("hex"), 2, "hex"))
    tested = F.transform(
        _untouched(F.col("candidates"), F.col("known")),
        lambda c: F.struct(c["a"].alias("a"), c["b"].alias("b"),
                           F.floor(F.log2(F.length(c["s"]))).cast("int").alias("size"),
                           F.floor(-F.log10(F.greatest(_p_value(c["s"]), F.lit(1e-30))) * STEPS)
                           .cast("int").alias("step")))
    rows = stored(found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}")
                                           for k in ("assign", "access", "hex")],
                               known.alias("known"), "candidates")
                  .withColumn("tested", tested).drop("candidates"), "secret-spans")

    limits = _least_steps(rows.select(F.explode("tested").alias("t")).select("t.size", "t.step"))
    random = F.filter("tested", lambda c: F.element_at(limits, c["size"]) <= c["step"])
    return (rows.withColumn("random", random)
            .select("doc_id", "n_assign", "n_access", "n_hex", F.size("random").cast("long").alias("n_random"),
                    _joined(F.col("known")).alias("base_spans"),
                    _joined(F.concat("known", _named(F.col("random"), 3, "random"))).alias("spans")))


def _least_steps(tested: DataFrame) -> Column:
    """Per length class, the p-value step from which on strings count as random.

    Benjamini and Hochberg's rule on a histogram: a step holds if the expected
    false share among all strings at or beyond it stays within the rate.
    """
    counts: dict[int, dict[int, int]] = {}
    for size, step, n in tested.groupBy("size", "step").count().collect():  # at most 31 x 301 rows
        counts.setdefault(size, {})[step] = n
    limits = {}
    for size, steps in counts.items():
        total, beyond = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):
            beyond += steps[step]
            if 10 ** (-step / STEPS) <= FALSE_DISCOVERIES * beyond / total:
                limits[size] = step
    if not limits:
        return F.create_map().cast("map<int,int>")
    return F.create_map(*[F.lit(v) for pair in limits.items() for v in pair])
