"""Texts and tables at which plain patterns and fits give up."""

import re
import time

import numpy as np

from ringside.llm import personal_data, toxicity


def plain_addresses(text):
    """Every address by the pattern alone, with parts compared as numbers."""
    return [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(part) <= 255 for part in m[0].split("."))]


def test_addresses_match_the_plain_pattern():
    random = np.random.default_rng(7)
    for _ in range(20_000):
        text = "".join(random.choice(list("0012359..... x"), random.integers(5, 40)))
        assert [s for s in personal_data.fixed_forms(text) if s[0] == 1] == plain_addresses(text), text


def test_address_parts_of_any_length():
    assert personal_data.fixed_forms("0" * 5000 + ".1.1.1")[0] == (1, 0, 5006)
    assert personal_data.fixed_forms("1" + "0" * 5000 + ".1.1.1") == []


def test_a_megabyte_of_digits_is_read_once():
    start = time.monotonic()
    assert personal_data.fixed_forms("7" * 1_000_000) == []
    assert time.monotonic() - start < 10


def test_toxicity_is_learned_although_all_clean_texts_are_empty():
    # Made-up insults; the clean texts have no words at all.
    texts = ["you are a blorgface indeed"] * 6 + [""] * 6
    toxic = np.array([True] * 6 + [False] * 6)
    weights, slope, offset = toxicity.train(texts, toxic)
    assert np.isfinite(weights).all() and np.isfinite([slope, offset]).all() and np.abs(weights).max() > 0
