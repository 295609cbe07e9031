"""Small document tables with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [
    None, "", " ", "\n\t ", "a", "A", "a  b", "a b", "a\x0bb", "a\tb ", "ab", "\x00", "É é ß",
    "don't stop, it's 3.14 o'clock!!", "<|endoftext|> inside <|endoftext|>",
    "日本語 の文章。", "é café", "x y z\x1cq", "🙂 smile 🙂🙂", "▁ low ▁bar",
    " lead", "trail ", "two  spaces   three", "line one\n\nline two\r\n  indented",
]


def odd_rows(more=()):
    """Rows with NULLs, repeated texts and rows, and a very long text."""
    texts = [*ODD_TEXTS, *more, "word " * 30_000, *ODD_TEXTS[:12]]
    rows = [(i * 3 % (len(texts) * 3 + 1), t, "en", None, None) for i, t in enumerate(texts)]
    return rows


def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def babble(seed, words=60, vocabulary=400):
    """A made-up sentence."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))
