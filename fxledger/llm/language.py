"""Language identification by cross-parsing.

For each language, a suffix automaton recognises every substring of a sample of its
text.  A document is parsed greedily into the longest phrases that the sample holds;
text needs few phrases in its own language and many in another.  The language with
the smallest number of phrases, normalised to bits per character, wins.

The automata are tables, so a task parses thousands of stretches of text in step.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.llm.batches import id_and_text, pieces

#: Prediction for a text without letters.
UNDETERMINED = "und"
#: The labelled sample of a language: documents, and characters from each of them.
SAMPLE_DOCS, SAMPLE_CHARS = 200, 120
#: Characters of all languages' samples together; with many languages, each gets less.
TOTAL_CHARS = 400_000
#: Characters parsed in one go; a longer text is parsed in stretches of this length.
STRETCH = 512
#: Symbols of the automata: white space, frequent letters, then shared by the others.
SYMBOLS, OWN_SYMBOLS = 64, 56


class LanguageSamples(NamedTuple):
    """Sample text by language, all that is needed to build the automata."""
    languages: tuple[str, ...]
    texts: tuple[str, ...]


def learn_languages(docs: DataFrame, text_col: str = "text",
                    lang_col: str = "lang") -> LanguageSamples:
    """Draw the sample of each language from labelled documents.

    Rows without language or letters are passed over.  Each document gives an excerpt
    from a place that a hash of its text chooses, so that a common header or footer does
    not stand for the language.  Of each language, at most ``SAMPLE_DOCS`` different
    excerpts are used, chosen by their hash.
    """
    order = Window.partitionBy("lang").orderBy("chance", "part")
    places = F.greatest(F.length("text") - SAMPLE_CHARS + 1, F.lit(1))
    rest = F.expr("substring(text, place)")
    # An excerpt begins with a letter: the next one, or the first of all if none follows.
    part = [F.substring(F.regexp_replace(t, r"^\P{L}+", ""), 1, SAMPLE_CHARS)
            for t in (rest, F.col("text"))]
    rows = (docs.select(F.col(lang_col).cast("string").alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
            .where("lang IS NOT NULL AND text IS NOT NULL")
            .withColumn("place", (F.pmod(F.xxhash64("text"), places) + 1).cast("int"))
            .select("lang", F.when(part[0] != "", part[0]).otherwise(part[1]).alias("part"))
            .where("part != ''").distinct()
            .withColumn("chance", F.xxhash64("part"))
            .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= SAMPLE_DOCS)
            .select("lang", "part", "nth").collect())
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.nth)):
        texts.setdefault(row.lang, []).append(row.part)
    share = TOTAL_CHARS // max(1, len(texts))
    return LanguageSamples(tuple(texts), tuple(" ".join(t)[:share] for t in texts.values()))


def predict_language(docs: DataFrame, samples: LanguageSamples, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row's whole text.

    A NULL text or one without letters is ``UNDETERMINED`` with score 0, as is every
    text if no language was learned.  ``score`` is the share of phrases saved against
    the second language (1 if only one was learned).  Ties go to the first language in
    alphabetical order.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(
        _predictor(samples), "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, samples: LanguageSamples,
                    text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in some language, with all their columns.

    Rows without text or letters go.  If no language was learned, all others stay.
    """
    if not samples.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))

    # Plain names on the way through Python, which cannot take every name.
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    text = plain.columns[docs.columns.index(text_col)]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(samples)
        for batch in pieces(batches, text):
            found, _ = parser.classify([t or "" for t in batch.column(text).to_pylist()])
            yield batch.filter(pa.array([lang != UNDETERMINED for lang in found], pa.bool_()))
    return plain.mapInArrow(keep, plain.schema).toDF(*docs.columns)


def _predictor(samples: LanguageSamples):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(samples)
        for batch in pieces(batches, "text"):
            found, scores = parser.classify(batch.column("text").to_pylist())
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.string()),
                                   pa.array(scores, pa.float64())],
                                  names=["doc_id", "lang_pred", "score"])
    return predict


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] > length[state] + 1:
                # Split off the shorter substrings, which end in more places.
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    return moves


class CrossParser:
    """Counts the phrases that texts need in each language."""

    def __init__(self, samples: LanguageSamples):
        self.languages = np.array([*samples.languages, UNDETERMINED], object)
        self.symbol = _symbol_table(samples.texts)
        self.bits = np.array([math.log2(len(t) + 2) for t in samples.texts])
        tables, self.roots, size = [], [], 0
        for text in samples.texts:
            table = self._table(suffix_automaton(self._symbols(text).tolist()), size)
            self.roots.append(size)
            tables.append(table)
            size += len(table)
        # An entry: the next state's place in the table, times 4, plus phrases ended.
        self.table = np.concatenate(tables) if tables else np.zeros(0, np.int32)

    def _symbols(self, text: str) -> np.ndarray:
        return self.symbol[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]

    @staticmethod
    def _table(moves: list[dict[int, int]], offset: int) -> np.ndarray:
        """Where no move exists, a phrase ends and the next begins at the root."""
        restart = np.full(SYMBOLS, 4 * offset + 2, np.int32)  # a phrase of its own
        for symbol, target in moves[0].items():
            restart[symbol] = 4 * (offset + target * SYMBOLS) + 1
        table = np.tile(restart, (len(moves), 1))
        table[0] -= 1  # no phrase was open
        for state, own in enumerate(moves):
            table[state, list(own)] = [4 * (offset + t * SYMBOLS) for t in own.values()]
        return table.ravel()

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases by text and language, and whether the text has a letter."""
        sizes = np.array([len(t) for t in texts], np.int64)
        symbols = self._symbols("".join(texts))
        counts = (sizes + STRETCH - 1) // STRETCH
        owner = np.repeat(np.arange(len(texts)), counts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        begins = (np.cumsum(sizes) - sizes)[owner] + nth * STRETCH
        lengths = np.minimum(STRETCH, sizes[owner] - nth * STRETCH)
        order = np.argsort(-lengths, kind="stable")  # shorter stretches drop out at the end
        owner, begins, lengths = owner[order], begins[order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(STRETCH), "left")
        root = np.array(self.roots, np.int32)[:, None]
        state = np.repeat(root, len(owner), axis=1)
        ended = np.zeros(state.shape, np.int32)
        for step in range(int(lengths.max(initial=0))):
            n = active[step]
            entry = self.table[state[:, :n] + symbols[begins[:n] + step]]
            ended[:, :n] += entry & 3
            state[:, :n] = entry >> 2
        ended += state != root
        total = np.stack([np.bincount(owner, row, len(texts)) for row in ended], axis=1)
        letters = np.concatenate([[0], np.cumsum(symbols > 0)])
        ends = np.cumsum(sizes)
        return total, letters[ends] > letters[ends - sizes]

    def classify(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text and its score."""
        if len(self.languages) == 1:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        total, has_letter = self.phrases(texts)
        cost = total * self.bits
        best = np.where(has_letter, cost.argmin(axis=1), len(self.languages) - 1)
        ranked = np.sort(np.column_stack([cost, np.full(len(texts), np.inf)]), axis=1)
        score = np.where(has_letter, 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9), 0.0)
        return self.languages[best], score


def _symbol_table(texts: tuple[str, ...]) -> np.ndarray:
    """The symbol of every character: 0 unless it is a letter, in lower case.

    The most frequent letters have a symbol each; the others share the rest.
    """
    frequent = Counter(c for t in texts for c in t.lower() if c.isalpha())
    own = {c: 1 + i for i, (c, _) in enumerate(sorted(
        frequent.items(), key=lambda x: (-x[1], x[0]))[:OWN_SYMBOLS])}
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()[0]
            table[code] = own.get(lower) or (
                1 + OWN_SYMBOLS + ord(lower) % (SYMBOLS - OWN_SYMBOLS - 1))
    return table


_parsers: dict[str, CrossParser] = {}


def _parser(samples: LanguageSamples) -> CrossParser:
    """The parser of these samples, built once in each Python worker."""
    key = hashlib.sha256(repr(samples).encode()).hexdigest()
    if key not in _parsers:
        _parsers.clear()
        _parsers[key] = CrossParser(samples)
    return _parsers[key]
