"""Grouping spelling variants by composing the vocabulary with a one-edit transducer.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
All near pairs are the paths of a composition: vocabulary acceptor, transducer that copies
all letters but one, vocabulary acceptor.  It is cut into partitions by the letters outside
a window that holds the edit.  The words of a partition all reach the same state before the
window and go on alike behind it, so a minimised acceptor of the letters inside is enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil, log
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.sources.tables import shared_work_dir

#: A word is a run of these.
LETTERS = r"[A-Za-z\u00C0-\u00FF]+"
#: Words of one partition, at most; larger ones are cut again by a narrower window.
PARTITION_WORDS = 50_000

_NEAR = "word string, n_near long, form string, form_n long"


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` of each run of Latin letters, with A to Z in lower case."""
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(
        F.translate(text_col, ascii_uppercase, ascii_lowercase), F.lit(LETTERS), 0))
        .alias("word"))


def count_words(found: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of all words in ``word`` that are long and frequent enough."""
    return (found.where(F.char_length("word") >= min_letters).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def group_variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """Per word its usual spelling: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has distinct words in ``word`` and their counts in ``n``; rows without either
    and empty words are left out.  ``n_near`` is the number of near words.  ``form`` is the
    most frequent of them (of equals the first in code-point order) if it is at least
    ``factor`` times as frequent as the word, and NULL otherwise; ``form_n`` is its count.
    ``root`` is reached by following forms to the last, and is the word itself where there
    is none.
    """
    shared_work_dir(words.sparkSession)
    words = (words.select("word", F.col("n").cast("long").alias("n")).dropna()
             .where("word != ''").checkpoint())
    near = near_words(words)
    usual = F.col("form_n") >= F.col("n") * F.lit(factor)
    grouped = (words.join(near, "word", "left")
               .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                       F.when(usual, F.col("form")).alias("form"),
                       F.when(usual, F.col("form_n")).alias("form_n"))
               .checkpoint())
    most = grouped.agg(F.max("n")).first()[0] or 1
    roots = last_forms(grouped.where("form IS NOT NULL").select("word", "form"),
                       longest=ceil(log(max(most, 1), factor)) + 1)
    return (grouped.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"),
                    "n", "n_near", "form_n"))


def last_forms(forms: DataFrame, longest: int) -> DataFrame:
    """``word`` and ``root``, the end of its chain of ``forms`` of at most ``longest`` steps.

    Counts rise by a factor from form to form, so chains are short; each join doubles the
    distance covered.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log(max(longest, 1), 2))):
        further = roots.select(F.col("word").alias("reached"), F.col("root").alias("next"))
        roots = (roots.join(further, F.col("root") == F.col("reached"), "left")
                 .select("word", F.coalesce("next", "root").alias("root")).checkpoint())
    return roots


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near words: their number, the most frequent one and its count.

    ``words`` has ``word`` and ``n``.  Each word goes to a few partitions: for pairs of its
    own length or longer, and for pairs with a shorter word, once with the edit in the first
    and once in the second half of the shorter word.  A partition with very many words is
    cut again, by halving its window, until one letter is left.
    """
    length = F.char_length("word")
    whole = (words.withColumn("shorter", F.explode(F.array(length, length - 1)))
             .select("word", "n", "shorter", F.lit(0).alias("start"),
                     F.col("shorter").alias("end")))
    open_, ready = _halved(whole), []
    while True:
        key = ["shorter", "start", "end", "outside"]
        large = (open_.where(F.col("end") - F.col("start") > 1).groupBy(*key).count()
                 .where(F.col("count") > PARTITION_WORDS).drop("count").checkpoint())
        if large.isEmpty():
            ready.append(open_)
            break
        ready.append(open_.join(large, key, "left_anti"))
        open_ = _halved(open_.join(large, key).drop("outside")).checkpoint()
    parts = ready[0]
    for more in ready[1:]:
        parts = parts.unionByName(more)
    found = (parts.repartition("shorter", "start", "end", "outside")
             .sortWithinPartitions("shorter", "start", "end", "outside")
             .mapInArrow(_near_in_partitions, _NEAR))
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), F.col("form")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"),
                    (-F.col("best.rank")).alias("form_n")))


def _halved(windows: DataFrame) -> DataFrame:
    """Each row twice, with either half of its window, and the letters ``outside`` it."""
    middle = F.floor((F.col("start") + F.col("end")) / 2).cast("int")
    halves = windows.withColumn("half", F.explode(F.array(
        F.struct(F.col("start"), middle.alias("end")),
        F.struct(middle.alias("start"), F.col("end")))))
    return halves.where("half.start < half.end").select(
        "word", "n", "shorter", "half.start", "half.end",
        F.concat(F.left("word", F.col("half.start")), F.lit("\n"),
                 F.right("word", F.col("shorter") - F.col("half.end"))).alias("outside"))


def _near_in_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near words in each run of rows with one partition key."""
    def rows():
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in
                             ("shorter", "start", "end", "outside", "word", "n")))

    found: list[tuple] = []
    for (shorter, start, end, _), members in groupby(rows(), lambda r: r[:4]):
        counts = {word: n for *_, word, n in members}
        if len(counts) > 1:
            found += _near_in_partition(counts, start, shorter - end, end - start)
        if len(found) > 10_000:
            yield _near_rows(found)
            found = []
    yield _near_rows(found)


def _near_rows(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [()] * 4
    types = (pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                           names=["word", "n_near", "form", "form_n"])


def _near_in_partition(counts: dict[str, int], before: int, behind: int,
                       width: int) -> Iterator[tuple]:
    """Words with their number of near words and the best of these.

    The words agree in ``before`` letters at the start and ``behind`` at the end.  An edit
    just behind the window belongs to the next one, unless the word ends there.
    """
    inside = {word[before:len(word) - behind]: word for word in counts}
    letters = sorted(inside)
    words = [inside[part] for part in letters]
    n = [counts[word] for word in words]
    near, best = np.zeros(len(words), int), [None] * len(words)
    shorter = before + width + behind
    for a, b in one_edit_pairs(Acceptor(letters), width if not behind else width - 1):
        if len(words[a]) > shorter and len(words[b]) > shorter:
            continue  # found where both are the shorter word
        for word, other in ((a, b), (b, a)):
            near[word] += 1
            rank = (-n[other], words[other])
            if best[word] is None or rank < best[word]:
                best[word] = rank
    for i in np.flatnonzero(near).tolist():
        yield words[i], int(near[i]), best[i][1], -best[i][0]


class Acceptor:
    """The smallest automaton without cycles that accepts given words.

    ``arcs[state]`` leads from a letter to the next state and to the number of words that
    come before those behind this arc, so a path tells the place of its word in the list.
    """

    def __init__(self, words: Iterable[str]):
        """``words`` are distinct and sorted by code point."""
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self._words: list[int] = []  # accepted from each state
        self._known: dict[tuple, int] = {}
        path: list[list] = [[False, []]]  # states of the last word: final, arcs so far
        last = ""
        for word in words:
            same = 0
            while same < min(len(last), len(word)) and last[same] == word[same]:
                same += 1
            self._close(path, last, same)
            path += [[False, []] for _ in word[same:]]
            path[-1][0] = True
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _close(self, path: list[list], word: str, keep: int) -> None:
        """Replace the states of ``word`` beyond ``keep`` letters by equal known ones."""
        while len(path) > keep + 1:
            state = self._state(*path.pop())
            path[-1][1].append((word[len(path) - 1], state))

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        key = (final, *arcs)
        if key not in self._known:
            self._known[key] = len(self.arcs)
            before, numbered = int(final), {}
            for letter, state in arcs:
                numbered[letter] = (state, before)
                before += self._words[state]
            self.arcs.append(numbered)
            self.final.append(final)
            self._words.append(before)
        return self._known[key]


def one_edit_pairs(acceptor: Acceptor, last_edit: int) -> Iterator[tuple[int, int]]:
    """Places of all pairs of accepted words that differ by exactly one letter.

    The edit stands as far to the right as it can, so each pair comes once; pairs with
    more than ``last_edit`` letters before it are left out.
    """
    arcs, final = acceptor.arcs, acceptor.final
    copied = [(acceptor.start, 0, 0)]  # state, words before, letters so far: nothing changed
    while copied:
        state, place, depth = copied.pop()
        out = list(arcs[state].items())
        for k, (letter, (after, skip)) in enumerate(out):
            # Replaced: both words go on alike from two arcs of one state.
            for _, (other, other_skip) in out[k + 1:]:
                yield from _alike(acceptor, after, place + skip, other, place + other_skip)
            # Inserted: one word takes this letter first, the other goes on without it.
            if final[state] and final[after]:
                yield place, place + skip
            for follows, (behind, behind_skip) in arcs[after].items():
                if follows != letter and follows in arcs[state]:
                    plain, plain_skip = arcs[state][follows]
                    yield from _alike(acceptor, plain, place + plain_skip,
                                      behind, place + skip + behind_skip)
            if depth < last_edit:
                copied.append((after, place + skip, depth + 1))


def _alike(acceptor: Acceptor, a: int, a_place: int, b: int,
           b_place: int) -> Iterator[tuple[int, int]]:
    """Pairs of words that go on with the same letters from states ``a`` and ``b``."""
    arcs, final = acceptor.arcs, acceptor.final
    open_ = [(a, a_place, b, b_place)]
    while open_:
        a, a_place, b, b_place = open_.pop()
        if final[a] and final[b]:
            yield a_place, b_place
        other = arcs[b]
        for letter, (after, skip) in arcs[a].items():
            if letter in other:
                behind, behind_skip = other[letter]
                open_.append((after, a_place + skip, behind, b_place + behind_skip))
