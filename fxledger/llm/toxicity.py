"""Toxicity of documents by a weighted grammar of clauses.

Small finite-state transducers for insults, threats, targets, negation and reported
speech read the words of a clause side by side; composed, they are one machine that
ends a clause in a pattern such as "targeted insult" or "negated".  A clause adds the
weight of its insults to its pattern, and a document is scored by these sums.  Insulting
stems, their weights and those of the patterns are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.batches import id_and_text, pieces
from fxledger.llm.near_dedup import near_copies
from fxledger.sources.tables import shared_work_dir

#: Labelled documents to learn from.
SAMPLE_DOCS = 20_000
#: Lengths of the word beginnings that may be learned as stems, besides whole words.
STEM_LENGTHS = (4, 5, 6, 7)
#: Words whose class a worker remembers before it starts over.
CACHE_SIZE = 1_000_000

# What a word is to the grammar.  From INSULT on, the number tells the weight too.
OTHER, END, HARM, INTENT, TARGET, NEGATION, REPORT, INSULT = range(8)

#: Words with a part in the grammar, in English, German, French and Spanish.
WORDS = {
    HARM: "kill hurt murder shoot stab beat destroy burn töten umbringen verletzen "
          "erschießen schlagen tuer blesser frapper détruire matar herir golpear destruir",
    INTENT: "will shall gonna ll should must werde werden wird soll sollte vais va allons "
            "vont doit voy va vamos van debe",
    TARGET: "you your yours u he she they them him her these those du dich dir ihr euch sie "
            "ihn tu toi te vous vos ils elles lui tú ti usted ustedes él ella ellos ellas",
    NEGATION: "not no never don doesn isn aren wasn won nobody nicht kein keine nie niemals "
              "ne pas jamais aucun nunca jamás tampoco",
    REPORT: "said says say told called calls wrote quoted claimed sagte sagt nannte schrieb "
            "dit disait écrit appelé dijo dice llamó escribió",
}

#: Words after a negation that it still covers.
SCOPE = 3

#: Each transducer: what a word of some class leads to from each state.  A class not
#: listed leaves the state as it is, unless None stands for all others.
INSULTS = {0: {INSULT: 1}}
THREATS = {0: {INTENT: 1}, 1: {HARM: 2}}
TARGETS = {0: {TARGET: 1}}
NEGATIONS = {0: {NEGATION: SCOPE}} | {
    left: {INSULT: -1, HARM: -1, NEGATION: SCOPE, None: left - 1} for left in range(1, SCOPE + 1)}
REPORTS = {0: {REPORT: 1}, 1: {INSULT: 2, HARM: 2}}

#: What a clause can end as, with the weight that each has before learning.
PATTERNS = {"insult": 2.0, "targeted insult": 2.5, "threat": 2.5, "negated": 0.5, "reported": 0.5}


class ToxicityModel(NamedTuple):
    """Weights of insulting stems (a whole word ends in a blank), patterns and bias."""
    stems: dict[str, float]
    patterns: tuple[float, ...]
    bias: float


def _compose(*parts: dict) -> tuple[list[list[int]], list[int]]:
    """One machine that moves all transducers at once: its moves, and states' patterns."""
    def step(part, state, word):
        moves = part.get(state, {})
        return moves.get(word, moves.get(None, state))

    states, moves = {(0,) * len(parts): 0}, []
    todo = list(states)
    for state in todo:  # grows while it is read
        row = []
        for word in range(INSULT + 1):
            after = tuple(step(p, s, word) for p, s in zip(parts, state))
            if after not in states:
                states[after] = len(states)
                todo.append(after)
            row.append(states[after])
        moves.append(row)
    return moves, [_pattern(*s) for s in states]


def _pattern(insult: int, threat: int, target: int, negated: int, reported: int) -> int:
    """The place in PATTERNS of what a clause has shown, or -1."""
    if not insult and threat != 2:
        return -1
    if negated == -1:
        return 3
    if reported == 2:
        return 4
    return 2 if threat == 2 else 1 if target else 0


MOVES, ENDS_AS = _compose(INSULTS, THREATS, TARGETS, NEGATIONS, REPORTS)

# Clauses with an insult or a harmful act, in a row of word classes.
_CLAUSE = re.compile(b"[^%c]*[%c%c-\xff][^%c]*" % (END, HARM, INSULT, END), re.S)
# ASCII marks that end a clause become full stops, all others blanks.
_MARKS = bytes(b if b >= 128 or chr(b).isalnum() else 46 if chr(b) in ".!?;:\n" else 32
               for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-cased words, and a full stop for each end of a clause."""
    return text.lower().encode().translate(_MARKS).replace(b".", b" . ").split()


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn stems and weights from about ``SAMPLE_DOCS`` labelled documents.

    ``labels`` has an id and a label of 0 or 1; rows without either are passed over, and
    of repeated ids the larger label counts.  The documents are chosen by a hash of the
    id.  Texts that differ only in case or white space are one example, with the label
    that most of them have (toxic if as many have either), and near copies together weigh
    as much as one: the words of a text with many copies would else seem to be common in
    toxic or in clean documents.  Without toxic examples nothing is learned, and every text
    scores low.
    """
    known = (labels.select(F.col(id_col).cast("long").alias("doc_id"),
                           F.col(label_col).cast("int").alias("toxic"))
             .dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    size = known.count()
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(size, 1))) < SAMPLE_DOCS)
    shared_work_dir(docs.sparkSession)
    examples = (id_and_text(docs, id_col, text_col)
                .join(F.broadcast(chosen), "doc_id")
                .groupBy(F.sha2(F.regexp_replace(F.lower("text"), r"\s+", " ").cast("binary"), 256))
                .agg(F.min("text").alias("text"),
                     (F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
                .select(F.monotonically_increasing_id().alias("example"), "text", "toxic")
                .checkpoint())
    near = near_copies(examples, "example").select(F.col("doc_id").alias("example"),
                                                   "component_id").checkpoint()
    weights = near.groupBy("component_id").agg((1 / F.count("*")).alias("weight"))
    sample = (examples.join(near.join(weights, "component_id"), "example")
              .select("text", "toxic", "weight").checkpoint())
    # Rounded, so that the order of adding up does not matter.
    counts = (sample.mapInArrow(_count_stems, "stem string, docs double, toxic double")
              .groupBy("stem").agg(F.round(F.sum("docs"), 6).alias("docs"),
                                   F.round(F.sum("toxic"), 6).alias("toxic"))
              .where("toxic > 0"))
    total, toxic = sample.agg(F.round(F.sum("weight"), 6),
                              F.round(F.sum(F.col("toxic") * F.col("weight")), 6)).first()
    if not toxic or toxic == total:
        return ToxicityModel({}, tuple(PATTERNS.values()), -3.0)
    rate = toxic / total
    # Evidence that a stem is not just by chance in toxic documents only: more than
    # what the best of all stems would reach by chance.
    clean = F.col("docs") - F.col("toxic")
    evidence = (F.col("toxic") * F.log(F.col("toxic") / F.col("docs") / rate)
                + F.when(clean > 0, clean * F.log(clean / F.col("docs") / (1 - rate))).otherwise(0))
    odds = F.log((F.col("toxic") + 0.5) / (clean + 0.5) * ((1 - rate) / rate))
    found = (counts.where(F.col("toxic") > clean)
             .select("stem", odds.alias("odds"), evidence.alias("evidence"))
             .where(F.col("evidence") > 4 + math.log(50 * total))
             .orderBy(F.desc("evidence"), "stem").collect())
    model = ToxicityModel({r.stem: r.odds for r in found}, tuple(PATTERNS.values()), -3.0)
    rows = sample.mapInArrow(
        _grader(model, ["toxic", "weight"]),
        "toxic int, weight double, matched int, sums array<double>").collect()
    return _fit(model, *(np.array([r[c] for r in rows]) for c in ("sums", "toxic", "weight")))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``matched`` clauses of every row's whole text.

    NULL and empty texts have no clause and get the lowest score.
    """
    graded = id_and_text(docs, id_col, text_col).mapInArrow(
        _grader(model, ["doc_id"]), "doc_id long, matched int, sums array<double>")
    total = F.aggregate(F.zip_with("sums", F.array(*map(F.lit, model.patterns)),
                                   lambda s, w: s * w), F.lit(model.bias), lambda a, b: a + b)
    return graded.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"), "matched")


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weight of the documents, and of the toxic ones, in which each stem occurs."""
    for batch in pieces(batches, "text"):
        seen = (defaultdict(float), defaultdict(float))
        for text, label, weight in zip(*(batch.column(c).to_pylist()
                                         for c in ("text", "toxic", "weight"))):
            words = {w for w in set(words_of(text)) if len(w) > 2}
            words = {w.decode() for w in words}
            stems = {w[:n] for n in STEM_LENGTHS for w in words if len(w) >= n}
            for stem in (*stems, *(f"{w} " for w in words)):
                seen[label > 0][stem] += weight
        stems = [*(seen[0] | seen[1])]
        toxic = [seen[1][s] for s in stems]
        yield pa.record_batch(
            [pa.array(stems, pa.string()),
             pa.array([seen[0][s] + n for s, n in zip(stems, toxic)], pa.float64()),
             pa.array(toxic, pa.float64())], names=["stem", "docs", "toxic"])


class _Classes(dict):
    """The class of each word; missing ones are looked up in the lists and stems."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self.stems = stems
        self.listed = {w.encode(): kind for kind, words in WORDS.items() for w in words.split()}

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHE_SIZE:
            self.clear()
        text = word.decode(errors="replace")
        weight = max((self.stems.get(s, 0.0) for s in
                      (f"{text} ", *(text[:n] for n in STEM_LENGTHS if len(text) >= n))))
        # Weights are kept in tenths.
        found = (END if word == b"." else min(255, INSULT + int(weight * 10)) if weight > 0.1
                 else self.listed.get(word, OTHER))
        if len(word) < 100:
            self[word] = found
        return found


def _grader(model: ToxicityModel, columns: list[str]):
    """Adds the matched clauses and their damped weights by pattern to some columns."""
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_of = _Classes(model.stems).__getitem__
        for batch in pieces(batches, "text"):
            matched, sums = [], []
            for text in batch.column("text").to_pylist():
                found = [0.0] * len(PATTERNS)
                n = 0
                for clause in _CLAUSE.findall(bytes(map(class_of, words_of(text)))):
                    state, weight = 0, 0
                    for word in clause:
                        if word > INSULT:
                            weight += word - INSULT
                            word = INSULT
                        state = MOVES[state][word]
                    if ENDS_AS[state] >= 0:
                        found[ENDS_AS[state]] += weight / 10 or 3.0  # a threat without insult
                        n += 1
                matched.append(n)
                sums.append([math.log1p(x) for x in found])
            yield pa.record_batch(
                [*(batch.column(c) for c in columns), pa.array(matched, pa.int32()),
                 pa.array(sums, pa.list_(pa.float64()))], names=[*columns, "matched", "sums"])
    return grade


def _fit(model: ToxicityModel, sums: np.ndarray, labels: np.ndarray,
         shares: np.ndarray) -> ToxicityModel:
    """Logistic regression that stays near the given weights where examples are few."""
    x = np.column_stack([sums, np.ones(len(sums))])
    start = np.array([*model.patterns, model.bias])
    side = np.where(labels > 0, 1.0, -1.0)

    def loss(weights):
        return (shares @ np.logaddexp(0, -side * (x @ weights))
                + ((weights - start) ** 2).sum() / 2)

    weights = start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (shares * (p - (side > 0))) + weights - start
        curve = (x * (shares * p * (1 - p))[:, None]).T @ x + np.eye(len(start))
        change = np.linalg.solve(curve, slope)
        while loss(weights - change) > loss(weights) and abs(change).max() > 1e-9:
            change /= 2
        weights -= change
        if abs(change).max() < 1e-8:
            break
    *patterns, bias = weights.tolist()
    return model._replace(patterns=tuple(patterns), bias=bias)
