"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexical transducer turns words into symbols (insult, threat, target,
negation, speech verb). Three more transducers are composed with it: one
weakens what a negation denies, one weakens what a clause only reports, one
strengthens what is aimed at somebody. The evidence of a document is the
weight of all clauses the grammar matches; an insult in a clause that names
nobody weighs little, a threat that names nobody nothing. Insult stems and their weights, and the two parameters that
turn evidence into a probability, are learned from labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlake.llm.storage import held_out, keeps_columns, ship_code, written

# At most so many labelled documents of either class are learned from.
MAX_TOXIC, MAX_CLEAN = 3000, 6000
FOLDS, HELD_OUT_FOLD = 5, 0

OTHER, INSULT, THREAT, TARGET, DENIAL, REPORT, END = ".itynr|"
# Cue words of the grammar in English, German, French and Spanish.
CUES = {
    THREAT: "kill hurt destroy beat stab shoot strangle töten umbringen verprügeln tuer frapper matar golpear",
    TARGET: "you your yours yourself u he she they them dich dir dein deine euch toi vous votre ustedes tú tus",
    DENIAL: "not never no nobody isn't aren't wasn't don't nicht kein keine nie pas jamais nunca jamás",
    REPORT: "said says claimed called calls wrote quoted reported sagte nannte schrieb dit écrit appelé dijo llamó escribió",
}
# Weights the composed transducers multiply onto a matched insult or threat.
DENIED, REPORTED, AIMED = 0.6, 0.6, 1.5
LONE = 0.2  # an insult in a clause that names nobody
DENIAL_REACH = 3  # words after a negation that it still denies

Step = Callable[[object, str], tuple[object, float]]


def _denial(left: int, symbol: str) -> tuple[int, float]:
    if symbol == DENIAL:
        return DENIAL_REACH, 1.0
    return max(left - 1, 0), DENIED if left and symbol in (INSULT, THREAT) else 1.0


def _report(open_: int, symbol: str) -> tuple[int, float]:
    return int(open_ or symbol == REPORT), REPORTED if open_ and symbol in (INSULT, THREAT) else 1.0


def _aim(seen: int, symbol: str) -> tuple[int, float]:
    return int(seen or symbol == TARGET), AIMED if seen and symbol in (INSULT, THREAT) else 1.0


def compose(*steps: Step) -> Step:
    """One transducer that runs all the given ones side by side and multiplies their weights."""
    @lru_cache(maxsize=None)
    def step(states: tuple, symbol: str) -> tuple[tuple, float]:
        moved = [s(state, symbol) for s, state in zip(steps, states or (0,) * len(steps), strict=True)]
        return tuple(m[0] for m in moved), math.prod(m[1] for m in moved)
    return step


GRAMMAR = compose(_denial, _report, _aim)


@lru_cache(maxsize=100_000)
def match_clause(symbols: str) -> tuple[float, ...]:
    """The grammar's weight for each insult or threat of a clause, in order."""
    states, weights = (), []
    for symbol in symbols:
        states, weight = GRAMMAR(states, symbol)
        if symbol in (INSULT, THREAT):
            weights.append(weight)
    return tuple(weights)


class Lexicon(dict):
    """Symbol and weight of each word seen, found by the longest known stem.

    A stem that ends in ``$`` is a whole word.
    """

    LIMIT = 500_000

    def __init__(self, stems: dict[str, float]):
        self._stems = {word + "$": (symbol, 2.0) for symbol, words in CUES.items() for word in words.split()}
        self._stems.update((stem, (INSULT, weight)) for stem, weight in stems.items())
        self._longest = max(map(len, self._stems))

    def __missing__(self, word: str) -> tuple[str, float]:
        bare = word.lower().strip(".,;:!?\"'()[]{}*_-…»«“”„") + "$"
        symbol, weight = OTHER, 0.0
        for n in range(min(len(bare), self._longest), 1, -1):
            if bare[:n] in self._stems:
                symbol, weight = self._stems[bare[:n]]
                break
        self[word] = found = (symbol + END if word[-1] in ".!?;:" else symbol, weight)
        return found

    def evidence(self, text: str | None) -> tuple[float, int]:
        """Summed weight of all matched clauses, and how many there are."""
        found = [self[w] for w in (text or "").split()]
        symbols = "".join([f[0] for f in found])
        if len(self) > self.LIMIT:
            self.clear()
        if INSULT not in symbols and THREAT not in symbols:
            return 0.0, 0
        own = iter([f[1] for f in found if f[0][0] in (INSULT, THREAT)])
        total, clauses = 0.0, 0
        for clause in symbols.split(END):
            weights = match_clause(clause) if INSULT in clause or THREAT in clause else ()
            # A threat needs somebody it is aimed at.
            matched = sum(w * next(own) for w in weights) if weights else 0.0
            if matched and (INSULT in clause or TARGET in clause):
                total, clauses = total + (matched if TARGET in clause else LONE * matched), clauses + 1
        return total, clauses


def _stems(word: str) -> Iterator[str]:
    whole = word + "$"
    return (whole[:n] for n in range(4, len(whole) + 1))


def learn_stems(toxic: list[list[str]], clean: list[list[str]]) -> dict[str, float]:
    """Word beginnings that mark toxic documents, with their log odds.

    Each document is given as its distinct words. Near copies are left out
    first, since every word of a copied toxic document would look telling.
    A stem must stand out by more than chance allows among all candidates.
    """
    def without_copies(docs: list[list[str]]) -> list[list[str]]:
        seen, kept = set(), []
        for words in docs:
            marks = [min((crc32(f"{i} {w}".encode()) for w in words if len(w) > 7), default=None) for i in range(4)]
            marks = set(combinations(enumerate(marks), 3)) if marks[0] is not None else set()
            if not marks & seen:
                kept.append(words)
            seen |= marks
        return kept

    toxic, clean = without_copies(toxic), without_copies(clean)
    if not toxic or not clean:
        return {}
    inside = Counter()
    for words in toxic:
        inside.update({s for w in words for s in _stems(w)})
    inside = {s: n for s, n in inside.items() if n >= 3}
    outside = Counter()
    for words in clean:
        outside.update({s for w in words for s in _stems(w) if s in inside})
    share, found = len(toxic) / (len(toxic) + len(clean)), {}
    for stem, n in inside.items():
        m = outside[stem]
        if n / (n + m) > share:
            gain = n * math.log(n / (n + m) / share) + (m * math.log(m / (n + m) / (1 - share)) if m else 0)
            if gain > math.log(len(inside)) + 2 and n > 9 * m:
                found[stem] = n
    # Of stems that contain each other, keep the longest that loses no document to speak of.
    longer = Counter()
    for stem, n in found.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], n)
    return {s: math.log((n + .5) / (len(toxic) + 1) * (len(clean) + 1) / (outside[s] + .5))
            for s, n in found.items() if longer[s] < 0.9 * n}


def fit_curve(points: list[tuple[float, int]]) -> tuple[float, float]:
    """Logistic curve over log evidence, pulled towards one half at an evidence of 1.5."""
    a, b = -3.0, 3.3
    for _ in range(30):
        ga, gb, haa, hab, hbb = a + 3.0, b - 3.3, 1.0, 0.0, 1.0
        for evidence, label in points:
            x = math.log1p(evidence)
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * x))))
            w = p * (1 - p)
            ga, gb, haa, hab, hbb = ga + p - label, gb + (p - label) * x, haa + w, hab + w * x, hbb + w * x * x
        det = haa * hbb - hab * hab
        da, db = (hbb * ga - hab * gb) / det, (haa * gb - hab * ga) / det
        a, b = a - da, b - db
        if abs(da) + abs(db) < 1e-9:
            break
    return a, b


def _evidence(docs: DataFrame, stems: dict[str, float], carried: list[str]) -> DataFrame:
    ship_code(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(stems)
        for batch in batches:
            found = [lexicon.evidence(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in carried], pa.array([f[0] for f in found], pa.float64()),
                 pa.array([f[1] for f in found], pa.int64())], [*carried, "evidence", "n_clauses"])

    schema = ", ".join([*[f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried],
                        "evidence double", "n_clauses long"])
    return docs.select(*dict.fromkeys([*carried, "text"])).mapInArrow(measure, schema)


def train(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], tuple[float, float]]:
    """Insult stems and the probability curve, from labelled documents outside the held-out fold.

    At most MAX_TOXIC and MAX_CLEAN documents are used, the first by a hash
    of their id. Without labels the grammar keeps its cue words only.
    """
    known = (labels.filter(~held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD)).filter("toxic IS NOT NULL")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = known.filter("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_CLEAN).unionByName(
        known.filter("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TOXIC))
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "toxicity-sample")
    words = sample.select("toxic", F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}']+")).alias("words")).dropna()
    by_label: dict[int, list[list[str]]] = {0: [], 1: []}
    for row in words.toLocalIterator():
        by_label[row["toxic"]].append([w for w in row["words"] if w])
    stems = learn_stems(by_label[1], by_label[0])
    points = [(r["evidence"], r["toxic"]) for r in _evidence(sample, stems, ["toxic"]).select("evidence", "toxic").collect()]
    return stems, fit_curve(points)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` and ``n_clauses`` of every document.

    ``held_out`` marks the fold whose labels are never learned from. Null
    and empty texts have no evidence and get the curve's lowest score.
    """
    stems, curve = train(docs, labels)
    scored = _evidence(docs, stems, ["doc_id"])
    score = 1 / (1 + F.exp(-(F.lit(curve[0]) + F.lit(curve[1]) * F.log1p("evidence"))))
    return scored.select("doc_id", held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"),
                         score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "n_clauses")


@keeps_columns
def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents scored below one half, with all their columns."""
    stems, curve = train(docs, labels)
    scored = _evidence(docs, stems, docs.columns)
    return scored.filter(F.lit(curve[0]) + F.lit(curve[1]) * F.log1p("evidence") < 0).select(*docs.columns)
