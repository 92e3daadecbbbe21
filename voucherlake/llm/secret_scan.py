"""Finding secrets in texts, with a random forest that removes false alarms.

Long runs of letters, digits and key characters are candidates, and so is
whatever is assigned to a name such as "password". A forest judges each by its
length, the transitions between its characters, how much of it dictionary
words cover, how common its letter pairs are, whether it is part of a path,
and the words beside it. It is trained from labelled findings: those given by
the caller, or findings of the scanned texts themselves that carry their label
with them, such as keys in an issuer's published format, or checksums and ids.
Invented examples of both kinds are always among them, so that small and clean
texts are judged by a forest too.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlake.llm.storage import TEXT_HASH, keeps_columns, same_row, ship_code, with_text_hash, written
from voucherlake.operators.skew import broadcast_if_small

MAX_FINDINGS = 20_000  # of either label; the forest is trained on no more
MAX_DICTIONARY = 20_000
REDACTED = "[SECRET]"

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
# What is assigned to a secret-like name: a quoted text, or all up to white space.
_NAMES = r"pass(?:word|wd|phrase)?|secret|token|api.?key|access.?key|private.?key|credential|bearer|auth(?!or(?!iz))"
_ASSIGNED = re.compile(rf"""(?:{_NAMES})[\w.-]{{0,40}}["']?\s*[=:]\s*(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"']+))""", re.I)
# Published key formats of common issuers.
_ISSUED = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|glpat-[\w-]{20}|xox[abprs]-[\w-]{20,}|[sr]k_live_[A-Za-z0-9]{20,}|AIza[\w-]{35}")
_SECRET_NAMES = re.compile(_NAMES, re.I)
_OTHER_NAMES = re.compile(r"sha\d*|md5|checksum|digest|hash|commit|revision|etag|uuid|guid|isbn|serial|version|build|order|invoice|track", re.I)
_PLACEHOLDER = re.compile(r"example|changeme|placeholder|your|dummy|sample|x{4}|\*{3}|0{8}|12345678", re.I)
_UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)
_WORD = re.compile(r"[^\W\d_]{3,}")
_COMMON = """the and that with from this have which their there about would because between through people government
information international development understanding responsibility organization environment particularly communication
university performance something important different available following state art time order value number system
les des une pour dans avec est sont gouvernement aujourd'hui développement particulièrement malheureusement
der die und nicht mit eine werden Gesellschaft Entwicklung Wissenschaft Verantwortung selbstverständlich
los las para como pero desarrollo universidad conocimiento especialmente administración""".lower().split()
_FINDING = "start int, length int, candidate string, before string, after string"


def _kinds(text: str) -> str:
    return "".join("9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "-" for c in text)


class Dictionary:
    """Known words, and how common pairs of letters are in them."""

    def __init__(self, words: Iterable[str]):
        self.words = frozenset(words) | frozenset(_COMMON)
        self._pairs = Counter(a + b for w in self.words for a, b in zip(w, w[1:]))
        self._total = sum(self._pairs.values()) + 26 * 26

    def commonness(self, text: str) -> float:
        """Mean log probability of the letter pairs of a text; that of rare pairs if it has none."""
        logs = [math.log((self._pairs[a + b] + 1) / self._total) for a, b in zip(text, text[1:]) if a.isalpha() and b.isalpha()]
        return sum(logs) / len(logs) if logs else -math.log(self._total)


def example_findings() -> list[tuple[str, str, str, float]]:
    """Invented findings as (candidate, before, after, label), the same on every call."""
    rng = random.Random(17)
    lower, letters, digits = string.ascii_lowercase, string.ascii_letters, string.digits
    keys = [lower, string.ascii_uppercase, letters, letters + digits, letters + digits, lower + digits, string.ascii_uppercase + digits, letters + digits + "+/"]
    some = lambda chars, least, most: "".join(rng.choices(chars, k=rng.randint(least, most)))
    say = lambda n: " ".join(rng.choices(_COMMON, k=n))
    rows = []

    def add(label: int, candidate: str, name: str = "", quote: str = "", after: str | None = None) -> None:
        rows.append((candidate, f"{say(5)} {name}{quote}"[-40:], f"{quote}{rng.choice([' ', '. ', chr(10)]) + say(5) if after is None else after}"[:40], float(label)))

    for _ in range(200):
        name = rng.choice(["password", "passwd", "api_key", "token", "client_secret", "SECRET_KEY", "db.password"]) + rng.choice(["=", ": ", " = ", ":"])
        quote, word = rng.choice(["", '"', "'"]), rng.choice(_COMMON)
        for _ in range(2):
            add(1, some(rng.choice(keys), 14, 40))
            add(1, some(rng.choice(keys + ["0123456789abcdef"]), 8, 40), name, quote)
        add(1, some(letters + digits + "!#$%&*?@^._-", 6, 24), name, quote)
        add(1, word.capitalize().translate(str.maketrans("oea", "034")) + some("!#$%&*?@", 0, 1) + some(digits, 1, 4), name, quote)
        add(1, rng.choice("-_.").join(rng.choices(_COMMON, k=4)), name, quote)
        add(1, say(4), name, '"')
        for mark in ("-", "_", "/", ""):
            for case in (str.lower, str.upper, str.title):
                add(0, case(mark.join(rng.choices(_COMMON, k=rng.randint(2, 4)))))
        add(0, word)
        add(0, word + "".join(w.capitalize() for w in rng.choices(_COMMON, k=2)))
        add(0, f"{rng.randint(1950, 2050)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}" + rng.choice(["", f"T{rng.randint(0, 23):02}"]))
        add(0, some(digits, 12, 19))
        add(0, some("0123456789abcdef", 32, 40), rng.choice(["commit ", "sha1: ", "md5 = ", "checksum ", "etag="]), quote)
        add(0, some(lower + digits, 12, 24), f"https://{word}.example/", after="/" + word)
        add(0, word, name.rstrip("=: ") + ": ", after=" " + say(5))
        add(0, rng.choice(["none", "null", "true", "false", "required", "str", "optional", "os.environ", "getenv(name)", "${TOKEN}"]), name)
    return rows


def features(candidate: str, before: str, after: str, dictionary: Dictionary) -> list[float]:
    """What the forest sees of a finding."""
    kinds, n = _kinds(candidate), len(candidate)
    steps = max(n - 1, 1)
    moves = Counter(zip(kinds, kinds[1:]))
    chars = Counter(candidate)
    words = _WORD.findall(candidate.lower())
    near = _WORD.findall(before[-30:].lower()) + _WORD.findall(after[:20].lower())
    return [
        float(n),
        *[kinds.count(k) / n for k in "9Aa-"],
        *[moves[a, b] / steps for a, b in ("9a", "a9", "9A", "A9", "aA", "Aa")],
        sum(v for (a, b), v in moves.items() if a != b) / steps,
        -sum(v / n * math.log2(v / n) for v in chars.values()),
        sum(len(w) for w in words if w in dictionary.words) / n, dictionary.commonness(candidate.lower()),
        float(candidate.count("/")), float(before[-1:] in ("/", ".", "@")), float(after[:1] in ("/", ".", "@")),
        float(before.rstrip("\"' ")[-1:] in ("=", ":")),
        float(bool(_SECRET_NAMES.search(before[-30:]))), float(bool(_OTHER_NAMES.search(before[-30:]))),
        sum(w in dictionary.words for w in near) / max(len(near), 1),
    ]


def known_label(candidate: str, before: str) -> int | None:
    """1 for a finding that shows it is a secret, 0 for one that shows it is none, else null."""
    name = before[-30:]
    if _PLACEHOLDER.search(candidate) or _UUID.search(candidate) or _OTHER_NAMES.search(name):
        return 0
    if _ISSUED.fullmatch(candidate):
        return 1
    assigned = _SECRET_NAMES.search(name) and name.rstrip("\"' ")[-1:] in ("=", ":")
    if candidate.isalpha() and not assigned or before[-1:] in ("/", "@") or candidate.count("/") > 2:
        return 0
    mixed = any(c.isdigit() for c in candidate) and any(c.isalpha() for c in candidate)
    return 1 if mixed and assigned and len(candidate) >= 8 else None


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Where the candidates of a text begin and end; one may lie in another."""
    spans = {m.span() for m in _CANDIDATE.finditer(text)}
    for m in _ASSIGNED.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:  # without the punctuation of the sentence
            end = start + len(m[3].rstrip(".,;:)]}>")) or end
        if end > start:
            spans.add((start, end))
    return sorted(spans)


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of every text with 40 characters of context on both sides."""
    ship_code(docs.sparkSession)
    docs = with_text_hash(docs.select("doc_id", "text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                for start, end in candidate_spans(text or ""):
                    rows.append((i, start + 1, end - start, text[start:end], text[max(0, start - 40):start], text[end:end + 40]))
            at, *columns = zip(*rows) if rows else [()] * 6
            types = [pa.int32(), pa.int32(), pa.string(), pa.string(), pa.string()]
            at = pa.array(at, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column(TEXT_HASH).take(at), *map(pa.array, columns, types)],
                ["doc_id", TEXT_HASH, "start", "length", "candidate", "before", "after"])

    return docs.mapInArrow(scan, f"doc_id long, {TEXT_HASH} long, {_FINDING}")


def _with_features(findings: DataFrame, dictionary: Dictionary) -> DataFrame:
    ship_code(findings.sparkSession)
    shared = findings.sparkSession.sparkContext.broadcast(dictionary)  # at most MAX_DICTIONARY words

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("candidate", "before", "after"))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([features(*r, shared.value) for r in rows], pa.list_(pa.float64())),
                 pa.array([known_label(r[0], r[1]) for r in rows], pa.int32())],
                [*batch.schema.names, "_features", "_label"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in findings.schema)
    return findings.mapInArrow(measure, schema + ", _features array<double>, _label int").withColumn(
        "features", array_to_vector("_features"))


def train_forest(findings: DataFrame, labelled: DataFrame | None = None) -> tuple[RandomForestClassificationModel, Dictionary]:
    """The forest and its dictionary: the commonest words beside the findings.

    ``labelled`` has ``candidate``, ``before``, ``after`` and ``label``; by
    default the findings that show their own label are used, one in 20 of the
    plain words among them. The invented examples are added to either. At most
    MAX_FINDINGS of either label are taken, by a hash.
    """
    words = findings.select(F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), r"[^\p{L}]+")).alias("w")).filter("length(w) > 2")
    common = words.groupBy("w").count().filter("count > 1").orderBy(F.desc("count"), "w").limit(MAX_DICTIONARY)
    dictionary = Dictionary(r["w"] for r in common.collect())
    if labelled is None:
        labelled = findings.filter(~F.col("candidate").rlike("^[A-Za-z]+$") | (F.xxhash64("candidate") % 20 == 0)).withColumn("label", F.lit(None))
    else:
        labelled = labelled.filter("label IS NOT NULL")
    examples = findings.sparkSession.createDataFrame(example_findings(), "candidate string, before string, after string, label double")
    rows = _with_features(labelled.select("candidate", "before", "after", F.col("label").cast("double")).unionByName(examples), dictionary)
    rows = rows.withColumn("label", F.coalesce("label", F.col("_label").cast("double"))).filter("label IS NOT NULL")
    rows = rows.dropDuplicates(["candidate", "label"])  # a copied secret counts once
    taken = [rows.filter(F.col("label") == v).orderBy(F.xxhash64("candidate"), "candidate").limit(MAX_FINDINGS) for v in (0, 1)]
    sample = written(taken[0].unionByName(taken[1]).select("_features", "label"), "labelled-findings")
    forest = RandomForestClassifier(numTrees=30, maxDepth=10, minInstancesPerNode=2, seed=7)
    return forest.fit(sample.select(array_to_vector("_features").alias("features"), "label")), dictionary


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate with the forest's probability and decision.

    Returns ``doc_id``, the text hash, ``start`` (1-based), ``length``,
    ``candidate``, ``probability`` and ``is_secret``. Null and empty texts
    have no candidates.
    """
    findings = written(find_candidates(docs), "secret-candidates")
    forest, dictionary = train_forest(findings, labelled)
    judged = forest.transform(_with_features(findings, dictionary)).withColumn("probability", vector_to_array("probability")[1])
    return judged.select("doc_id", TEXT_HASH, "start", "length", "candidate", "probability",
                         (F.col("probability") >= 0.5).alias("is_secret"))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """(start, length) spans with overlapping ones joined, the last one first."""
    out: list[tuple[int, int]] = []
    for start, length in sorted(spans):
        if out and start < sum(out[-1]):
            out[-1] = (out[-1][0], max(sum(out[-1]), start + length) - out[-1][0])
        else:
            out.append((start, length))
    return out[::-1]


@keeps_columns
def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The documents with every secret replaced by a mark; ``n_chars`` follows the text."""
    found = (scan_secrets(docs, labelled).filter("is_secret").groupBy("doc_id", TEXT_HASH)
             .agg(F.collect_set(F.struct("start", "length")).alias("_spans")))
    found = found.withColumn("_spans", F.udf(merge_spans, "array<struct<start: int, length: int>>")("_spans"))
    found, keyed = broadcast_if_small(written(found, "secret-spans")), with_text_hash(docs)
    # From the last span to the first, so that positions stay valid.
    clean = F.aggregate("_spans", F.col("text"), lambda t, s: F.overlay(t, F.lit(REDACTED), s["start"], s["length"]))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean)
    out = keyed.join(found, same_row(keyed, found), "left").select(
        *[text.alias("text") if c == "text" else keyed[c] for c in docs.columns], F.col("_spans").isNotNull().alias("_changed"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_changed"), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)
