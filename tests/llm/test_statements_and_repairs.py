"""Licence scans, importance resampling and conversation repair against plain programs on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from functools import lru_cache

import pytest

from voucherlake.llm import conversation_repair as repair
from voucherlake.llm import jobs, license_scan, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string"


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


# --------------------------------------------------------------------------- licences

STATEMENTS = [
    None, "", " . ", "Released under the MIT\n  License. MIT-license!", "CC BY-SA 4.0, cc/by/mit licenses",
    "é GNU General Public License; apache LICENSE apache license", "submit license cc byte",
    "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0.", "// SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0 */",
    "spdx license identifier missing; SPDX-License-Identifier: MIT", "mit license " * 30_000, "ÀÉß 漢字 mit license",
]


def test_common_notices_equal_a_search_by_words(spark, tmp_path):
    # A further column named like a result must not matter.
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(STATEMENTS)], DOCS + ", notices string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in jobs.license_statements(spark, str(tmp_path)).collect()}
    assert len(found) == len(STATEMENTS)
    for i, text in enumerate(STATEMENTS):
        words = _words(text)
        places = [(k, label) for phrase, label in license_scan.COMMON_NOTICES.items()
                  for p in [phrase.split()] for k in range(len(words)) if words[k:k + len(p)] == p]
        r = found[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert found[4].labels == "cc-by,cc-by-sa"
    assert (found[7].labels, found[7].accepted) == ("apache,gpl,mit", True)
    assert (found[8].labels, found[8].accepted) == ("gpl", False)
    assert (found[9].n_expressions, found[9].labels, found[6].score) == (1, "mit", 0)


@pytest.mark.parametrize("text,tokens,postfix,accepted", [
    ("mit or gpl-2.0 and agpl-3.0 rest", "mit or gpl-2.0 and agpl-3.0", "mit gpl-2.0 agpl-3.0 and or", True),
    ("(mit or gpl-2.0) and agpl-3.0", "( mit or gpl-2.0 ) and agpl-3.0", "mit gpl-2.0 or agpl-3.0 and", False),
    ("gpl-2.0 with classpath-exception-2.0 or mit.", "gpl-2.0 with classpath-exception-2.0 or mit", "gpl-2.0 classpath-exception-2.0 with mit or", True),
    ("mit and you may", "mit", "mit", True), ("mit with care", "mit", "mit", True), ("mit or", "mit", "mit", True),
    ("((mit))", "( ( mit ) )", "mit", True), ("(mit or isc", "", None, None), ("or mit", "", None, None), ("gratis", "", None, None),
    ("mit with (font-exception)", "mit", "mit", True), ("mit)", "mit", "mit", True), ("(" * 5000 + "mit", "", None, None),
])
def test_expressions(text, tokens, postfix, accepted):
    got = license_scan.read_expression(text)
    assert " ".join(got) == tokens
    if postfix:
        assert license_scan.to_postfix(got) == postfix.split()
        assert license_scan.is_accepted(license_scan.to_postfix(got), license_scan.PERMISSIVE) is accepted


def test_no_documents_give_no_statements(spark):
    assert license_scan.scan_licenses(spark.createDataFrame([], DOCS)).collect() == []


# --------------------------------------------------------------------------- resampling

@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_a_plain_program(spark, longest):
    rnd = random.Random(7)
    vocabulary = ["One", "two", "three", "é", "42", "six-seven"]
    docs = [" ".join(rnd.choices(vocabulary, k=rnd.randrange(0, 60))) for _ in range(60)]
    docs += [None, "", "\x00 \x00", "one " * 50_000, docs[0], docs[0]]
    target = ["two two é", None, "three\x00two 42"]
    grams = lambda t: [" ".join(w[i:i + n]) for w in [_words(t)] for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
    bucket = lambda g: zlib.crc32(g.encode()) % 50
    s, t = (Counter(bucket(g) for x in xs for g in grams(x)) for xs in (docs, target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    want = {}
    for i, text in enumerate(docs):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(g)] for g in grams(text))
        want[i] = [len(grams(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 4294967296))), None]
    able = sorted((i for i in want if len(_words(docs[i])) >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(able[:len(able) * 30 // 100], 1):
        want[i][3] = rank
    found = resampling.draw_like_target(spark.createDataFrame(list(enumerate(docs)), DOCS), spark.createDataFrame([(x,) for x in target], "text string"),
                                        percent=30, longest=longest, buckets=50).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found} == want


def test_draw_from_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert resampling.draw_like_target(none, none).collect() == []
    twins = spark.createDataFrame([(1, "a " * 30), (1, "a " * 30), (None, "a " * 30)], DOCS)
    drawn = resampling.draw_like_target(twins, none, percent=100).collect()
    assert sorted(r["rank"] for r in drawn) == [1, 2, 3]


# --------------------------------------------------------------------------- conversations

def _plain_repair(turns):
    """Cheapest (cost, audit) by trying every edit of every turn, with the roles written so far as a text."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i, last, inserts=0):
        ways = [(0, "")] if i == len(turns) and last in ("", "a") else []
        add = lambda cost, letter, rest: ways.append((cost + rest[0], letter + rest[1]))
        roles = [x for x in "ua" if x in after[last]]
        if inserts < 2:
            for x in roles:
                add(3, "I", best(i, x, inserts + 1))
        if i < len(turns):
            initial, fault = turns[i]
            add(4, "D", best(i + 1, last))
            if fault not in (repair.BLANK, repair.DUPLICATE):
                extra = 3 * (fault == repair.TRUNCATED)
                if initial and initial in after[last]:
                    add(extra, "K", best(i + 1, initial))
                for x in roles:
                    add(extra + 3, "R", best(i + 1, x))
        return min(ways, default=(math.inf, ""))

    return best(0, "")


def test_agenda_finds_the_cheapest_repair():
    rnd = random.Random(3)
    for _ in range(1500):
        turns = [(rnd.choice("uuuaaas x"), rnd.choice([0, 0, 0, 1, 2, 3])) for _ in range(rnd.randrange(9))]
        assert repair.lightest_repair(turns)[1:] == _plain_repair(turns)


def _plain_report(rows):
    """Report and repaired lines of one conversation, a row at a time."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, turns = set(), []
    for _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = 1 if not visible else 2 if (role, text) in seen else 3 if visible[-1] not in ".!?" else 0
        seen.add((role, text))
        turns.append((role[:1], fault))
    cost, audit = _plain_repair(tuple(turns))
    numbers = {r[0] for r in rows} - {None}
    lines, left, last = [], iter(rows), ""
    for edit in audit:
        row = None if edit == "I" else next(left)
        if edit != "D":
            role = row[1] if edit == "K" else "assistant" if last == "u" else "user"
            lines.append(f"{role}:{row[2] if row else ''}")
            last = role[0]
    count = Counter(f for _, f in turns)
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, count[1], count[2], count[3], illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


@pytest.mark.parametrize("stretch", [3, 256])
def test_reports_equal_a_plain_program(spark, monkeypatch, stretch):
    # Conversations invented for the test; one has a third of all turns, so it spans several tasks.
    monkeypatch.setattr(repair, "STRETCH_TURNS", stretch)
    rnd = random.Random(stretch)
    rows = []
    for conv in range(40):
        for turn in range(150 if conv == 7 else rnd.randrange(1, 9)):
            if rnd.random() < .9:
                row = (conv, None if rnd.random() < .02 and not turn else turn, rnd.choice(["user", "assistant", "assistant", "system", " ", "User"]),
                       rnd.choice(["", " \t\u000b", " ", "Yes.", f"No {turn}! ", f"cut {turn}", f"Why {turn}?\n"]))
                rows += [row] * rnd.choice([1, 1, 1, 2])
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    repairs = repair.find_repairs(turns)
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(repair.repaired_turns(turns, repairs)).collect()}
    found = {r[0]: (*r[1:], digests.get(r[0])) for r in repairs.collect()}
    assert found == {c: _plain_report([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_odd_conversations(spark):
    # Invented turns: nulls everywhere, a very long text, and a column that is not looked at.
    rows = [(1, None, None, None, "x"), (2, 1, "user", "a." * 500_000, "x"), (2, 9, "assistant", "b.", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: tuple(r)[1:] for r in repair.find_repairs(turns).collect()}
    assert found == {1: (0, 1, 0, 0, 0, 4, "D"), 2: (7, 0, 0, 0, 0, 0, "KK")}
    assert repair.find_repairs(turns.limit(0)).collect() == []
