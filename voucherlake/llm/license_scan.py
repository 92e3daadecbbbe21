"""Licence statements in texts.

One Aho-Corasick automaton finds notice phrases and identifier tags among the
words of a text, however they are spaced or punctuated. What follows a tag is
read as a licence expression: a shunting-yard parser puts its operators (with,
and, or) behind their operands, and the expression is then evaluated against
the licences that a corpus accepts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from voucherlake.llm.storage import ship_code, spaced_words

# Phrases that every scan looks for, with the licence they name.
COMMON_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further phrases: other licences, and sentences that stand in licence texts themselves.
OTHER_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "isc license": "isc",
    "bsd license": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "released into the public domain": "public-domain",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
}
TAGS = ("spdx license identifier", "license expression")
# How identifiers in expressions are written, with the licence each pattern means.
IDENTIFIERS = {
    r"mit(-0)?": "mit",
    r"apache-\d(\.\d)?": "apache",
    r"bsd-\d-clause(-[a-z-]+)?|0bsd": "bsd",
    r"isc": "isc",
    r"zlib": "zlib",
    r"bsl-1\.0": "bsl",
    r"unlicense": "public-domain",
    r"cc0-1\.0": "cc0",
    r"cc-by-\d\.\d": "cc-by",
    r"cc-by-sa-\d\.\d": "cc-by-sa",
    r"cc-by-nc(-sa|-nd)?-\d\.\d": "cc-by-nc",
    r"cc-by-nd-\d\.\d": "cc-by-nd",
    r"mpl-\d\.\d": "mpl",
    r"epl-\d\.\d": "epl",
    r"gpl-\d\.\d(-only|-or-later)?": "gpl",
    r"lgpl-\d\.\d(-only|-or-later)?": "lgpl",
    r"agpl-\d\.\d(-only|-or-later)?": "agpl",
    r"licenseref-[a-z0-9.-]+": "other",
}
# Licences that let a text be used with no more than attribution.
PERMISSIVE = frozenset({"mit", "apache", "bsd", "isc", "zlib", "bsl", "public-domain", "cc0", "cc-by"})

# How sure one statement makes the scan that the text is under a licence.
TAG_WEIGHT, NOTICE_WEIGHT = 0.9, 0.6

_WORD = re.compile(rb"[^ ]+")
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+-]*)")
_KNOWN = re.compile("|".join(f"(?:{p})" for p in IDENTIFIERS))
_EXCEPTION = re.compile(r"[a-z0-9.-]*exception[a-z0-9.-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}

SCAN_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("notices", pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("license", pa.string())]))),
    ("expressions", pa.list_(pa.struct([("word", pa.int64()), ("expression", pa.string()),
                                        ("licenses", pa.list_(pa.string())), ("accepted", pa.bool_())]))),
    ("score", pa.float64())])
_SCAN_DDL = ("doc_id long, n_words long, notices array<struct<word: long, phrase: string, license: string>>, expressions "
             "array<struct<word: long, expression: string, licenses: array<string>, accepted: boolean>>, score double")


def license_of(identifier: str) -> str | None:
    """The licence that an identifier (lower case, perhaps with a final ``+``) means, or None."""
    name = identifier.removesuffix("+")
    return next((licence for p, licence in IDENTIFIERS.items() if re.fullmatch(p, name)), None)


def read_expression(text: str, at: int = 0) -> list[str]:
    """The tokens of the longest whole licence expression that starts at ``at``.

    Reading ends at the first token that cannot continue the expression, so
    prose after it is left alone. Without a whole expression (an open bracket
    that never closes, an unknown licence) the list is empty.
    """
    tokens: list[str] = []
    whole = depth = 0
    operand = False  # whether the last token ends an operand
    while found := _TOKEN.match(text, at):
        token, at = found[1], found.end()
        last = tokens[-1] if tokens else ""
        bare = token.rstrip(".-")  # a full stop after the expression is no part of it
        if token == "(" and not operand and last != "with":
            depth += 1
        elif token == ")" and operand and depth:
            depth -= 1
        elif token in _BINDS and operand and (token != "with" or last not in (")", "") and "with" not in tokens[-2:]):
            operand = False
            tokens.append(token)
            continue
        elif not operand and (_EXCEPTION if last == "with" else _KNOWN).fullmatch(bare.removesuffix("+")):
            operand = True
            token = bare
        else:
            break
        tokens.append(token)
        if operand and not depth:
            whole = len(tokens)
    return tokens[:whole]


def to_postfix(tokens: list[str]) -> list[str]:
    """Shunting-yard: operators behind their operands; *with* binds closest, then *and*, then *or*."""
    out, held = [], []
    for token in tokens:
        if token == "(":
            held.append(token)
        elif token == ")":
            while held[-1] != "(":
                out.append(held.pop())
            held.pop()
        elif token in _BINDS:
            while held and held[-1] != "(" and _BINDS[held[-1]] >= _BINDS[token]:
                out.append(held.pop())
            held.append(token)
        else:
            out.append(token)
    return out + held[::-1]


def is_accepted(postfix: list[str], accepted: frozenset[str]) -> bool:
    """Whether the licences in ``accepted`` satisfy an expression.

    A choice needs one accepted side and a combination both. An exception
    only adds permissions, so the licence before it decides.
    """
    values: list[bool] = []
    for token in postfix:
        if token in _BINDS:
            right, left = values.pop(), values.pop()
            values.append(left or right if token == "or" else left and right if token == "and" else left)
        else:
            values.append(license_of(token) in accepted)
    return values[0]


class LicenseScanner:
    """Finds the licence statements of single texts, given as UTF-8 bytes."""

    def __init__(self, notices: Mapping[str, str], accepted: frozenset[str]):
        import ahocorasick
        self._accepted = accepted
        self._automaton = ahocorasick.Automaton()
        for phrase, licence in [*notices.items(), *((t, None) for t in TAGS)]:
            # One character a byte, as in the texts below; spaces at both ends match whole words only.
            self._automaton.add_word(f" {phrase} ".encode().decode("latin-1"), (phrase, phrase.count(" "), licence))
        self._automaton.make_automaton()

    def scan(self, raw: bytes) -> tuple[int, list[dict], list[dict], float]:
        """Number of words, notices, expressions and score of a text."""
        words = spaced_words(raw).split()
        line = f" {b' '.join(words).decode('latin-1')} "
        notices, tagged = [], []
        word = seen = 0
        for end, (phrase, more, licence) in self._automaton.iter(line):
            word += line.count(" ", seen, end)  # words before the one after the phrase
            seen = end
            if licence is None:
                tagged.append(word - 1)
            else:
                notices.append({"word": word - 1 - more, "phrase": phrase, "license": licence})
        expressions = self._expressions(raw, tagged) if tagged else []
        score = 1 - (1 - NOTICE_WEIGHT) ** len(notices) * (1 - TAG_WEIGHT) ** len(expressions)
        return len(words), notices, expressions, score

    def _expressions(self, raw: bytes, tagged: list[int]) -> list[dict]:
        """The expressions behind the words numbered ``tagged``, read from the text itself."""
        text, found, at = raw.lower().decode("latin-1"), [], 0
        spans = _WORD.finditer(spaced_words(raw))
        for word in tagged:
            span = next(islice(spans, word - at, None))
            at = word + 1
            start = span.end() + (text[span.end():span.end() + 1] == ":")
            if tokens := read_expression(text, start):
                licences = sorted({x for t in tokens if (x := license_of(t))})
                found.append({"word": word + 1, "expression": " ".join(tokens), "licenses": licences,
                              "accepted": is_accepted(to_postfix(tokens), self._accepted)})
        return found


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] | None = None,
                  accepted: frozenset[str] = PERMISSIVE) -> DataFrame:
    """The licence statements of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_words``, ``notices`` (each place where a phrase stands,
    counted in words from 0, with the licence it names), ``expressions`` (each
    one behind an identifier tag, with its licences and whether ``accepted``
    satisfies it) and ``score``, how sure the statements are that the text is
    under a licence (0 without any). Phrases that overlap all count. Null and
    empty texts have no words. Repeated rows give repeated results, an empty
    table an empty one. A text is read as a whole, in memory of about ten
    times its length.
    """
    ship_code(docs.sparkSession)
    notices = {**COMMON_NOTICES, **OTHER_NOTICES} if notices is None else dict(notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(notices, accepted)
        for batch in batches:
            found = [scanner.scan(t.as_py() or b"") for t in batch.column("text")]
            columns = [batch.column("doc_id"), *(list(c) for c in zip(*found))] if found else [[]] * len(SCAN_SCHEMA)
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type)
                                              for c, f in zip(columns, SCAN_SCHEMA)], schema=SCAN_SCHEMA)

    return docs.selectExpr("doc_id", "CAST(text AS BINARY) AS text").mapInArrow(scan, _SCAN_DDL)
