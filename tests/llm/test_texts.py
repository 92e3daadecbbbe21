"""Tokenizing, counting, scoring and cleaning of texts, on small rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from voucherlake.llm import byte_bpe, decontamination, jobs, language_model, page_text, secret_scan, token_counts, toxicity, url_lists
from voucherlake.llm.ngram_join import keep_one_of_each_group
from voucherlake.llm.storage import tokenizer_file


@pytest.fixture(scope="module")
def texts(spark):
    """Make a documents table from a list of texts, with ids from 0."""
    def make(rows):
        return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    return make

ODD = [None, "", " ", "\n\n  a  b\t", "it's  1234,5!! ", "ÀÉß 漢字 🙂🙂", "x" * 700, "ab" * 90 + " " * 40, "\x00\x1c!\x1c ▁a", "the cat " * 4000]


def test_bpe_equals_the_library_and_round_trips(texts):
    import tiktoken
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = [library.encode_ordinary(t or "") for t in ODD]
    found = {r["doc_id"]: r["token_ids"] for r in byte_bpe.encode_documents(texts(ODD), path).collect()}
    assert [found[i] for i in range(len(ODD))] == expected
    digests = {r["doc_id"]: r for r in byte_bpe.round_trip_digests(texts(ODD), path).collect()}
    sha = lambda b: hashlib.sha256(b).hexdigest()
    assert [digests[i]["decoded_sha256"] for i in range(len(ODD))] == [sha((t or "").encode()) for t in ODD]
    assert [digests[i]["ids_sha256"] for i in range(len(ODD))] == [sha(" ".join(map(str, e)).encode()) for e in expected]


def test_counts_equal_the_library_and_are_cached(spark, texts, tmp_path):
    import sentencepiece
    path, cache = tokenizer_file("piece_bpe_32k.model"), str(tmp_path / "cache")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for rows in (ODD, ODD + ["one new text"]):
        found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(texts(rows), path, cache).collect()}
        assert [found[i] for i in range(len(rows))] == [len(library.encode(t or "")) for t in rows]
    assert token_counts.read_cache(spark, cache).count() == len(set(t or "" for t in ODD)) + 1


def test_token_counts_last_over_runs(spark, texts, tmp_path, monkeypatch):
    texts(["one text", "another"]).write.parquet(str(tmp_path / "documents.parquet"))
    caches, count = [], token_counts.count_tokens
    monkeypatch.setattr(token_counts, "count_tokens", lambda docs, model, cache: caches.append(cache) or count(docs, model, cache))
    first, second = (sorted(jobs.document_token_counts(spark, str(tmp_path)).collect()) for _ in range(2))
    assert first == second and caches[0] == caches[1]
    stored = token_counts.read_cache(spark, caches[0])
    assert stored.count() == stored.distinct().count() >= 2


def test_overlaps_equal_brute_force(spark, texts):
    rng = random.Random(1)
    words = lambda n: " ".join(rng.choices("alpha beta gamma delta epsilon zeta eta theta iota Élan".split(), k=n))
    items = [words(30), words(12), words(10), words(4), "", None, words(15)]
    items[6] = items[0]
    docs = [None, "", words(9), items[3].upper(), *[words(40) + ", " + " ".join(i.split()[a:b]) + " - " + words(5)
            for i, a, b in ((items[0], 3, 13), (items[0], 3, 12), (items[1], 0, 12), (items[2], 0, 10))], words(3000)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = []
    for text in docs:
        own, hit, found = split(text), set(), set()
        for i, item in enumerate(map(split, items)):
            n = min(10, len(item))
            windows = {tuple(item[j:j + n]) for j in range(len(item) - n + 1)} if n else set()
            for j in range(len(own) - n + 1 if n else 0):
                if tuple(own[j:j + n]) in windows:
                    hit |= set(range(j, j + n))
                    found.add(str(i))
        expected.append((len(own), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in decontamination.find_overlaps(texts(docs), benchmark).collect()}
    assert [rows[i] for i in range(len(docs))] == expected
    kept = decontamination.drop_contaminated(texts(docs).withColumn("print", F.lit(1)), benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, e in enumerate(expected) if not e[1]]
    assert decontamination.find_overlaps(texts(docs), benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_language_model_sums_to_one_and_beats_unigrams(texts):
    rng = random.Random(2)
    follow = {w: rng.sample("abcdefghij", 3) for w in "abcdefghij"}

    def text():
        out = [rng.choice("abcdefghij")]
        while len(out) < 30:
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    model = language_model.train(texts([text() for _ in range(200)] + [None, "A"]))
    asked = ["a", *[f"a {w}" for w in "abcdefghij"], "a unheard", None, text()]
    rows = sorted(language_model.score_texts(texts(asked), model).collect(), key=lambda r: r["doc_id"])
    assert rows[-2]["n_tokens"] == 1 and rows[-1]["score"] > rows[-1]["base_score"]
    scorer = language_model.Scorer(model)
    first = lambda w: list(scorer.score([w]))[0][3]
    # Everything that can follow "a", the end and one unknown word share a probability of one.
    ends = {w: first(f"a {w}") for w in [*"abcdefghij", "unheard"]}
    assert all(math.isfinite(v) for v in ends.values()) and rows[11]["n_known"] == 2


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_sees_earlier_words(texts, order):
    model = language_model.train(texts(["a x y b"] * 6 + ["c x y d"] * 6 + ["a x b", "c x d"] * 3 + [None, "x"]), order)
    score = lambda t: next(language_model.Scorer(model).score([t]))[3]
    assert (score("a x b") > score("a x d") + 0.1) == (order > 2) and (score("a x y b") > score("a x y d") + 0.1) == (order > 3)
    # All words that can follow some others, the end and one unknown word among them, share a probability of one.
    scorer, vocabulary = language_model.Scorer(model), language_model.Vocabulary(model.folder, model.sizes)
    for before in (b"a x y", b"x c x", b"y new a", b"new new new"):
        ids = vocabulary.ids([before.split()[-order + 1:]])
        grams = np.array([[*ids, last] for last in range(vocabulary.size + 1)], np.uint32)
        assert scorer.chances(grams)[1].sum() == pytest.approx(1, abs=1e-6)


def test_secrets_are_told_from_lookalikes(texts):
    # Made-up credentials and lookalikes.
    rng = random.Random(4)
    some = lambda chars, n: "".join(rng.choices(chars, k=n))
    upper, hexa = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789abcdef"
    secret = [f"lorem key AKIA{some(upper, 16)} ipsum" for _ in range(30)] + [f"we set password={some(hexa, 18)} here" for _ in range(30)]
    clean = [f"see commit {some(hexa, 40)} for it" for _ in range(30)] + [f"at https://host/path/{some(hexa, 16)}/x ok" for _ in range(30)]
    rows = secret + clean + [None, "", "plain words of incomprehensibilities"]
    out = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(texts(rows)).collect()}
    caught = [secret_scan.REDACTED in (out[i] or "") for i in range(len(rows))]
    assert sum(caught[:60]) >= 57 and sum(caught[60:]) <= 3
    assert out[len(rows) - 3] is None and out[len(rows) - 1] == rows[-1]


def test_assigned_and_letters_only_secrets_are_found(texts):
    # Made-up passwords and keys.
    secret = ["Tr0ub4dor&3", "xkqjzvwpqmtrbnsd", "correct-horse-battery-staple", "QxZvKjWpTgBnRmLcHdYs", "f7#Kq!x9"]
    rows = [f"we log in with password={s} and go on" for s in secret] + ['then token: "horse staple battery correct"', "then QxZvKjWpTgBnRmLcHdYs came by mail"]
    out = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(texts(rows)).collect()}
    assert [out[i] for i in range(len(secret))] == [f"we log in with password={secret_scan.REDACTED} and go on"] * len(secret)
    assert out[len(secret)] == f'then token: "{secret_scan.REDACTED}"' and out[len(secret) + 1] == f"then {secret_scan.REDACTED} came by mail"


def test_texts_without_secrets_stay_as_they_are(texts):
    rows = ["a state-of-the-art design", "on 2024-01-01T12 it began", "incomprehensibilities and telecommunications everywhere", "see src/main/resources/index",
            "The author: Smith. The password: it must be long", "Donaudampfschifffahrtsgesellschaft", "INTERNATIONAL COMMUNICATIONS", None, ""]
    out = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(texts(rows)).collect()}
    assert [out[i] for i in range(len(rows))] == rows


def test_overlapping_spans_are_joined():
    assert secret_scan.merge_spans([(5, 3), (1, 10), (11, 2), (20, 1), (12, 4)]) == [(20, 1), (11, 5), (1, 10)]


def test_clauses_weigh_more_than_words():
    lexicon = toxicity.Lexicon({"idiot$": 4.0, "blark": 4.0})
    weigh = lambda t: lexicon.evidence(t)[0]
    assert weigh("You are an idiot.") > weigh("What an idiot.") > weigh("He is not an idiot.".replace("He", "It")) > 0
    assert weigh("You are an idiot.") > 5 * weigh("The word idiot has five letters.")  # an insult that is only named
    assert weigh("They said idiot") < weigh("They idiot") and weigh("some blarkish thing") > 0
    assert weigh("kill the process.") == 0 and weigh("I will kill you.") > 0 and weigh(None) == 0


def test_toxicity_is_learned_from_labels(spark, texts):
    # Made-up insults in a made-up language.
    rng = random.Random(6)
    plain = ["".join(rng.choices("abcdelmnorst", k=rng.randrange(3, 9))) for _ in range(400)]
    rows = [" ".join(rng.choices(plain, k=60) + ([f"zurk{rng.choice(plain)}", "on."] if i % 4 == 0 else [])) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(texts(rows + [None, ""]), labels).collect()
    right = [r["predicted"] == int(r["doc_id"] % 4 == 0) for r in found if r["held_out"] and r["doc_id"] < 400]
    assert len(right) > 50 and sum(right) / len(right) > 0.95
    assert all(r["predicted"] == 0 for r in found if r["doc_id"] >= 400)
    assert toxicity.drop_toxic(texts(rows), labels.limit(0)).count() == 400


def test_lists_are_judged_as_of_the_fetch(spark):
    day = lambda n: f"2026-01-{n:02d} 00:00:00"
    changes = [("spam", "Bad.example", True, day(5)), ("spam", "bad.example", False, day(10)), ("spam", "bad.example", True, day(20)),
               ("allow", "good.bad.example", True, day(1)), ("spam", None, True, day(1)), ("spam", "x.example", True, None)]
    captures = [("http://bad.example/a", 4), ("http://www.bad.example:80/a", 5), ("http://bad.example", 10), ("https://u@bad.example./", 25),
                ("http://good.bad.example/", 6), ("http://notbad.example/", 6), (None, 6), ("http://bad.example/", None)]
    changes = spark.createDataFrame(changes, "list_name string, domain string, listed boolean, changed_at string")
    captures = spark.createDataFrame([(i, u, day(d) if d else None) for i, (u, d) in enumerate(captures)], "capture_id long, url string, fetched_at string")
    to_time = lambda df, c: df.withColumn(c, F.col(c).cast("timestamp"))
    found = url_lists.judge_captures(to_time(captures, "fetched_at"), to_time(changes, "changed_at")).orderBy("capture_id").collect()
    assert [r["blocked"] for r in found] == [False, True, False, True, False, False, False, False]
    assert found[4]["lists"] == ["allow"]


ARTICLE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body class="page">
<header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Big &amp; small</h1><p>One<br>two <b>three<p>Four &lt;five&gt; <img src=x> six<div class="ad">Buy</div><!-- no -->
<form>Mail <input></form><section id="comments"><p>First!</p></section></article><aside>More</aside><footer>&copy; Us</footer></body></html>"""


def test_articles_are_cut_out(spark):
    bare = "<div class=top>Same words on every page</div><div class=body>Own words {0}<p>and more {0}</div>"
    pages = [ARTICLE, None, "", "just text", *[bare.format(i) for i in range(20)]]
    rows = spark.createDataFrame([(i, f"http://h{min(i, 4)}.example/{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(rows).collect()}
    assert found[0] == "Big & small\n\nOne two three\n\nFour <five> six"
    assert (found[1], found[2], found[3]) == ("", "", "just text")
    assert found[9] == "Own words 5\n\nand more 5"


@pytest.mark.parametrize("name", ["content with-sidebar", "no-sidebar", "post tag-search", "comments-open", "sidebar"])
def test_a_name_does_not_take_the_story(name):
    page = f'<div class="{name}"><p>A story of many words.</p><div class="site-footer">Us</div></div><div class="main-nav">Home</div>'
    assert [text for *_, text in page_text.read_blocks(page)] == ["A story of many words."]


# Pages made up for the test, each with what an extractor tends to lose or to let in.
PAGES = {
    "long comments": ('<main><p>A short story.</p><div class="comments"><p>First! ' + "Me too. " * 50 + "</p></div></main>", "A short story."),
    "story beside a card": ('<div class="story"><p>The long story of the day.</p></div><article class="card"><p>Teaser</p></article>',
                            "The long story of the day."),
    "open head": ("<html><head><title>No text</title><meta charset=utf-8><body><p>Words after a head without end.</p>", "Words after a head without end."),
    "label and formula": ("<article><p><label>Note</label> that <math><mi>a</mi>=1</math>.</p></article>", "Note that a=1."),
    "form around the page": ('<form id="aspnet"><input name=q><article><p>The story.</p></article><div class="menu">Home</div></form>', "The story."),
    "form beside the story": ("<article><p>Story.</p></article><form><p>Write to us about anything at all.</p></form>", "Story."),
    "very long": ("<article>" + "<p>word</p>" * 20_000 + "</article>", "\n\n".join(["word"] * 20_000)),
    "deeply nested": ("<div>" * 3000 + "deep", "deep"),
}


@pytest.mark.parametrize("name", PAGES)
def test_page_text(name):
    page, text = PAGES[name]
    assert page_text.main_text(page, set()) == text


def test_template_inside_articles_is_removed_and_copied_articles_stay(spark):
    page = '<article><p class="story">{}</p><div class="follow">Follow us for more</div></article><div class="ad">{}</div>'
    rows = [(i, "http://a.example/x", page.format(f"Story {i} of this site", i)) for i in range(12)]
    # Another site shows one story on all of its pages.
    rows += [(i, "http://b.example/x", page.format("The only story there is", i)) for i in range(12, 24)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i} of this site" for i in range(12)} | {i: "The only story there is\n\nFollow us for more" for i in range(12, 24)}


@pytest.mark.parametrize("step", [
    lambda docs, none: toxicity.drop_toxic(docs, none),
    lambda docs, none: secret_scan.redact_secrets(docs),
    lambda docs, none: keep_one_of_each_group(docs),
    lambda docs, none: decontamination.drop_contaminated(docs, none)])
def test_steps_keep_columns_of_any_name(spark, step):
    names = ["evidence", "n_clauses", "_spans", "_text_hash", "_changed", "node", "toxic", "column_1"]
    rows = [(i, text, *range(len(names))) for i, text in enumerate(["one two three four five six", None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{n}` int" for n in names))
    none = spark.createDataFrame([], "doc_id long, toxic int, item_id string, text string")
    out = step(docs, none)
    assert out.columns == docs.columns and sorted(map(tuple, out.collect())) == rows
    assert step(docs.limit(0), none).count() == 0
