"""Similarity joins, vector links and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from voucherlake.llm.components import connected_components
from voucherlake.llm.ngram_join import keep_one_of_each_group, similar_groups
from voucherlake.llm.vector_links import link_vectors


@pytest.fixture(scope="module")
def texts(spark):
    """Make a documents table from a list of texts, with ids from 0."""
    def make(rows):
        return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    return make


def groups_of(n, linked):
    label = list(range(n))
    for _ in range(n):
        new = [min([label[i], *(label[j] for j in range(n) if linked(i, j))]) for i in range(n)]
        if new == label:
            break
        label = new
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 140)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_ngram_groups_equal_brute_force(texts, words, percent):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [None, "", "  \n ", "one", "One", "one two", "x" * 5000]
    for _ in range(25):  # families of near copies
        base = rng.choices(vocabulary, k=rng.choice([4, 12, 60, 200]))
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    rows += rows[-3:]

    def grams(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set()

    sets = [grams(t) for t in rows]
    linked = lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    expected = groups_of(len(rows), linked)
    found = {r["doc_id"]: r for r in similar_groups(texts(rows), words, percent).collect()}
    assert [found[i]["component_id"] for i in range(len(rows))] == expected
    assert [found[i]["n_shingles"] for i in range(len(rows))] == list(map(len, sets))
    kept = keep_one_of_each_group(texts(rows).withColumn("node", F.lit("kept")), words, percent)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected)) and kept.columns == ["doc_id", "text", "node"]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 32))
    near = np.concatenate([base[:20] + rng.standard_normal((20, 32)) * s for s in (.05, .1, .2, .3)])
    vectors = [v.tolist() for v in np.concatenate([base, near, base[:3], base[:2] * 5])]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>")
    units = np.array(vectors, np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    links = units @ units.T >= 0.95
    np.fill_diagonal(links, False)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link_vectors(rows).collect()}
    label = groups_of(len(units), lambda i, j: links[i, j])
    assert sum(found[i][0] for i in range(len(units))) >= 0.98 * links.sum()
    assert all(found[i][0] <= links[i].sum() for i in range(len(units)))
    assert np.mean([found[i][1] == label[i] for i in range(len(units))]) > 0.95
    assert all(found[i] == (0, i) for i in range(len(vectors), len(vectors) + len(odd)))
