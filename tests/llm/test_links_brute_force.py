"""Near-duplicate links against a comparison of all pairs, on rows made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from reviewforge.llm import embedding_dedup, jaccard_join


def components(ids, links):
    part = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    return part


@pytest.mark.parametrize("tile", [3, 500])
def test_near_duplicates(spark, monkeypatch, tile):
    monkeypatch.setattr(jaccard_join, "TILE", tile)
    rng = random.Random(tile)
    vocabulary = [f"w{k}" for k in range(300)]
    passage = rng.choices(vocabulary, k=40)
    texts = [passage + rng.choices(vocabulary, k=rng.choice([10, 30, 60])) for _ in range(40)]
    for _ in range(120):
        copy = list(rng.choice(texts))
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(copy[rng.randint(0, 8):])
    texts += [["a"], ["A"], ["a", "b"], []]
    sets = [{tuple(word.lower() for word in text[k:k + 5]) for k in range(max(1, len(text) - 4))} if text else set() for text in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    frame = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string").repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(frame).collect()}
    part = components(range(len(texts)), links)
    assert links and got == {k: (len(sets[k]), part[k]) for k in range(len(texts))}


def test_near_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 150)] + rng.normal(size=(150, 16)) * rng.uniform(0.05, 0.5, (150, 1))).astype(np.float32)
    labels = rng.integers(0, 2, 150)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = [(a, b) for a, b in combinations(range(150), 2) if labels[a] == labels[b] and unit[a] @ unit[b] >= 0.93]
    frame = spark.createDataFrame([(k, v.tolist(), int(label)) for k, (v, label) in enumerate(zip(vectors, labels))], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_vectors(frame, block=20).collect()}
    part = components(range(150), links)
    assert links and got == {k: (sum(k in pair for pair in links), part[k]) for k in range(150)}
