"""Periodic runs against a search through all periods, on rows made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewforge.llm import periodic_runs


def all_runs(items, shortest):
    """(start, length, period) of all runs, found by comparing the items with themselves at every distance."""
    found = []
    for period in range(1, len(items) // 2 + 1):
        start = 0
        while start + period < len(items):
            stop = start
            while stop + period < len(items) and items[stop] == items[stop + period]:
                stop += 1
            length = stop + period - start
            smaller = any(items[start:start + length - q] == items[start + q:start + length] for q in range(1, period))
            if stop > start and length >= max(shortest, 2 * period) and not smaller:
                found.append((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("shortest", [2, 12])
def test_runs_of_random_items(shortest):
    rng = random.Random(shortest)
    for _ in range(400):
        items = [rng.randint(0, rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 40))]
        assert [tuple(run) for run in periodic_runs.runs_of(items, shortest).tolist()] == all_runs(items, shortest), items


def test_common_extensions():
    rng = random.Random(5)
    items = [rng.randint(0, 1) for _ in range(60)]
    a, b = np.array([(a, b) for a in range(60) for b in range(60) if a != b]).T
    lengths = periodic_runs.SuffixTree(items).common(a, b)
    for i, j, length in zip(a.tolist(), b.tolist(), lengths.tolist()):
        assert items[i:i + length] == items[j:j + length] and items[i + length:i + length + 1] != items[j + length:j + length + 1]


def test_documents(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "a b " * 5, "a b " * 6, "A b a b " * 6 + "é", "x " * 30_000, " ".join(f"w{k}" for k in range(3000)) + " y z" * 9]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randint(5, 200))) for _ in range(60)]
    texts += [" ".join([*(f"u{rng.randint(0, 50)}" for _ in range(40)), *[f"v{k % p}" for k in range(3 * p)], "end"]) for p in range(1, 30)]
    rows = [(k, text, [[0]]) for k, text in enumerate([*texts, texts[4]])] + [(None, texts[4], None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs array<array<int>>").repartition(5)
    got = periodic_runs.find_runs(frame).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (texts[4] if row.doc_id in (None, len(texts)) else texts[row.doc_id] or "").split()
        want = [(0, 30_000, 1)] if len(words) == 30_000 else [(3000, 18, 2)] if len(words) == 3018 else all_runs(words, 12)
        assert [tuple(run) for run in row.runs] == want
        dropped = {k for start, length, period in want for k in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for k, word in enumerate(words) if k not in dropped)
    report = {r.doc_id: r for r in periodic_runs.report_runs(frame).collect()}
    assert (report[4].n_runs, report[4].start, report[4].length, report[4].period, report[4].exponent_milli) == (1, 0, 12, 2, 6000)
    assert report[3].n_runs == 0 and report[3].length is None and report[0].runs_sha256 == report[1].collapsed_sha256
    assert periodic_runs.find_runs(frame.where(F.lit(False))).count() == 0
