"""Importance resampling against a plain calculation, on rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewforge.llm import resampling


def features(text, longest, buckets):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", re.sub(rb"[A-Z]", lambda found: found[0].lower(), (text or "").encode()))
    return [zlib.crc32(b" ".join(words[k:k + size])) % buckets for size in range(1, longest + 1) for k in range(len(words) - size + 1)], len(words)


def expected(rows, target, longest, percent, buckets=resampling.BUCKETS):
    own, wanted = (Counter(b for text in texts for b in features(text, longest, buckets)[0]) for texts in ([text for _, text in rows], target))
    own_all, wanted_all = sum(own.values()) + buckets, sum(wanted.values()) + buckets
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * own_all / ((own[b] + 1) * wanted_all))) for b in range(buckets)]
    out = []
    for doc_id, text in rows:
        found, n_words = features(text, longest, buckets)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        chance = (int(hashlib.sha256(f"{resampling.SEED}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None, n_words])
    long_enough = sorted((row for row in out if row[5] >= resampling.LEAST_WORDS), key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for place, row in enumerate(long_enough[:percent * len(long_enough) // 100], 1):
        row[4] = place
    return out


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 50)])
def test_against_a_plain_calculation(spark, longest, percent):
    rng = random.Random(longest)

    def text(count):
        return " ".join(rng.choice(["Über", "w0rd", "É", "the", "THE", "x-y", "it's", "漢字", "Z\0z"]) + rng.choice([",", "", "!"]) for _ in range(count))

    rows = [(k, text(rng.randint(0, 60))) for k in range(300)] + [(300, None), (301, ""), (302, "..."), (303, text(30_000)), (None, text(40))]
    rows += [rows[7], rows[8], rows[8]]
    target = [text(30), None, "the the w0rd", "it's"]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, score string, rank int").repartition(7)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = [list(row) for row in resampling.resample(frame, goal, longest=longest, percent=percent).collect()]

    def order(row):
        return [(value is None, value or 0) for value in row]

    assert sorted(got, key=order) == sorted(expected(rows, target, longest, percent), key=order)


def test_empty_tables(spark):
    frame = spark.createDataFrame([(k, f"word{k} " * 25) for k in range(20)], "doc_id long, text string")
    none = frame.where(F.lit(False))
    assert resampling.resample(none, frame).count() == 0
    assert sorted(row.rank for row in resampling.resample(frame, none).collect() if row.rank) == [1, 2]
