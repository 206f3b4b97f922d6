"""Benchmark passages and repeated lines against plain loops over all texts, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from reviewforge.llm import decontaminate, line_dedup


def benchmark_report(text, items, size=10):
    """(n_words, n_hit, n_items, items_sha256, n_near_items) of one text."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, exact, near = set(), set(), set()
    for item, passage in items.items():
        for start in range(max(1, len(passage) - size + 1) if passage else 0):
            window = passage[start:start + size]
            for at in range(len(words)):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    exact.add(item)
                if set(window) <= set(words[at:at + 2 * len(window)]):
                    near.add(item)
    return len(words), len(hit), len(exact), hashlib.sha256(",".join(sorted(map(str, exact))).encode()).hexdigest(), len(near)


@pytest.mark.parametrize("vocabulary", [12, 400])
def test_contamination(spark, vocabulary):
    rng = random.Random(vocabulary)
    some = [f"w{k}" for k in range(vocabulary)]
    items = {k: rng.choices(some, k=n) for k, n in enumerate([25, 14, 10, 10, 4, 2, 1, 0, 12])}
    items[9] = ["w1"] * 12
    texts = [rng.choices(some, k=rng.randint(0, 60)) for _ in range(60)]
    for text in texts[:45]:
        passage = list(items[rng.choice([0, 1, 2, 3, 8, 9])])
        change = rng.choice(["none", "cut", "padded", "shuffled"])
        if change == "cut":
            passage = passage[rng.randint(0, 6):]
        elif change == "padded":
            passage = [word for known in passage for word in [known, "zz"][:rng.randint(1, 2)]]
        elif change == "shuffled":
            rng.shuffle(passage)
        at = rng.randint(0, len(text))
        text[at:at] = passage
    documents = spark.createDataFrame([(k, ", ".join(text).upper()) for k, text in enumerate(texts)] + [(900, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in items.items()], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.n_near_items)
           for r in decontaminate.report_contamination(documents.repartition(5), benchmark).collect()}
    expected = {k: benchmark_report(" ".join(text), items) for k, text in enumerate(texts)} | {900: benchmark_report(None, items)}
    assert got == expected and any(row[4] > row[2] for row in expected.values())


def without_later_copies(texts, min_words=40):
    """Texts in order, less every line of a run of lines with ``min_words`` words or more that stands further up.

    Blank lines between a line that goes and the next line with words go too.
    """
    lines = [[(n, line.strip(), len(line.split())) for n, line in enumerate(text.split("\n")) if line.split()] for text in texts]
    seen, out = set(), []
    for text, parts in zip(texts, lines):
        cut = set()
        for start in range(len(parts)):
            for end in range(start + 1, len(parts) + 1):
                if sum(part[2] for part in parts[start:end]) >= min_words:
                    run = tuple(part[1] for part in parts[start:end])
                    if run in seen:
                        cut.update(range(parts[start][0], parts[end][0] if end < len(parts) else parts[-1][0] + 1))
                    seen.add(run)
        out.append("\n".join(line for n, line in enumerate(text.split("\n")) if n not in cut))
    return out


def test_line_runs(spark):
    rng = random.Random(3)
    lines = [" ".join(f"l{k}" for _ in range(rng.choice([3, 9, 15, 45]))) for k in range(14)] + ["", "  "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(50)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text for r in line_dedup.delete_later_copies(frame).collect()}
    expected = without_later_copies(texts)
    assert got == dict(enumerate(expected)) and expected != texts
