"""All stages of the corpus pipeline on small tables made up for the test, odd and empty ones included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, _doc string, copies_of string, rank int"


def sentence(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(count))


def tables(spark, folder, texts, labels, items):
    rows = [(k, text, "en", source, len(text or ""), "x", "y", 1) for k, text, source in texts]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_stage_takes_effect(spark, tmp_path):
    good = [(k, sentence(k, 60), f"s{k % 3}") for k in range(150)]
    poor = [(k, " ".join(word.upper() + "!!" for word in sentence(k, 60).split()), "s1") for k in range(150, 220)]
    passage = sentence(900, 14)
    extra = [(300, good[0][1] + " more", "s0"), (301, sentence(901, 40) + " " + passage + " " + sentence(902, 20), "s1"),
             (302, good[1][1] + "\n" + sentence(903, 70), "s2"), (303, None, None), (304, "", "s0"), (305, " \n", "s1"), (None, sentence(904, 50), None)]
    labels = [(k, int(k < 150), 0) for k in range(220)] + [(303, None, None)]
    folder = tables(spark, tmp_path / "t", good + poor + extra, labels, [(1, passage), (2, None)])
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == before.columns
        left.append({r.doc_id: r.text for r in docs.collect()})
    scored, cut, single, clean = left
    assert not scored.keys() & set(range(150, 220)) and scored.keys() >= set(range(150)) | {300, 301, 302}
    assert cut.keys() == scored.keys() and cut[302] == sentence(903, 70)
    assert cut.keys() - single.keys() == {300} and single.keys() - clean.keys() == {301}
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*docs.columns, "copies"] and {r.doc_id for r in mixed.collect()} <= clean.keys()


@pytest.mark.parametrize("texts", [[], [(1, None, None), (1, None, None), (None, "", "a"), (2, "word " * 30_000, "a")]])
def test_odd_and_empty_tables(spark, tmp_path, texts):
    folder = tables(spark, tmp_path / "t", texts, [], [])
    assert corpus_pipeline.run(spark, folder).count() <= len(texts)
