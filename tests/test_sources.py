"""Raw feed readers: JSON lines with file names and line numbers, metadata
lines, and JSON field extraction.  All rows are made up for the test."""

from __future__ import annotations

import json
import os
import tempfile

from reviewforge.functions.json import extract_json_fields
from reviewforge.plans import normalize as N
from reviewforge.sources.feeds import read_metadata_lines, read_review_lines


def _write_lines(folder, name, rows):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        for row in rows:
            fh.write(json.dumps(row, ensure_ascii=False) + "\n")


def test_review_lines_keep_file_and_line(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    _write_lines(folder, "Electronics_5.json", [
        {"asin": "B1", "reviewerID": "u1", "reviewerName": "Sam", "unixReviewTime": 1500000000,
         "reviewText": 'A "solid" drill.\nLoud.', "summary": "Good", "overall": 5.0, "vote": "1,204"},
        {"asin": "B2", "reviewerID": "u2", "overall": 3.0, "extra": [1, 2]},
        {"asin": "B1", "reviewerID": "u1", "reviewerName": "Sam", "unixReviewTime": 1500000000,
         "reviewText": 'A "solid" drill.\nLoud.', "summary": "Good", "overall": 5.0, "vote": "1,204"}])
    _write_lines(folder, "Books.json", [{"asin": "B3", "reviewerID": "u3", "overall": 4.0}])
    lines = read_review_lines(spark, folder)
    got = sorted((r.file_name, r.line_no, r.asin) for r in lines.collect())
    assert got == [("Books.json", 1, "B3"), ("Electronics_5.json", 1, "B1"),
                   ("Electronics_5.json", 2, "B2"), ("Electronics_5.json", 3, "B1")]
    first = lines.where("line_no = 1 and file_name = 'Electronics_5.json'").first()
    assert first.reviewText == 'A "solid" drill.\nLoud.' and first.vote == "1,204"
    only5 = read_review_lines(spark, folder, path_glob="*_5.json")
    assert {r.file_name for r in only5.collect()} == {"Electronics_5.json"}
    cats = sorted(tuple(r) for r in N.clean_categories(lines).collect())
    assert cats == [(0, "books"), (1, "electronics")]


def test_metadata_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    _write_lines(folder, "meta.json", [
        {"asin": "B1", "title": "Drill", "description": ["Cordless", "Blau"], "price": "$19.99 - $24.99",
         "brand": "Acme", "salesRank": {"x": 1}},
        {"asin": "B2", "title": "NA", "description": [], "price": None}])
    meta = read_metadata_lines(spark, folder)
    got = sorted((r.asin, r.line_no, r.brand, tuple(r.description)) for r in meta.collect())
    assert got == [("B1", 1, "Acme", ("Cordless", "Blau")), ("B2", 2, None, ())]


def test_extract_json_fields(spark):
    df = spark.createDataFrame([('{"asin": "B1", "brand": "Acme", "price": "$1"}',), ('{"asin": "B2"}',),
                                ("not json",)], "line string")
    out = df.select(extract_json_fields("line", ["asin", "brand", "price"]).alias("f")).select("f.*").collect()
    assert [tuple(r) for r in out] == [("B1", "Acme", "$1"), ("B2", None, None), (None, None, None)]


def test_line_numbers_across_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [{"asin": f"B{i:05d}", "reviewerID": f"u{i % 7}", "overall": float(i % 5 + 1)} for i in range(3000)]
    _write_lines(folder, "Big_5.json", rows)
    _write_lines(folder, "Small.json", rows[:3])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_review_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 10
        got = {(r.file_name, r.line_no): r.asin for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 3003
    assert all(got[("Big_5.json", i + 1)] == f"B{i:05d}" for i in range(3000))
    assert [got[("Small.json", i + 1)] for i in range(3)] == ["B00000", "B00001", "B00002"]
