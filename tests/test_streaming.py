"""Streaming jobs over landing files made up for the test, with a stop and
restart between landings."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from reviewforge.sources.tables import REVIEW_FEED_SCHEMA
from reviewforge.streaming import feed as S


def _line(file_name, line_no, arrived, asin, reviewer, t, overall, vote, text="ok"):
    return (file_name, line_no, arrived, asin, reviewer, "Name", t, text, "s", overall, vote)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, REVIEW_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_dedupes_and_keeps_first_copy_category(spark):
    root = tempfile.mkdtemp(prefix="run-")
    landing, table, ckpt = (os.path.join(root, p) for p in ("landing", "table", "ckpt"))
    day = dt.datetime(2018, 1, 1)
    first = [_line("Toys.json", 1, day, "B1", "u1", 1500000000, 5.0, None, 'say "hi"'),
             _line("Toys.json", 2, day, "B2", "u2", 1500000100, None, "1,204"),
             _line("Toys.json", 3, day, "B1", "u1", 1500000000, 5.0, None, 'say "hi"')]
    # A later copy of B2 lands in a file that sorts first; its category wins.
    second = [_line("Books.json", 7, day + dt.timedelta(days=40), "B2", "u2", 1500000100, None, "1,204"),
              _line("Books.json", 8, day + dt.timedelta(days=40), "B3", "u3", 1500000200, 2.0, "x")]
    _land(spark, landing, first)
    for extra in (None, second):
        if extra:
            _land(spark, landing, extra)
        q = S.start_ingest(S.feed_stream(spark, landing, max_files_per_trigger=1), table, ckpt)
        q.processAllAvailable()
        q.stop()
    got = sorted((r.asin, r.reviewText, r.overall, r.vote, r.category_id)
                 for r in S.read_ingested(spark, table).collect())
    assert got == [("B1", "say 'hi'", 5, 0, 1), ("B2", "ok", None, 1204, 0), ("B3", "ok", 2, None, 0)]
    compacted = S.compact_ingested(spark, table, os.path.join(root, "compacted"))
    assert sorted((r.asin, r.reviewText, r.overall, r.vote, r.category_id) for r in compacted.collect()) == got


def test_monitor_and_daily_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="run-")
    day = dt.datetime(2018, 3, 1, 12, 0, 0)
    t_old = int((day - dt.datetime(1970, 1, 1)).total_seconds()) - 40 * 86400
    rows1 = [_line("A_5.json", 1, day, "B1", "u1", t_old, 4.0, None),
             _line("A_5.json", 2, day, "B1", "u2", t_old + 86400 * 39, 2.0, None)]
    rows2 = [_line("A_5.json", 3, day + dt.timedelta(days=1), "B2", "u3", None, None, None),
             _line("A_5.json", 1, day, "B1", "u1", t_old, 4.0, None)]
    for start, read, name in ((S.start_feed_monitor, S.read_feed_monitor, "monitor"),
                              (S.start_daily_ratings, S.read_daily_ratings, "daily")):
        landing, table, ckpt = (os.path.join(root, name, p) for p in ("landing", "table", "ckpt"))
        _land(spark, landing, rows1)
        for extra in (None, rows2):
            if extra:
                _land(spark, landing, extra)
            q = start(S.feed_stream(spark, landing), table, ckpt)
            q.processAllAvailable()
            q.stop()
        got = sorted(tuple(r) for r in read(spark, table).collect())
        if name == "monitor":
            assert got == [("A_5.json", dt.date(2018, 3, 1), 3, 2, 3, 10.0 / 3),
                           ("A_5.json", dt.date(2018, 3, 2), 1, 0, 0, None)]
        else:
            d_old = dt.date(1970, 1, 1) + dt.timedelta(days=t_old // 86400)
            assert got == [("a", d_old, 2, 4.0), ("a", d_old + dt.timedelta(days=39), 1, 2.0)]


def test_ingest_from_json_landing_files(spark):
    import json

    root = tempfile.mkdtemp(prefix="run-")
    landing, table, ckpt = (os.path.join(root, p) for p in ("landing", "table", "ckpt"))
    os.makedirs(landing)

    def land(name, rows):
        tmp = os.path.join(root, name + ".tmp")
        with open(tmp, "w", encoding="utf-8") as fh:
            for r in rows:
                fh.write(json.dumps(r, ensure_ascii=False) + "\n")
        os.replace(tmp, os.path.join(landing, name))

    # Made-up review lines; the repeat in Books.json sorts first by file name.
    land("Toys_5.json", [{"asin": "B1", "reviewerID": "u1", "overall": 5.0, "vote": "3", "reviewText": "a"},
                         {"asin": "B2", "reviewerID": "u2", "overall": 1.0, "reviewText": "b"},
                         {"asin": "B1", "reviewerID": "u1", "overall": 5.0, "vote": "3", "reviewText": "a"}])
    q = S.start_ingest(S.json_feed_stream(spark, landing), table, ckpt)
    q.processAllAvailable()
    q.stop()
    land("Books.json", [{"asin": "B2", "reviewerID": "u2", "overall": 1.0, "reviewText": "b"}])
    q = S.start_ingest(S.json_feed_stream(spark, landing), table, ckpt)
    q.processAllAvailable()
    q.stop()
    got = sorted((r.asin, r.overall, r.vote, r.category_id) for r in S.read_ingested(spark, table).collect())
    assert got == [("B1", 5, 3, 1), ("B2", 1, 0, 0)]
