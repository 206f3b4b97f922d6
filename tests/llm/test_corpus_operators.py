"""The corpus operators on small rows made up for the tests, odd ones included.

Documents have extra columns whose names the operators use for themselves.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewforge.llm import (decontaminate, embedding_dedup, jaccard_join, language_model, line_dedup, main_text, mixing, quality,
                             url_filter, warc)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, _doc string, id string, n string, _id string, score string"


def words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(count))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", "y", "z", "u", "v") for i, t, s in rows], DOCUMENTS)


@pytest.fixture(scope="module")
def odd(spark):
    """A null id, null, empty and blank texts, a very long one, a tie, and repeated rows."""
    rows = [(1, words(1, 80), "a"), (2, None, "a"), (3, "", "b"), (4, " \n\t", None), (5, words(2, 60_000), "b"),
            (6, words(1, 80), "b"), (None, words(3, 50), "c"), (7, "one two", "c"), (7, "one two", "c"), (8, "Ünïcode \0 x", "a")]
    return documents(spark, rows)


def empty(frame):
    return frame.where(F.lit(False))


def test_url_filter(spark):
    urls = ["http://Example.com/en/1", "https://www.example.com/en/2?x", "http://a.net/es/3", "http://a.net/de/3", "a.b/c", None,
            "http://notexample.com/en/1#y", "http://com", "http://x.org/a/b/c/d/e/f?://z"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate([*urls, urls[0]])], "page_id long, url string, template string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages).orderBy("page_id").collect()]
    assert got[:9] == [("example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
                       ("a.net", "/es/3", "net/es/", "block"), ("a.net", "/de/3", None, got[3][3]), ("", "", None, "allow"), ("", "", None, "allow"),
                       ("notexample.com", "/en/1", "com/", "allow"), ("com", "", None, "allow"), ("x.org", "/a/b/c/d/e/f", None, "allow")]
    assert got[9] == got[0] and url_filter.filter_urls(empty(pages)).count() == 0


def test_url_templates_reject_by_purity(spark):
    paths = [(f"/spam/{k}", "block") for k in range(20)] + [(f"/news/{k}", "allow") for k in range(20)] + [("/spam/new", None), ("/news/new", None)]
    urls = url_filter.path_templates(spark.createDataFrame([("h", *p) for p in paths], "host string, path string, label string"))
    judged = {r.template: r.rejected for r in url_filter.judge_templates(urls).collect()}
    assert judged == {"/spam/*": True, "/news/*": False}


def test_url_templates_go_as_deep_as_constant_segments(spark):
    paths = [(f"/a/b/c/d/e/{kind}/{k}", label) for kind, label in (("spam", "block"), ("news", "allow")) for k in range(20)]
    paths += [("/a/b/c/d/e/spam/new", None), ("/" + "x/" * 3000, None)]
    urls = url_filter.path_templates(spark.createDataFrame([("h", *p) for p in paths], "host string, path string, label string"))
    judged = {r.template: r.rejected for r in url_filter.judge_templates(urls).collect()}
    assert judged == {"/a/b/c/d/e/spam/**": True, "/a/b/c/d/e/news/**": False, "/*" * 6 + "/**": False}


def test_archives_round_trip(spark, tmp_path):
    same = "<p>" + "é" * 80 + "\r\n\r\nWARC/1.1\r\n</p>"
    pages = spark.createDataFrame([(3, "http://a/1", same), (2, "http://a/ 2\r\nX: y", same), (9, None, same), (4, "u", None), (5, "u", "tiny"), (6, "u", "tiny")],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/a")
    got = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        2: ("response", None), 3: ("revisit", 2), 9: ("revisit", 2), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    assert got[2].payload == same and got[4].payload == "" and got[3].payload is None
    assert {got[k].payload_digest for k in (2, 3, 9)} == {hashlib.sha256(same.encode()).hexdigest()}
    assert got[3].payload_bytes == len(same.encode())
    warc.write_archives(empty(pages), f"{tmp_path}/b")
    assert warc.read_archives(spark, f"{tmp_path}/b").count() == 0


def test_decontamination(spark, odd):
    phrase = words(1, 80).split()[20:35]
    benchmark = spark.createDataFrame([(1, " ".join(phrase).upper()), (2, "ONE, two!"), (10, "one-two"), (3, None), (4, "..."), (5, words(9, 12))],
                                      "item_id long, text string")
    got = {(r.doc_id, r.n_words): r for r in decontaminate.report_contamination(odd, benchmark).collect()}
    assert (got[1, 80].n_hit, got[1, 80].n_items) == (15, 1)
    both = got[7, 2]
    assert (both.n_hit, both.n_items, both.items_sha256) == (2, 2, hashlib.sha256(b"10,2").hexdigest())
    assert not got[2, 0].contaminated and got[2, 0].items_sha256 == hashlib.sha256(b"").hexdigest()
    clean = decontaminate.drop_contaminated(odd, benchmark)
    assert clean.columns == odd.columns and {r.doc_id for r in clean.collect()} == {None, 2, 3, 4, 5, 8}
    assert decontaminate.drop_contaminated(odd, empty(benchmark)).count() == odd.count()
    assert decontaminate.report_contamination(empty(odd), benchmark).count() == 0


def test_main_text(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class='cookie-notice'>ok?</div><article><h1>Head &amp; more</h1>"
            "<p>One <b>two</b>\n three<p>fo<i>ur</i><br>five<script>x()</script></article><section id=comments>reader</section><footer>f</footer>")
    pages = spark.createDataFrame([(1, "http://h/1", page), (2, "http://h/2", None), (3, None, "<p>just <<text"), (4, "http://h/1", page), (5, "x", "")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got[1] == got[4] == "Head & more One two three four five"
    assert got[2] == got[5] == "" and got[3].startswith("just")
    assert main_text.extract_main_text(empty(pages)).count() == 0


def test_language_model(spark, odd):
    got = {r.doc_id: r for r in language_model.score_texts(odd, odd).collect()}
    assert got[2].n_tokens == got[3].n_tokens == got[4].n_tokens == 1 and got[1].n_tokens == 81
    assert got[1].base_score == pytest.approx(got[6].base_score) and got[1].score == pytest.approx(got[6].score)
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in got.values())
    unseen = language_model.score_texts(odd, empty(odd)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 for r in unseen) and language_model.score_texts(empty(odd), odd).count() == 0


def test_arcs_are_distributions():
    import numpy as np
    import pyarrow as pa

    grams, times = np.unique(language_model.packed_grams(*language_model.spelled(pa.array([words(4, 500), "", "a"]))), return_counts=True)
    contexts = np.unique(grams >> np.uint64(8))
    keys = np.unique((contexts[:, None] << np.uint64(8) | np.arange(256, dtype=np.uint64)).ravel()).view(np.int64)
    counts = np.zeros(len(keys), np.int64)
    counts[np.searchsorted(keys, grams.view(np.int64))] = times
    chance = np.full(len(keys), 1 / 256)
    for order in range(2, language_model.ORDER + 1):
        chance = language_model.interpolated(keys, counts, chance, order)
        assert np.allclose(chance.reshape(-1, 256).sum(1), 1)


def spelling_score(text, training):
    """The log10 probability of a text of lower-case words, counted one sign at a time."""
    counts = Counter()
    for learnt in training:
        signs = "\n" + learnt + "\n"
        counts.update(signs[max(0, end - size):end] for end in range(2, len(signs) + 1) for size in range(1, min(end, language_model.ORDER) + 1))
    after = {}
    for gram, n in counts.items():
        after.setdefault(gram[:-1], []).append(n)
    signs, total = "\n" + text + "\n", 0.0
    for end in range(2, len(signs) + 1):
        chance = (counts[signs[end - 1]] + 0.5) / (sum(after[""]) + 128)
        for size in range(2, min(end, language_model.ORDER) + 1):
            gram = signs[end - size:end]
            if seen := after.get(gram[:-1]):
                chance = (max(counts[gram] - language_model.DISCOUNT, 0) + language_model.DISCOUNT * len(seen) * chance) / sum(seen)
        total += math.log10(chance)
    return total


@pytest.mark.parametrize("share", [language_model.ARC_SHARE, 1e-3, 1.0])
def test_spelling_scores_do_not_depend_on_what_is_looked_up(spark, monkeypatch, share):
    monkeypatch.setattr(language_model, "ARC_SHARE", share)
    training, others = [words(k, 40) for k in range(8)] + ["a"], [words(50, 30), words(1, 20), "zz top", ""]
    frame = documents(spark, [(k, text, "a") for k, text in enumerate(training + others)])
    got = {r.doc_id: r.score for r in language_model.score_texts(frame, frame.where(F.col("doc_id") < len(training))).collect()}
    assert got == pytest.approx({k: spelling_score(text, training) for k, text in enumerate(training + others)})


def test_rare_contexts_count_in_a_large_corpus(spark):
    rare = "quartz jinx vortex pylon"
    frame = documents(spark, [(k, rare, "a") for k in range(3)] + [(k, words(k, 50_000), "a") for k in range(3, 8)])
    assert language_model.score_texts(frame.where("doc_id = 0"), frame).first().score > -3


def test_line_dedup(spark, odd):
    run = "\n".join(words(k, 15) for k in range(20, 24))
    rows = [(1, "own line\n" + run + "\nend", "a"), (2, words(5, 9) + "\n" + run.replace("\n", "\n\n"), "a"), (3, run, "b"), (4, "own line\nend", "b"), (5, None, "c")]
    frame = documents(spark, rows)
    got = {r.doc_id: r for r in line_dedup.delete_later_copies(frame).collect()}
    assert got[1].text == rows[0][1] and got[4].text == rows[3][1] and got[5].text is None
    assert got[2].text == words(5, 9) and got[2].n_chars == len(got[2].text) and got[2]._doc == "x" and got[3].text == ""
    assert line_dedup.delete_later_copies(frame, drop_emptied=True).count() == 4
    out = line_dedup.delete_later_copies(odd)
    assert out.columns == odd.columns and out.count() == odd.count() and line_dedup.delete_later_copies(empty(odd)).count() == 0


def test_mixing(spark, odd):
    rows = [(k, words(k, 5 + k % 40), f"s{k % 3}") for k in range(600)]
    got = mixing.mix_sources(documents(spark, rows)).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.target) <= 0.02 * r.target + 10 and r.most <= 2 for r in got)
    odd_mix = mixing.mix_sources(odd)
    assert odd_mix.count() == odd.count() and mixing.mix_sources(empty(odd)).count() == 0
    assert sorted(map(str, odd_mix.collect())) == sorted(map(str, mixing.mix_sources(odd).collect()))
    assert mixing.take_mix(odd).columns == [*odd.columns, "copies"]


def test_the_mix_does_not_depend_on_how_rows_are_split(spark, odd):
    rows = [(k % 500, words(k % 500, 5 + k % 40), f"s{k % 500 % 3}") for k in range(700)]
    frame = documents(spark, rows).union(odd)
    mixes = [sorted(map(str, mixing.mix_sources(frame.repartition(parts)).collect())) for parts in (1, 7, 50)]
    assert mixes[0] == mixes[1] == mixes[2] and len(mixes[0]) == frame.count()


def test_embeddings(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.2], 1), (4, [1.0, 0.55], 1), (5, [1.0, 0.0], 2), (6, [1.0, 0.0], None), (7, None, 1),
            (8, [0.0, 0.0], 1), (9, [1.0, None], 1), (10, [float("nan"), 1.0], 1), (11, [1.0], 1), (12, [1.0, 0.0], 1), (13, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_vectors(frame, block=2).collect()}
    assert got == {1: (3, 1, True), 2: (3, 1, False), 3: (4, 1, False), 4: (1, 1, False), 12: (3, 1, False)} | {
        k: (0, k, True) for k in (5, 6, 7, 8, 9, 10, 11, 13)}
    assert embedding_dedup.near_vectors(empty(frame)).count() == 0


def test_long_texts_offer_enough_shingles_to_find_every_link(spark):
    import numpy as np

    texts = documents(spark, [(1, words(1, 1000), "a"), (2, "", "a")]).select(F.col("doc_id").alias("id"), "text")
    got = {r.id: (r.n, len(r.offers)) for r in jaccard_join.summarise(texts, np.zeros(0, np.uint64)).collect()}
    assert got[1] == (996, 250) and got[2][0] == 0


def test_quality_tells_a_large_vocabulary_apart():
    import pyarrow as pa

    counts = quality.term_counts(pa.array([words(1, 3000)]))
    assert (counts[0, :quality.TERMS] > 0).sum() > 900 and counts.shape[1] == 2 * quality.TERMS + 1


def test_quality(spark, odd):
    good = [(k, words(k, 60), "a") for k in range(200)]
    poor = [(k, " ".join(w.upper() + "!!" for w in words(k, 60).split()), "a") for k in range(200, 300)]
    frame = documents(spark, good + poor)
    labels = spark.createDataFrame([(k, int(k < 200), 0) for k in range(300)] + [(0, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    model = quality.fit_quality(frame, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(frame, model).collect()}
    assert all((scores[k] >= quality.THRESHOLD) == (k < 200) for k in scores)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    assert quality.keep_good(frame, model).count() == 200 and quality.keep_good(frame, model).columns == frame.columns
    assert quality.fit_quality(frame, empty(labels)) is None and quality.score_quality(empty(odd), None).count() == 0


def test_near_duplicates(spark, odd):
    got = {(r.doc_id, r.n_shingles): r.component_id for r in jaccard_join.near_duplicates(odd).collect()}
    assert got[1, 76] == got[6, 76] == 1 and got[7, 1] == 7 and got[2, 0] == 2 and got[None, 46] is None
    base = words(11, 100).split()
    near = [(k, " ".join(base[:k] + ["zz"] + base[k + 1:]), "a") for k in range(5, 95, 2)]
    rows = near + [(200, " ".join(base[:50] + words(12, 50).split()), "a"), (201, "A  b\tc", "a"), (202, "a b c", "a")]
    parts = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(documents(spark, rows)).collect()}
    assert {parts[k] for k, _, _ in near} == {5} and parts[200] == 200 and parts[202] == 201
    kept = jaccard_join.keep_first(odd)
    assert kept.count() == odd.count() - 1 and kept.columns == odd.columns and jaccard_join.near_duplicates(empty(odd)).count() == 0


def test_pages_of_plain_blocks_lose_what_all_pages_of_the_host_have(spark):
    rows = [(k, f"http://plain.example/{k}", f"<body><div>Home</div><div>About us</div><div>{words(k, 30)}</div><div>{words(k + 50, 9)}</div>"
             "<div><div>All rights reserved</div></div></body>") for k in range(12)]
    rows += [(20 + k, f"http://few.example/{k}", rows[k][2]) for k in range(2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert all(got[k] == f"{words(k, 30)} {words(k + 50, 9)}" for k in range(12))
    # Two pages do not tell what is constant.
    assert got[20].startswith("Home About us")


def test_any_page_gives_its_text(spark):
    marked = "".join(f"<{tag}>" for tag in ["nav"] * 3000)
    html = ["<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after", "a<![foo bar]>b<![%x;[ y ]]>c<![CDATA[ z ]]><!x>", "<div class='related-work'>Kept <i>text</i></div>",
            "<p>x</p><div class='related-posts'>y</div><div class='cookie-notice'>z</div><div class='share-price'>9</div>", marked + "menu", "<li>" * 20_000 + "item",
            "<div>" * 3000 + "a<nav>menu</nav>b" + "</p></b>" * 3000, "word " * 200_000, "</div></article><td>cell", "<div"]
    pages = spark.createDataFrame([(k, None, h, "x", 1) for k, h in enumerate(html)], "page_id long, url string, html string, host string, wrapper int")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got[0] == "deep after" and got[1].startswith("a") and "b" in got[1] and "c" in got[1] and got[2] == "Kept text" and got[3] == "x 9"
    assert got[4] == "" and got[5] == "item" and got[6] == "a b" and got[7] == ("word " * 200_000).strip() and got[8] == "cell"
