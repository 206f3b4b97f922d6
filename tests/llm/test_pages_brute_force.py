"""URL rules and archive records against plain loops over all pages, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random

from reviewforge.llm import url_filter, warc

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def judged(url):
    """(host, path, rule) of a URL by trying every rule."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([k for k, sign in enumerate(rest) if sign in "/?#"], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fitting = [rule for rule in RULES if ("." + host).endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
    return host, path, max(fitting, key=len, default=None)


def test_url_rules(spark):
    rng = random.Random(1)
    hosts = ["example.com", "www.Example.com", "a.www.example.com", "notexample.com", "b.net", "NET", "com", "c.org", "É.com", "example.com.", ""]
    tails = ["", "/", "/en", "/en/", "/en/x?y=/es/", "/EN/", "/es/a#b", "/fr/", "/fr//", "?/en/", "#/en/", "/es/://x"]
    urls = [rng.choice(["http", "https", "", "x y"]) + rng.choice(["://", "://", "://", ":/"]) + rng.choice(hosts) + rng.choice(tails) for _ in range(400)]
    urls += [None, "", "http://a.com/" + "long/" * 20_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(5)
    got = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert {k: (r.host, r.path, r.rule) for k, r in got.items()} == {k: judged(url) for k, url in enumerate(urls)}
    assert all(r.verdict == RULES[r.rule] for r in got.values() if r.rule)


def test_archive_records(spark, tmp_path):
    rng = random.Random(2)
    bodies = [None, "", "x" * 99, "x" * 100, "é" * 49 + "x", "é" * 50, "\r\n\r\nWARC/1.0\r\n" * 30, "long " * 300_000, *("p" * k for k in range(95, 105))]
    pages = {k: rng.choice(bodies) for k in rng.sample(range(1000), 120)}
    frame = spark.createDataFrame([(k, f"http://h/{k}", html, "x", 1) for k, html in pages.items()],
                                  "page_id long, url string, html string, record_type string, payload int").repartition(7)
    warc.write_archives(frame, f"{tmp_path}/a")
    expected = {}
    for k, html in pages.items():
        payload = (html or "").encode()
        first = min(other for other, body in pages.items() if (body or "") == (html or ""))
        again = len(payload) >= 100 and first != k
        expected[k] = (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first if again else None)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    assert got == expected
