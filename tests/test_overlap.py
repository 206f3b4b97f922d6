"""Pairs of groups that share members, against counting all pairs, and products that are shown together."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from reviewforge.operators.overlap import groups_sharing_members
from reviewforge.plans.recommend import frequently_reviewed_together


def made_up_memberships():
    """Thirty groups; some members are in nearly all of them, and some pairs share only such members."""
    rng = random.Random(7)
    rows = [(f"g{k % 30:02}", f"m{rng.randint(0, 60)}") for k in range(400)]
    rows += [(f"g{g:02}", f"busy{b}") for g in range(30) for b in range(9) if rng.random() < 0.8]
    rows += [(f"only{k}", f"busy{b}") for k in range(3) for b in range(5)]
    return rows + rows[:50] + [(None, "m1"), ("g01", None), ("lonely", "m1")]


@pytest.mark.parametrize("least", [1, 3, 5])
@pytest.mark.parametrize("busy_from, busy_most, tile", [(1000, 512, 1000), (12, 512, 4), (12, 4, 7), (0, 512, 1000), (0, 70, 1)])
def test_all_pairs_are_found_however_busy_their_members(spark, least, busy_from, busy_most, tile):
    members = {}
    for group, member in made_up_memberships():
        if group and member:
            members.setdefault(group, set()).add(member)
    want = {(a, b): (len(members[a] & members[b]), len(members[a]), len(members[b])) for a, b in combinations(sorted(members), 2)}
    frame = spark.createDataFrame(made_up_memberships(), "grp string, member string").repartition(5)
    got = groups_sharing_members(frame, least, busy_from, busy_most, tile).collect()
    assert {(r.a, r.b): (r.shared, r.size_a, r.size_b) for r in got} == {pair: found for pair, found in want.items() if found[0] >= least}
    assert len(got) == len({(r.a, r.b) for r in got})


def test_lift(spark):
    rows = [("a", f"r{k}") for k in range(4)] + [("b", f"r{k}") for k in range(2, 8)] + [("c", "r9"), ("b", "r3"), (None, "r0"), ("a", None)]
    reviews = spark.createDataFrame(rows, "asin string, reviewerID string")
    got = [tuple(r) for r in frequently_reviewed_together(reviews, min_shared=2).collect()]
    assert got == [("a", "b", 2, 4, 6, 2 * 9 / 24)]
    assert frequently_reviewed_together(reviews.where("false"), 1).count() == 0


def test_repeated_reviews_change_nothing(spark):
    rng = random.Random(1)
    rows = [(f"p{rng.randint(0, 9)}", f"r{rng.randint(0, 20)}") for _ in range(150)]
    once, twice = (spark.createDataFrame(x, "asin string, reviewerID string") for x in (rows, rows * 2))
    assert Counter(frequently_reviewed_together(once, 3).collect()) == Counter(frequently_reviewed_together(twice, 3).collect())
