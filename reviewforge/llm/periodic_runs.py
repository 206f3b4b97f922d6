"""Find periodic runs of words: stretches in which the same few words come again and again.

A run of period q is a stretch, at least twice as long as q, whose words equal those q places
on and that no neighbouring word extends.  Every run has a Lyndon root: a word sequence of length
q, smaller than all its own endings, that is the longest of its kind from its place on, in the order of
words or in the reverse order.  So each place proposes two roots.  How far a root's
repetition reaches is the longest common extension of two places, to the right and to the left.

Extensions come from suffix trees of the text and of its reversal, built with Ukkonen's algorithm: the
text that two suffixes share is as long as the depth of their lowest common ancestor, which is the least depth
between their places in an Euler tour of the tree.

Words of a run lie in stretches of six that occur again, so trees are built only for the parts of a text that
consist of such stretches.  This leaves out no run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewforge.llm.words import NON_SPACE, row_of, slices, word_hashes

#: Words of the shortest run.
SHORTEST = 12


class SuffixTree:
    """An Euler tour of the suffix tree of a sequence of whole numbers from 0 on."""

    def __init__(self, items: list[int]) -> None:
        self.items = [*items, -1]
        self._tour(self._build())

    def _build(self) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
        """Ukkonen's algorithm: (start, stop, children by first item) of the edge into every node; leaves have no children."""
        items, size = self.items, len(self.items)
        start, stop, links = [0], [0], [0]
        children: list[dict[int, int] | None] = [{}]
        node = edge = matched = pending = 0
        for place, item in enumerate(items):
            pending += 1
            made = 0
            while pending:
                if not matched:
                    edge = place
                below = children[node]
                child = below.get(items[edge])
                if child is None:
                    below[items[edge]] = len(start)
                    start.append(place)
                    stop.append(size)
                    links.append(0)
                    children.append(None)
                    links[made], made = node, 0
                else:
                    first = start[child]
                    span = stop[child] - first
                    if matched >= span:
                        node, edge, matched = child, edge + span, matched - span
                        continue
                    if items[first + matched] == item:
                        matched += 1
                        links[made] = node
                        break
                    split = len(start)
                    start += (first, place)
                    stop += (first + matched, size)
                    links += (0, 0)
                    children += ({items[first + matched]: child, item: split + 1}, None)
                    start[child] = first + matched
                    below[items[edge]] = split
                    links[made], made = split, split
                pending -= 1
                if node:
                    node = links[node]
                elif matched:
                    matched -= 1
                    edge = place - pending + 1
        return start, stop, children

    def _tour(self, tree: tuple[list[int], list[int], list[dict[int, int] | None]]) -> None:
        """Visit all nodes in order of their items, coming back to a node after each child.

        The suffix that ends at a node is visited first and last below it: ``early`` and ``late`` places sort
        the suffixes by their items and, from the end, by their items in reverse order.
        """
        start, stop, children = tree
        size = len(self.items)
        depth = [0] * len(start)
        depths: list[int] = []
        early, late = [-1] * size, [0] * size
        stack = [0]
        while stack:
            node = stack.pop()
            if node < 0:
                depths.append(depth[~node])
                continue
            below, own = children[node], depth[node]
            if below is None:
                suffix = size - own
                if early[suffix] < 0:
                    early[suffix] = len(depths)
                late[suffix] = len(depths)
                depths.append(own)
                continue
            depths.append(own)
            if len(below) > 1:
                order = sorted(below)
                if order[0] < 0:
                    order.append(-1)
            else:
                order = below
            for item in reversed(order) if len(below) > 1 else order:
                child = below[item]
                depth[child] = own + stop[child] - start[child]
                stack += (~node, child)
        self.depths, self.early, self.late = np.array(depths, np.int32), early, late

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length that the suffixes from ``a`` and from ``b`` on, pair by pair, have in common.

        The least depth between two places of the tour is that of two overlapping spans of a
        power of two.  Spans of one size at a time are held.
        """
        early = np.array(self.early)
        left, right = np.minimum(early[a], early[b]), np.maximum(early[a], early[b]) + 1
        level = np.log2(right - left).astype(np.int64)
        out = np.zeros(len(a), np.int64)
        least = self.depths
        for power in range(int(level.max(initial=-1)) + 1):
            if power:
                half = 1 << (power - 1)
                least = np.minimum(least[:-half], least[half:])
            own = np.flatnonzero(level == power)
            out[own] = np.minimum(least[left[own]], least[right[own] - (1 << power)])
        return out


def _next_before(places: list[int]) -> np.ndarray:
    """For every suffix the next one that sorts before it; the last, which is empty, sorts before all."""
    out, stack = np.zeros(len(places) - 1, np.int64), [len(places) - 1]
    for k in range(len(places) - 2, -1, -1):
        own = places[k]
        while len(stack) > 1 and places[stack[-1]] > own:
            stack.pop()
        out[k] = stack[-1]
        stack.append(k)
    return out


def runs_of(items: list[int], shortest: int = SHORTEST) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least ``shortest`` items, by start and period."""
    size = len(items)
    if size < 2:
        return np.zeros((0, 3), np.int64)
    tree = SuffixTree(items)
    here = np.tile(np.arange(size), 2)
    there = np.concatenate([_next_before(tree.early), _next_before([-place for place in tree.late])])
    roots = np.unique(np.stack([here, there]), axis=1)
    here, there = roots[:, roots[1] < size]
    right = tree.common(here, there)
    # In the reversal, the suffix from size - k on is what stands before k, backwards.
    left = np.zeros(len(here), np.int64)
    inner = np.flatnonzero(here)
    left[inner] = SuffixTree(items[::-1]).common(size - here[inner], size - there[inner])
    period = there - here
    length = left + period + right
    found = np.stack([here - left, length, period], 1)[length >= np.maximum(shortest, 2 * period)]
    found = np.unique(found, axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repeated_parts(words: np.ndarray, ends: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray]:
    """(starts, stops) of the parts of rows of words in which runs can lie.

    A run of n >= ``shortest`` words begins and ends with the same n - q >= n / 2 words.  So every word of it lies in a
    stretch of shortest / 2 words that occurs twice within the run.  What is left of a part is looked at again
    until parts stay as they are.
    """
    size = shortest // 2
    starts, stops = ends[:-1], ends[1:]
    while True:
        long_enough = stops - starts >= shortest
        starts, stops = starts[long_enough], stops[long_enough]
        counts = stops - starts - size + 1
        offsets = np.concatenate([[0], np.cumsum(counts)])
        part = row_of(offsets)
        at = np.arange(offsets[-1]) + (starts - offsets[:-1])[part]
        keys = part.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        for k in range(size):
            keys = (keys ^ words[at + k]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(32)
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        again = np.zeros(len(keys), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        # Neighbouring stretches join where they overlap or touch.
        at, part = at[again], part[again]
        breaks = np.flatnonzero((at[1:] > at[:-1] + size) | (part[1:] != part[:-1])) + 1
        first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(at)]]) - 1
        new_starts, new_stops = (at[first], at[last] + size) if len(at) else (starts[:0], stops[:0])
        if np.array_equal(new_starts, starts) and np.array_equal(new_stops, stops):
            return starts, stops
        starts, stops = new_starts, new_stops


def _without_repeats(words: list[bytes], runs: list[np.ndarray]) -> list[bytes]:
    """Drop every word that stands in a run behind the run's first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for found in runs:
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def find_runs(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of (doc_id, text).

    ``runs`` are all runs of at least ``shortest`` words as (start, length, period), by start and period; words are parted
    by ASCII white space, numbered from 0 and told apart by case.  ``collapsed`` is the text, words
    joined by one space, without those that stand in a run behind its first period.  A null or empty text has no
    runs and collapses to an empty one.  Repeated rows and rows without an id are judged like others; other
    columns are ignored.  A task's memory grows with the longest repetitive part of a text.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, ends = word_hashes(batch.column("text"), NON_SPACE)
            starts, stops = repeated_parts(hashes, ends, shortest)
            rows = np.searchsorted(ends, starts, "right") - 1
            cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            every, collapsed = [], []
            for row, text in enumerate(batch.column("text")):
                words = (text.as_py() or "").encode().split()
                runs = []
                for part in range(cuts[row], cuts[row + 1]):
                    start = int(starts[part] - ends[row])
                    known: dict[bytes, int] = {}
                    found = runs_of([known.setdefault(word, len(known)) for word in words[start:int(stops[part] - ends[row])]], shortest)
                    runs.append(found + np.array([start, 0, 0]))
                every.append([{"start": a, "length": n, "period": q} for found in runs for a, n, q in found.tolist()])
                collapsed.append(b" ".join(_without_repeats(words, runs) if every[-1] else words).decode())
            run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(every, run), pa.array(collapsed, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"))


def report_runs(documents: DataFrame) -> DataFrame:
    """The number of runs of every document, its longest one, and digests of all runs and of the collapsed text.

    Of runs of one length the first counts as longest, then that of the shortest period.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return (find_runs(documents).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
                    (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
