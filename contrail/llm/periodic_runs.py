"""Find stretches of a text that repeat one passage over and over.

Two places of a text from which the same words follow belong to one class. Starting from
the places that share the most words and going down, classes are united like trees in
Kruskal's algorithm, each with its places in order. Places that become neighbours in a
class, and lie no farther apart than the words they share, begin a periodic run; all runs
are found that way, and none is looked for twice.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import RangeHashes, slices, split_words

_CHUNK = 1_000


class Rule(NamedTuple):
    """A run has `times` periods and `words` words at least."""

    times: int = 4
    words: int = 6


class OrderedPlaces:
    """A growing set of places, kept in order in chunks of bounded size."""

    def __init__(self, place: int):
        self.chunks, self.lows, self.size = [[place]], [place], 1

    def __iter__(self) -> Iterator[int]:
        return (place for chunk in self.chunks for place in chunk)

    def add(self, place: int) -> tuple[int | None, int | None]:
        """Add a place and return its neighbours."""
        at = max(bisect_right(self.lows, place) - 1, 0)
        chunk = self.chunks[at]
        i = bisect_left(chunk, place)
        before = chunk[i - 1] if i else None  # only the first chunk takes places below its own
        after = chunk[i] if i < len(chunk) else self.lows[at + 1] if at + 1 < len(self.lows) else None
        chunk.insert(i, place)
        self.lows[at] = chunk[0]
        self.size += 1
        if len(chunk) > 2 * _CHUNK:
            self.chunks[at:at + 1] = chunk[:_CHUNK], chunk[_CHUNK:]
            self.lows.insert(at + 1, chunk[_CHUNK])
        return before, after


def shared_words(hashes: RangeHashes, a: np.ndarray, b: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many equal words follow from places a and b, by halving on range hashes.

    `end` is where the text of both ends.
    """
    length, most = np.zeros(len(a), dtype=np.int64), end - np.maximum(a, b)
    step = 1 << int(most.max(initial=1)).bit_length()
    while step := step >> 1:
        fits = np.flatnonzero(length + step <= most)
        x, y = a[fits] + length[fits], b[fits] + length[fits]
        length[fits[hashes.of(x, x + step) == hashes.of(y, y + step)]] += step
    return length


def sorted_places(words: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All places, sorted by text and then by the words that follow up to the end of the text.

    `words` are numbers that differ between texts. Ranks by the first words double their reach each time.
    """
    rank, reach, n = np.unique(words, return_inverse=True)[1], 1, len(words)
    while rank.max(initial=0) < n - 1:
        at = np.minimum(np.arange(n) + reach, n - 1)
        after = np.where(np.arange(n) + reach < end, rank[at] + 1, 0)
        rank, reach = np.unique(rank * (n + 1) + after, return_inverse=True)[1], 2 * reach
    return np.argsort(rank)


def _runs_of(a: list[int], b: list[int], shared: list[int], words: list[int], begin: int, rule: Rule) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of one text, given its neighbouring sorted places
    a and b, by falling number of shared words."""
    root, places, runs = {}, {}, []

    def find(x: int) -> int:
        while (parent := root.setdefault(x, x)) != x:
            root[x] = x = root[parent]
        return x

    for x, y, same in zip(a, b, shared, strict=True):
        x, y = find(x), find(y)
        large, small = (places.get(p) or OrderedPlaces(p) for p in (x, y))
        if large.size < small.size:
            x, y, large, small = y, x, small, large
        root[y] = x
        places.pop(y, None)
        places[x] = large
        seeds, joining, last = [], [*small], None
        for place, following in zip(joining, [*joining[1:], None], strict=True):
            before, after = large.add(place)
            # Places of the small set that are neighbours met when it was formed.
            if before is not None and before != last:
                seeds.append((before, place))
            if after is not None and (following is None or after < following):
                seeds.append((place, after))
            last = place
        for first, second in seeds:
            period = second - first
            # A run is taken where it begins: the word before does not fit the period.
            if (same + period >= max(rule.words, rule.times * period)
                    and (first == begin or words[first - 1] != words[second - 1])):
                runs.append((first - begin, same + period, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def find_runs(texts: pa.Array, rule: Rule = Rule()) -> list[list[tuple[int, int, int]]]:
    """Per text the (start, length, period) of its periodic runs in words, by start, then period.

    A run is a stretch of words in which words `period` apart are equal, no smaller period
    does, and neither neighbouring word goes on with it.
    """
    found = [[] for _ in range(len(texts))]
    words = split_words(texts)
    least = min(max(rule.words, rule.times * p) - p for p in range(1, rule.words + 1))  # shared words of any run
    n = len(words.begin)
    if n <= least:
        return found
    hashes = words.hashes()
    text = np.repeat(np.arange(len(texts)), np.diff(words.rows))
    # Only texts in which some passage of `least` words comes twice can hold a run.
    start = np.flatnonzero(text[:n - least + 1] == text[least - 1:])
    passages = RangeHashes(hashes).of(start, start + least)
    order = np.lexsort((passages, text[start]))
    again = (passages[order[1:]] == passages[order[:-1]]) & (text[start][order[1:]] == text[start][order[:-1]])
    suspects = np.zeros(len(texts), dtype=bool)
    suspects[text[start][order[1:]][again]] = True
    kept = suspects[text]
    if not kept.any():
        return found
    text, hashes = text[kept], hashes[kept]
    code = np.unique(hashes, return_inverse=True)[1]
    end = np.searchsorted(text, text, side="right")
    place = sorted_places(text * len(code) + code, end)
    a, b = place[:-1], place[1:]
    inside = text[a] == text[b]
    a, b = a[inside], b[inside]
    shared = shared_words(RangeHashes(hashes), a, b, end[a])
    a, b, shared = (x[shared >= least] for x in (a, b, shared))
    order = np.lexsort((-shared, text[a]))
    a, b, shared = a[order], b[order], shared[order]
    code, owner = code.tolist(), text[a]
    for i in np.flatnonzero(suspects):
        part = slice(*np.searchsorted(owner, [i, i + 1]))
        found[i] = _runs_of(a[part].tolist(), b[part].tolist(), shared[part].tolist(), code,
                            int(np.searchsorted(text, i)), rule)
    return found


def periodic_runs(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of `docs`.

    `runs` lists (start, length, period) in words. `collapsed` holds the words joined by
    single spaces, each run cut down to its first period; a null text has no words, and a
    text without runs keeps them all.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for at, texts in slices(batch["text"]):
                runs, words = find_runs(texts, rule), split_words(texts)
                keep = np.ones(len(words.begin), dtype=bool)
                for first, own in zip(words.rows, runs):
                    for start, length, period in own:
                        keep[first + start + period:first + start + length] = False
                raw, begin, end = words.data.tobytes(), words.begin.tolist(), words.end.tolist()
                collapsed = [b" ".join([raw[begin[i]:end[i]] for i in np.flatnonzero(keep[a:b]) + a]).decode()
                             for a, b in zip(words.rows[:-1], words.rows[1:], strict=True)]
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(at, len(texts)), "runs": pa.array(
                    [[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in runs], kind),
                    "collapsed": pa.array(collapsed, pa.string())})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def longest_runs(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """One row per row of `docs`: its number of runs, the longest with its exponent in
    thousandths, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one of smallest period.
    """
    best = F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("_less"), r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (periodic_runs(docs, rule).withColumn("_best", F.get(best, F.lit(0)))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
                    F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda t: F.concat(t, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
