"""Periodic runs against a search of every period, over made-up words."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa

from contrail.llm import periodic_runs
from contrail.llm.periodic_runs import Rule, find_runs


def plain_runs(words, rule=Rule()):
    runs, taken = [], set()
    for period in range(1, len(words)):
        start = 0
        while start < len(words) - period:
            if words[start] != words[start + period]:
                start += 1
                continue
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            # The same stretch was found before if it has a smaller period.
            if end - start >= max(rule.words, rule.times * period) and (start, end) not in taken:
                runs.append((start, end - start, period))
                taken.add((start, end))
            start = end - period + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_match_a_search_of_every_period():
    rng = random.Random(11)
    texts = [" ".join(rng.choices("abc"[:rng.randint(1, 3)], k=rng.randrange(60))) for _ in range(400)]
    for _ in range(100):
        unit = rng.choices("abcde", k=rng.randint(1, 9))
        texts.append(" ".join([*rng.choices("abc", k=5), *(unit * 8)[:rng.randrange(70)], *rng.choices("ab", k=9)] * rng.randint(1, 3)))
    for rule in (Rule(), Rule(times=2, words=2), Rule(times=3, words=10)):
        assert find_runs(pa.array(texts), rule) == [plain_runs(t.split(), rule) for t in texts]


def test_one_word_repeated_for_long():
    assert find_runs(pa.array(["ha " * 200_000, "a b " * 30_000])) == [[(0, 200_000, 1)], [(0, 60_000, 2)]]


def test_longest_runs_of_a_table(spark, odd_docs, no_docs):
    texts = ["x a b a b a b a b y", "go go go go go go stop stop stop stop stop stop", None, "a a a a a"]
    docs = odd_docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(900 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    got = {r.doc_id: r for r in periodic_runs.longest_runs(docs).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(got[900])[1:] == (1, 1, 8, 2, 4000, sha("1,8,2\n"), sha("x a b y"))
    assert tuple(got[901])[1:] == (2, 0, 6, 1, 6000, sha("0,6,1\n6,6,1\n"), sha("go stop"))
    assert tuple(got[902])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert got[903].n_runs == 0 and got[903].collapsed_sha256 == sha("a a a a a")
    assert len(got) == docs.select("doc_id").distinct().count()
    assert periodic_runs.longest_runs(no_docs).count() == 0
    assert got[10].collapsed_sha256 == sha(" ".join(odd_docs.where("doc_id = 10").first().text.split()))
