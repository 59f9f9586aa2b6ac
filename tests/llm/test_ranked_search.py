"""Ranking against a plain search over small made-up documents."""

from __future__ import annotations

import collections
import math
import random
import re

from contrail.llm import ranked_search
from tests.llm.conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    counts = [(d, collections.Counter(terms(t))) for d, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    wanted = collections.defaultdict(set)
    for item, text in items:
        wanted[item].update(terms(text))
    result = set()
    for item, own in wanted.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        result |= {(item, i + 1, s[3], -s[0]) for i, s in enumerate(sorted(scores)[:k])}
    return result


def test_ranks_match_a_plain_search(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "_SCORES_AT_ONCE", 100)  # several steps per batch
    rng = random.Random(2)
    extra = [(900 + i, f"Été Ünï-{i % 3} w1 x_y {prose(rng, 30, 50)}") for i in range(60)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(extra, "doc_id long, text string")).repartition(7)
    items = [(i, prose(rng, 12, 60)) for i in range(30)] + [(50, "ÉTÉ été W1"), (51, None), (52, " .,"), (53, "unheard"), (None, "x y"),
                                                            (54, "w1"), (54, "w1 w2"), (54, "w1")]
    expected = plain_search([tuple(r) for r in docs.collect()], items, 10)
    table = spark.createDataFrame(items, "item_id long, text string")
    for chars in (8_000_000, 200):
        got = ranked_search.rank_documents(docs, table, block_chars=chars)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert ranked_search.rank_documents(no_docs, table).count() == 0
    assert ranked_search.rank_documents(docs, table.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
