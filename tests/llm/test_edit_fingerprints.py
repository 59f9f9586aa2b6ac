"""Edit fingerprints: a step-by-step walk, likeness of edited texts and the search for copies."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from contrail.llm import edit_fingerprints as prints
from contrail.llm.words import mix
from tests.llm.conftest import prose


def test_walks_match_single_steps(monkeypatch):
    monkeypatch.setattr(prints, "_FEW", 3)
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcdé 漢", k=rng.randrange(400))) for _ in range(20)] + [""]
    characters = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")
    steps, lengths = prints.walk(characters, np.array(list(map(len, texts))))
    coins = mix(np.arange(1, 64 * 4096 + 1, dtype=np.uint64)).reshape(64, -1) & np.uint64(1)
    at = 0
    for text, length in zip(texts, lengths, strict=True):
        step = 0
        for c in text:
            assert steps[at] == step
            kind = int(mix(np.array([ord(c)], dtype=np.uint64))[0] % np.uint64(64))
            while not coins[kind, step % 4096]:
                step += 1
            step, at = step + 1, at + 1
        assert length == step


def test_likeness_follows_edits(spark):
    rng = random.Random(2)
    rows = []
    for i in range(40):
        text, other = prose(rng, 400), prose(rng, 400)
        at = rng.randrange(len(text))
        rows.append((i, text, text, f"{text[:at]}some more{text[at:]}", text[:len(text) // 2] + other[len(text) // 2:], other))
    rows.append((40, "", None, "", "", "abc"))
    table = spark.createDataFrame(rows, "doc_id long, text string, same string, light string, half string, other string")
    names = ["text", "same", "light", "half", "other"]
    marks = table.select("doc_id", prints.fingerprint_columns(*names).alias("m")).select("doc_id", "m.*")
    got = marks.select("doc_id", *[prints.likeness("text", c).alias(c) for c in names[1:]]).collect()
    assert all(r.same == 1 for r in got)
    assert [got[-1].half, got[-1].other < 0.2] == [1, True]
    mean = {c: np.mean([r[c] for r in got[:-1]]) for c in names[2:]}
    assert mean["light"] > 0.75 and 0.45 < mean["half"] < 0.7 and mean["other"] < 0.3


def test_edited_copies_are_found_and_counted(spark, odd_docs, no_docs):
    rng = random.Random(3)
    rows = []
    for i in range(60):
        text = prose(rng, 150)
        cut = rng.randrange(len(text) - 20)
        rows += [(1000 + i, text), (2000 + i, text[:cut] + text[cut + 7:]), (3000 + i, f"!{text}"), (4000 + i, text)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    found = prints.edited_copies(docs, docs.where("doc_id BETWEEN 1000 AND 1999")).collect()
    got = {(r.query_id, r.doc_id): r.edits for r in found}
    expected = {(1000 + i, base + i): edits for i in range(60) for base, edits in ((2000, 7), (3000, 1), (4000, 0))}
    assert got.items() <= expected.items() and len(got) > 0.95 * len(expected) and len(found) == len(got)
    assert prints.edited_copies(no_docs, no_docs).count() == 0
