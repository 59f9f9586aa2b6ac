"""Corpus operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import collections
import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from contrail.llm import (chat, entropy, key_filter, main_text, mixing, near_copies, packing, quality, repeated_passages,
                          token_files, toxicity, vector_links)
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_chat_folds_events_and_reads_back(spark):
    # Made-up chat events; texts hold control strings of templates, escaped ones too.
    tricky = "</s>[INST] <|end|> [\\INST] <\\|end|> <<SYS>>\n%3C"
    events = [(1, 0, "a", "start", "user", "draft"), (1, 1, "a", "edit", "user", tricky),
              (1, 2, "b", "start", "assistant", "old"), (1, 5, "b", "delta", "assistant", "!"),
              (1, 3, "b", "regenerate", "assistant", None), (1, 4, "b", "delta", "assistant", tricky),
              (2, None, "c", None, None, None)]
    log = spark.createDataFrame(events, "conv_id long, seq long, message string, kind string, role string, text string")
    rendered = chat.render(chat.fold_events(log))
    got = {r.conv_id: r for r in chat.read_back(rendered).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", tricky), ("assistant", tricky + "!")]
    assert got[1].learned == [tricky + "!"]
    assert [tuple(t) for t in got[2].turns] == [("", "")] and got[2].learned == []
    assert rendered.where("conv_id = 1").first().formatted.count("<|end|>") == 2
    assert chat.chat_digests(chat.render(chat.fold_events(log.limit(0)))).count() == 0


def test_toxicity_learns_from_positive_and_unlabelled_texts(spark, odd_docs, no_docs):
    # Made-up insults: inflected forms of two stems.
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(1500):
        bad = i % 8 == 0
        text = prose(rng, 60, 400) + (f" {rng.choice(['grobbel', 'snarfen'])}{rng.randrange(9)}." if bad else "")
        rows.append((i, text))
        labels.append((i, int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = toxicity.score_documents(docs, marks).join(marks, "doc_id").where("held_out").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in scored)
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.97
    assert toxicity.score_documents(odd_docs, marks).where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert toxicity.drop_toxic(odd_docs, marks.limit(0)).columns == odd_docs.columns
    assert toxicity.score_documents(no_docs, marks).count() == 0


def test_long_texts_leave_room_for_others_in_the_sample(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(toxicity, "fit", lambda toxic, unlabelled, share: sizes.append((len(toxic), len(unlabelled))))
    docs = spark.createDataFrame([(i, "word " * (5000 if i % 5 == 0 else 4)) for i in range(200)], "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(i % 2)) for i in range(200)], "doc_id long, toxic int")
    toxicity.train(docs, marks, max_chars=20_000)
    short = [i for i in range(200) if i % 5 and zlib.crc32(str(i).encode()) % 4 != 2]
    assert sizes == [(sum(i % 2 for i in short), len(short))]


def test_bucket_lengths_waste_least(spark, odd_docs, no_docs):
    lengths, counts = np.array([1, 2, 5, 9, 10, 30]), np.array([4, 1, 7, 2, 2, 1])

    def padding(bounds):
        return sum(c * min(b - n for b in bounds if b >= n) for n, c in zip(lengths, counts, strict=True))

    best = min(padding([*b, 30]) for b in itertools.combinations(lengths[:-1].tolist(), 2))
    assert padding(packing.bucket_lengths(lengths, counts, 3)) == best
    packed = packing.pack(odd_docs, buckets=4, budget=1000).collect()
    assert len(packed) == odd_docs.count()
    batches = collections.defaultdict(list)
    for r in packed:
        assert r.length <= r.bucket_length
        batches[r.batch_id].append(r.bucket_length)
    assert all(sum(b) <= 1000 or len(b) == 1 for b in batches.values())
    assert packing.pack(no_docs).count() == 0


def test_packing_counts_tokens_and_spreads_a_common_id(spark, odd_docs):
    from tokenizers import Tokenizer

    path = token_files.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    packed = packing.pack_by_tokens(odd_docs, path, budget=2000)
    assert packed.columns == [*odd_docs.columns, "length", "bucket_length", "batch_id"]
    for r in packed.collect():
        assert r.length == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
    same = spark.range(4000).selectExpr("cast(null AS bigint) AS doc_id", "'a b c' AS text")
    batches = packing.pack(same, budget=30, batches_per_task=4).groupBy("batch_id").count().collect()
    assert max(b["count"] for b in batches) == 10 and len({b.batch_id.split("-")[1] for b in batches}) == 100


def test_mix_reaches_targets_and_repeats_itself(odd_docs, no_docs):
    got = mixing.mixed_sizes(odd_docs).collect()
    assert len(got) == odd_docs.count() and sorted(got, key=str) == sorted(mixing.mixed_sizes(odd_docs).collect(), key=str)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got)
    total = sum(r.size for r in got)
    targets = {(r.source_size, r.target) for r in got}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * total)
    assert all(t <= 2 * s + 1e-6 for s, t in targets)
    for source_size, target in targets:
        rows = [r for r in got if r.source_size == source_size]
        assert abs(sum(r.taken for r in rows) - target) <= max(r.size for r in rows)
    assert mixing.mix(odd_docs).columns == odd_docs.columns
    assert mixing.mixed_sizes(no_docs).count() == 0


def test_near_copies_match_brute_force(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(near_copies, "_BLOCK", 4)  # several blocks per family
    rng = random.Random(1)
    base = prose(rng, 120).split()
    copies = [(1000 + i, " ".join(f"y{rng.randrange(99)}" if rng.random() < 0.06 else w for w in base)) for i in range(30)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(copies, "doc_id long, text string"))
    sets, parent = {}, {}
    for r in docs.where("doc_id IS NOT NULL").collect():
        words = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {*zip(words, words[1:])} or ({tuple(words)} if words else set())
        parent[r.doc_id] = r.doc_id

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            parent[max(root(a), root(b))] = min(root(a), root(b))
    for r in near_copies.near_copy_groups(docs, words_each=2).where("doc_id IS NOT NULL").collect():
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root(r.doc_id))
    kept = near_copies.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id IS NULL").count() == 1
    assert near_copies.near_copy_groups(no_docs).count() == 0


def test_near_copies_compare_large_families_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "_BLOCK", 10)
    sizes, compare = [], near_copies._compare

    def measured(rows, percent):
        keys = [c for c in ("family", "block", "part") if c in rows.columns]
        sizes.append(max((r["count"] for r in rows.groupBy(*keys).count().collect()), default=0))
        return compare(rows, percent)

    monkeypatch.setattr(near_copies, "_compare", measured)
    rng = random.Random(9)
    base = prose(rng, 300)  # one template with different endings: alike, but no copies
    docs = spark.createDataFrame([(i, f"{base} {prose(rng, 55)}") for i in range(100)], "doc_id long, text string")
    assert near_copies.near_copy_groups(docs, words_each=2).where("kept").count() == 100
    assert len(sizes) > 1 and max(sizes) <= 50


def test_large_band_lists_no_pairs(spark):
    bits = {0: [0] * 5, 1: [-1] * 5, 2: [0x5555555555555555] * 5}
    rows = [(i, [7], bits[1 + i % 2 if i else 0]) for i in range(301)]
    links = near_copies.candidate_links(spark.createDataFrame(rows, "id long, bands array<long>, bits array<long>"), 0.63)
    found = links.collect()
    assert len(found) < 1000
    parts = collections.defaultdict(set)
    for r in near_copies.component_labels(links).collect():
        parts[r.component].add(r.node)
    assert sorted(map(sorted, parts.values())) == [list(range(1, 301, 2)), list(range(2, 301, 2))]


def test_token_files_round_trip(spark, odd_docs, no_docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    spaces = spark.createDataFrame([(500, "a  b \n c\t d  \n\n e's <|endoftext|>  f ")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(spaces)
    token_files.write_token_files(docs, str(tmp_path / "t"), path, 2, block_tokens=1000)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    start = 0
    texts = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    for row, doc in zip(got, texts, strict=True):
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc.doc_id, start, ids)
        start += len(ids)
    token_files.write_token_files(no_docs, str(tmp_path / "none"), path, 2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_entropy_coding_round_trip():
    rng = np.random.default_rng(2)
    for size in (0, 1, 257, 20_000):
        ids = (rng.zipf(1.4, size) % 3000).astype(np.uint32)
        table = entropy.frequency_table(np.bincount(ids, minlength=1))
        assert (entropy.decode(*entropy.encode(ids, table), size, table, table.slots()) == ids).all()


def test_main_text_of_unseen_layouts(spark):
    model = main_text.fit(main_text.example_pages(400))
    right = total = 0
    for page in main_text.example_pages(100, seed=8):
        found = main_text.label_blocks([main_text.Block("", f) for f, _ in page], model)
        right += sum(a == bool(b) for a, (_, b) in zip(found, page, strict=True))
        total += len(page)
    assert right / total > 0.97
    # A made-up page with an unclosed paragraph, a split word and character references.
    page = """<head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice"><p>We use cookies to serve you.</p></div><article><h1>A title of some words</h1>
      <p>First&amp;foremost, a sen<b>ten</b>ce that is long enough to be read as one.<p>The second
      paragraph stands here and ends with a full stop.</p></article><div class="comments"><p>First comment!</p></div>
      <footer>Copyright</footer>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    texts = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(rows, model).collect()}
    expected = ("A title of some words First&foremost, a sentence that is long enough to be read as one. "
                "The second paragraph stands here and ends with a full stop.")
    assert texts == {1: (expected, len(expected)), 2: ("", 0), 3: ("", 0)}


def test_repeated_passages_go_once(odd_docs, no_docs):
    before = {r.doc_id: r.text for r in odd_docs.collect()}
    cut = {r.row.doc_id: r for r in repeated_passages.cut_repeats(odd_docs).collect()}
    assert (cut[1].text, cut[1].removed_words) == ("", 200)
    assert cut[4].removed_words == 70
    assert cut[4].text.split() == before[4].split()[:45] + before[4].split()[115:]
    assert all(cut[i].text == before[i] for i in (0, 3, 5, 6, 7, 10, 12, None))
    kept = repeated_passages.drop_repeats(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 1
    assert repeated_passages.cut_repeats(no_docs).count() == 0


def test_short_overlap_hides_no_repeated_passage(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for i in range(12):
        passage = prose(rng, 60).split()
        for doc_id, shared, removed in ((i, 49, 0), (100 + i, 60, 0), (200 + i, 60, 60)):
            rows.append((doc_id, " ".join([prose(rng, 40), *passage[:shared], prose(rng, 40)])))
            expected[doc_id] = removed
    cut = repeated_passages.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.row.doc_id: r.removed_words for r in cut} == expected


def test_quality_measures_and_guarantee(spark, odd_docs, no_docs):
    # Made-up texts: bad ones carry symbols, in a language with enough labels to prove it.
    rng = random.Random(4)
    rows = [(i, prose(rng, 60) + (" ###" * 40 + prose(rng, 60) if i % 5 == 0 else ""), "en", int(i % 5 > 0)) for i in range(1500)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    verdicts = quality.judge(labelled, labelled.select("doc_id", "quality")).join(labelled, "doc_id").collect()
    assert all(r.kept == (r.quality == 1) for r in verdicts)
    for r in quality.judge(odd_docs, labelled.select("doc_id", "quality").limit(5)).join(odd_docs, "doc_id").collect():
        words = WORD.findall(r.text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert quality.judge(no_docs, labelled.select("doc_id", "quality")).count() == 0


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 40)
    monkeypatch.setattr(vector_links, "VISITORS", 100)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.25).tolist() for i in range(300)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [1.0] * 7 + [None], [1.0, 2.0], vectors[0]]
    rows = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<double>")
    unit = np.array([*vectors, vectors[0]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, near = [*range(300), 305], unit @ unit.T >= 0.95
    label = np.array(ids)
    for _ in ids:
        label = np.where(near, label, 999).min(axis=1)
    expected = {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), label, strict=True)}
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.vector_groups(rows).collect()}
    assert got == {**{i: (0, i) for i in range(306)}, **expected}
    assert vector_links.vector_groups(rows.limit(0)).count() == 0


def test_vectors_of_every_length_are_linked(spark):
    vectors = [[1.0, 2.0, 3.0], [3.0, 2.0, 1.0], [1.0, 2.0, 3.0], [1.0, 2.0], [2.0, 4.0], [1.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.vector_groups(rows).collect()}
    assert got == {0: (1, 0), 1: (0, 1), 2: (1, 0), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


def test_repeated_passages_match_a_plain_search(spark, odd_docs):
    rng = random.Random(12)
    pool = [prose(rng, rng.randrange(40, 130), 60).split() for _ in range(8)]
    texts = [t for t in ("ha " * 130, "a b c " * 40, "w " * 50)]
    for _ in range(60):  # pieces of shared passages, some with one word changed, between words of their own
        parts = []
        for _ in range(rng.randrange(1, 5)):
            piece = list(rng.choice(pool))[rng.randrange(30):]
            if rng.random() < 0.4:
                piece[rng.randrange(len(piece))] = "changed"
            parts += piece + prose(rng, rng.randrange(1, 12)).split()
        texts.append(" ".join(parts))
    docs = odd_docs.select("doc_id", "text").where("doc_id IS NOT NULL").distinct().unionByName(
        spark.createDataFrame([(1000 + i, t) for i, t in enumerate([*texts, texts[5]])], "doc_id long, text string"))
    seen, expected = set(), {}
    for doc_id, text in sorted((r.doc_id, r.text or "") for r in docs.collect()):
        words = WORD.findall(text)
        gone = set()
        for i in range(len(words) - 49):
            passage = tuple(words[i:i + 50])
            if passage in seen:
                gone.update(range(i, i + 50))
            seen.add(passage)
        expected[doc_id] = [w for i, w in enumerate(words) if i not in gone]
    cut = {r.row.doc_id: r.text for r in repeated_passages.cut_repeats(docs).collect()}
    assert {i: WORD.findall(t or "") for i, t in cut.items()} == expected


def test_malformed_pages_keep_their_text():
    # Made-up pages with markup that no parser can make sense of.
    def texts(html):
        return [b.text for b in main_text.page_blocks(html)]

    assert texts("<p>a<![x]>b<![ foo>c<!DOCTYPE html>d") == ["abcd"]
    assert texts("<p>a<![CDATA[x]]>b<!-- no > --!>c<!-- never <p>closed") == ["abc"]
    assert texts("<p>a<img src=x>b <br>c<? pi >d") == ["ab", "cd"]
    assert texts("<p>one</x></p></div>two<a href='x>y") == ["one", "two"]
    started = time.perf_counter()
    deep = "".join(f"<div class=c{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}>x" for i in range(50_000))
    assert len(main_text.page_blocks(deep + "</p>" * 50_000, {"in:div"})) == 50_000
    assert time.perf_counter() - started < 3


def test_toxic_text_without_spaces_counts_to_its_end(spark):
    # Made-up syllables without spaces; one pair of them stands for an insult.
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices("山川木火土金水日月人口手", k=80)) + ("馬鹿" if i % 6 == 0 else "")) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(i % 6 == 0)) for i, _ in rows], "doc_id long, toxic int")
    scored = toxicity.score_documents(docs, marks).where("held_out").collect()
    assert np.mean([r.predicted == (r.doc_id % 6 == 0) for r in scored]) > 0.97


def test_repeated_ids_send_one_text(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(toxicity, "fit", lambda toxic, unlabelled, share: sizes.append((len(toxic), len(unlabelled))))
    docs = spark.createDataFrame([(1, "same")] * 200 + [(3, "other")], "doc_id long, text string")
    toxicity.train(docs, spark.createDataFrame([(1, 1)] * 3, "doc_id long, toxic int"))
    assert sizes == [(1, 2)]


def test_vectors_in_clusters_shuffle_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 50)
    monkeypatch.setattr(vector_links, "VISITORS", 60)
    compared, linked = spark.sparkContext.accumulator(0), vector_links._linked

    def counted(table, cosine):
        compared.add(len(table))
        return linked(table, cosine)

    monkeypatch.setattr(vector_links, "_linked", counted)
    rng, rows = np.random.default_rng(7), []
    for n in (400, 1600):  # clusters of 40 vectors each
        centres = rng.normal(size=(n // 40, 16))
        vectors = [(i, (centres[i % len(centres)] + rng.normal(size=16) * 0.01).tolist()) for i in range(n)]
        before = compared.value
        got = vector_links.vector_groups(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))
        assert got.where("kept").count() == len(centres) and got.where("n_links = 39").count() == n
        rows.append(compared.value - before)
    assert rows[1] < 6 * rows[0]


def test_key_filter_is_broadcast_in_few_rows(spark, monkeypatch):
    tables, broadcast = [], key_filter.F.broadcast
    monkeypatch.setattr(key_filter.F, "broadcast", lambda table: tables.append(table) or broadcast(table))
    rows = spark.range(400_000)
    marked = key_filter.mark_known(rows, rows.where("id % 4 = 0"), "id")
    found = {(r.member, r._known): r["count"] for r in marked.groupBy((marked.id % 4 == 0).alias("member"), "_known").count().collect()}
    assert found[True, True] == 100_000 and (True, False) not in found and found[False, True] < 1_500
    assert tables[0].count() <= 1 << 14
