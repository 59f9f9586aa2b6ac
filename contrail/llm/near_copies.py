"""Near-duplicate documents by b-bit MinHash, with every link confirmed on full sets.

A document is the set of its shingles (runs of consecutive words). The minima of many
hash functions over the set, cut to two bits each, estimate how similar two sets are
from a few machine words. The work gets smaller at each step:

1. Documents with equal sets count as one.
2. Documents that share a band of minima meet; the bits tell which are worth a closer
   look. Each is compared with one leader per band, and only those unlike the leader
   with the others.
3. What is connected that way forms a family. Full sets are compared within families
   alone, and only links that join something new are written down.

No step lists the pairs of a large group, and no group has to fit into one task: where
some of its members are compared with all, both are dealt into parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.key_filter import maybe_known
from contrail.llm.tables import written
from contrail.llm.words import RangeHashes, mix, slices, split_words
from contrail.operators.graph import component_labels

BANDS, ROWS, BITS = 32, 5, 2
_LANES = 64 // BITS
_SIGNATURE = BANDS * ROWS // _LANES
_KEYS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).reshape(2, -1)
_BLOCK = 500
_LARGE_BAND, _BAND_BLOCK = 100, 4_000


def shingle_sets(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, rows): the distinct shingles of text t are hashes[rows[t]:rows[t + 1]].

    A-Z count as a-z. A text with fewer words than a shingle has one shingle of all its
    words; a text without words has none.
    """
    words = split_words(texts, lower=True)
    counts = np.diff(words.rows)
    shingles = np.where(counts > 0, np.maximum(counts - words_each + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), shingles)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.rows[text]
    hashes = RangeHashes(words.hashes()).of(begin, np.minimum(begin + words_each, words.rows[text + 1]))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _signatures(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed low-order bits of the minima of the sets that begin at `starts`."""
    minima = np.stack([np.minimum.reduceat((hashes ^ a) * (b | np.uint64(1)), starts)
                       for a, b in _KEYS.T], axis=1)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(starts), BANDS))
    for row in range(ROWS):
        keys = mix(keys * np.uint64(31) + minima[:, row::ROWS])
    low = (minima >> np.uint64(30)) & np.uint64((1 << BITS) - 1)
    low = low.reshape(len(starts), _SIGNATURE, _LANES) << (np.arange(_LANES, dtype=np.uint64) * np.uint64(BITS))
    return keys, np.bitwise_or.reduce(low, axis=2)


def sign(docs: DataFrame, words_each: int) -> DataFrame:
    """(doc_id, n_shingles, content, bands, bits) for every document.

    `content` is a 128-bit digest of the set; it, `bands` and `bits` are null for a
    document without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch["text"]):
                hashes, rows = shingle_sets(texts, words_each)
                sizes = np.diff(rows)
                full = np.flatnonzero(sizes)
                content, bands, bits = ([None] * len(texts) for _ in range(3))
                if len(full):
                    starts = rows[:-1][full]
                    sums = [np.add.reduceat(h, starts) for h in (hashes, mix(hashes ^ np.uint64(1)))]
                    keys, low = _signatures(hashes, starts)
                    for i, *values in zip(full, np.stack(sums, axis=1).view(np.int64).tolist(),
                                          keys.view(np.int64).tolist(), low.view(np.int64).tolist(), strict=True):
                        content[i], bands[i], bits[i] = values
                longs = pa.list_(pa.int64())
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(start, len(texts)), "n_shingles": pa.array(sizes, pa.int64()),
                    "content": pa.array(content, longs), "bands": pa.array(bands, longs), "bits": pa.array(bits, longs)})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, content array<bigint>, bands array<bigint>, bits array<bigint>")


def estimated_similarity(a: str, b: str) -> Column:
    """Jaccard similarity estimated from two `bits` columns.

    Equal minima have equal bits, and other minima do by chance once in 2^BITS.
    """
    odd = F.lit(0x5555555555555555)
    unequal = F.lit(0)
    for i in range(_SIGNATURE):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        unequal = unequal + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(odd))
    return 1 - unequal / (BANDS * ROWS) / (1 - 0.5**BITS)


def _deal(members: DataFrame, asked: DataFrame, group: str, size: int) -> DataFrame:
    """Rows in which every asked row meets every member of its `group` in one (block, part).

    Each of these holds about `size` members and as many asked rows at most.
    """
    def pieces(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / size).alias(name))

    counts = pieces(members, "block").join(pieces(asked, "part"), group).select(
        group, F.struct("block", "part").alias("_pieces"))

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.join(counts, group).select(
            *rows.columns, F.pmod(F.xxhash64("id"), f"_pieces.{own}").alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"_pieces.{other}") - 1)).alias(other),
            F.lit(own == "part").alias("asked"))

    return spread(members, "block", "part").unionByName(spread(asked, "part", "block"))


def _joining_links(ids: np.ndarray, asked: np.ndarray, linked: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Of the links between asked rows and all others, those that join something new."""
    links, label = [], np.unique(ids, return_inverse=True)[1]
    for i in np.flatnonzero(asked):
        near = np.flatnonzero(linked(i))
        labels, first = np.unique(label[near], return_index=True)
        new = near[first[labels != label[i]]]
        if len(new):
            links += [(int(ids[i]), int(ids[j])) for j in new]
            label[np.isin(label, labels)] = label[i]
    return links


def _link_table(links: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _alike_links(table: pa.Table, least: float) -> pa.Table:
    """(a, b) links between asked rows and others whose `bits` are estimated at `least`."""
    bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, _SIGNATURE)

    def linked(i: int) -> np.ndarray:
        x = bits ^ bits[i]
        unequal = np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(0x5555555555555555)).sum(axis=1, dtype=np.int64)
        return 1 - unequal / (BANDS * ROWS) / (1 - 0.5**BITS) >= least

    return _link_table(_joining_links(table["id"].to_numpy(), table["asked"].to_numpy(), linked))


def candidate_links(classes: DataFrame, least: float) -> DataFrame:
    """(a, b): links that connect all documents sharing a band and estimated at `least`.

    `classes` holds (id, bands, bits). Every document of a band is compared with the
    band's leader; those unlike it are compared with the rest of the band. In a large
    band, only links that join something new are kept of these.
    """
    members = classes.select("id", F.explode("bands").alias("band"))
    leaders = written(members.groupBy("band").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("_n"))
                      .where("_n > 1"), "near-copy-leaders")
    # Few documents meet any other; only these need their bits.
    shared = written(maybe_known(members, leaders, "band").join(leaders, "band")
                     .where("id != leader"), "near-copy-bands")
    bits = classes.select("id", "bits")
    met = written(
        shared.join(bits, "id")
        .join(bits.select(F.col("id").alias("leader"), F.col("bits").alias("leader_bits")), "leader")
        .select("band", "_n", "id", "leader", "bits",
                (estimated_similarity("bits", "leader_bits") >= least).alias("alike")), "near-copy-meetings")
    small = met.where(f"_n BETWEEN 3 AND {_LARGE_BAND}")
    unlike = small.where("NOT alike").select("band", F.col("id").alias("a"), F.col("bits").alias("a_bits"))
    others = small.select("band", F.col("id").alias("b"), F.col("bits").alias("b_bits"), "alike")
    rest = unlike.join(others, (unlike["band"] == others["band"]) & (F.col("a") != F.col("b"))
                       & (F.col("alike") | (F.col("a") < F.col("b")))
                       & (estimated_similarity("a_bits", "b_bits") >= least))
    large = met.where(f"_n > {_LARGE_BAND}")
    dealt = _deal(large.select("band", "id", "bits"), large.where("NOT alike").select("band", "id", "bits"), "band", _BAND_BLOCK)
    joining = dealt.groupBy("band", "block", "part").applyInArrow(lambda table: _alike_links(table, least), "a bigint, b bigint")
    return met.where("alike").select(F.col("leader").alias("a"), F.col("id").alias("b")).unionByName(
        rest.select("a", "b")).unionByName(joining).distinct()


def _block_links(ids: np.ndarray, sets: list[np.ndarray], asked: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets as all links at `percent` or more would.

    Without `asked` sets, the others are compared with each other. With them, only
    asked sets are compared with all others.
    """
    starts = np.cumsum([0, *map(len, sets[:-1])])
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    marked = np.zeros(places.max() + 1, dtype=np.int64)

    def linked(i: int) -> np.ndarray:
        own = places[starts[i]:starts[i] + sizes[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[places], starts)
        marked[own] = 0
        return 100 * common >= percent * (sizes + sizes[i] - common)

    if asked is not None:
        return _joining_links(ids, asked, linked)
    links = []
    unseen = np.ones(len(sets), dtype=bool)
    while unseen.any():
        queue = [int(np.argmax(unseen))]
        unseen[queue[0]] = False
        while queue:
            i = queue.pop()
            new = np.flatnonzero(linked(i) & unseen)
            unseen[new] = False
            queue += new.tolist()
            links += [(int(ids[i]), int(ids[j])) for j in new]
    return links


def _compare(rows: DataFrame, percent: int) -> DataFrame:
    """(a, b) links from (family, block, id, shingles) rows, block by block, or from such
    rows with `part` and `asked`, part by part."""
    parted = "part" in rows.columns

    def run(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, dtype="<u8") for s in table["shingles"].to_pylist()]
        return _link_table(_block_links(table["id"].to_numpy(), sets, table["asked"].to_numpy() if parted else None, percent))

    return rows.groupBy("family", "block", *["part"] * parted).applyInArrow(run, "a bigint, b bigint")


def confirmed_links(docs: DataFrame, families: DataFrame, words_each: int, percent: int) -> DataFrame:
    """(a, b) links that connect the members of each family as all true links would.

    `families` holds (id, family). A family of more than one block is compared block by
    block first. Then one document of each part found so far is compared with the whole
    family, and last every document that is still outside the family's largest part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch["text"]):
                hashes, rows = shingle_sets(texts, words_each)
                raw = hashes.astype("<u8").tobytes()
                yield pa.record_batch({
                    "id": batch["id"].slice(start, len(texts)), "family": batch["family"].slice(start, len(texts)),
                    "block": batch["block"].slice(start, len(texts)),
                    "shingles": pa.array([raw[8 * a:8 * b] for a, b in zip(rows[:-1], rows[1:], strict=True)], pa.binary())})

    blocks = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).alias("blocks"))
    placed = families.join(blocks, "family").select("id", "family", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    sets = written(maybe_known(texts, families, "id").join(placed.hint("shuffle_hash"), "id")
                   .mapInArrow(run, "id bigint, family bigint, block bigint, shingles binary"), "near-copy-sets")
    links = written(_compare(sets, percent), "near-copy-links")
    large = blocks.where("blocks > 1")
    if large.isEmpty():
        return links
    sets = sets.join(large, "family").select("family", "id", "shingles")
    done = sets.select("id").limit(0)
    for everyone in (False, True):
        parts = (sets.select("id", "family").join(component_labels(links).withColumnRenamed("node", "id"), "id", "left")
                 .withColumn("component", F.coalesce("component", "id")))
        sizes = parts.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
        if everyone:
            largest = sizes.groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("component"))
            chosen = parts.join(largest, ["family", "component"], "left_anti").select("id")
        else:
            chosen = sizes.select(F.col("first").alias("id"))
        chosen = written(chosen.join(done, "id", "left_anti").distinct(), "near-copy-asked")
        found = _compare(_deal(sets, sets.join(chosen, "id").select(*sets.columns), "family", _BLOCK), percent)
        links = written(links.unionByName(found), "near-copy-links")
        done = chosen
    return links


def near_copy_groups(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked if their common shingles are at least `percent` of all they
    have together; `component_id` is the smallest doc_id reachable over links, and only
    the document of that id is `kept`. A null or empty text is linked with nothing. Rows
    with one id are one document; a row without an id is kept and has no component.
    Chance can hide a link only if two sets share none of the 32 bands or look far less
    alike than they are: about 6 in a million for pairs right at 80 percent, less above.
    """
    signed = written(sign(docs, words_each), "near-copy-signatures")
    with_id = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = written(with_id.groupBy("content").agg(F.min_by(F.struct("doc_id", "bands", "bits"), "doc_id").alias("_first"))
                      .select("content", F.col("_first.doc_id").alias("id"), "_first.bands", "_first.bits"), "near-copy-classes")
    least = percent / 100 - 0.17  # four and a half standard errors of the estimate
    candidates = written(candidate_links(classes, least), "near-copy-candidates")
    families = written(component_labels(candidates).select(F.col("node").alias("id"), F.col("component").alias("family")),
                       "near-copy-families")
    links = confirmed_links(docs, families, words_each, percent)
    same = (with_id.select("doc_id", "content").join(classes.select("content", "id"), "content")
            .where("doc_id != id").select(F.col("doc_id").alias("a"), F.col("id").alias("b")))
    components = component_labels(links.unionByName(same)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles").join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, **rule) -> DataFrame:
    """The rows of `docs` without near copies of a document that stays, columns unchanged."""
    dropped = near_copy_groups(docs, **rule).where("NOT kept").select(F.col("doc_id").alias("_dropped"))
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"))
    return rows.join(dropped, F.col("_id") == F.col("_dropped"), "left_anti").select("_row.*")


def document_copies(spark, extract_dir: str) -> DataFrame:
    """Near copies among all documents of a folder, by pairs of words."""
    return near_copy_groups(spark.read.parquet(f"{extract_dir}/documents.parquet"), words_each=2)
