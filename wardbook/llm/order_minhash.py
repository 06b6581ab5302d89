"""Near-duplicate documents by order MinHash and banded alignment.

The k-mers of a document are its runs of five words, each labelled with how
often it occurred before. For each of ``TABLES`` hash functions a document's key
is made of its ``SAMPLED`` smallest k-mers in text order, so two documents share
a key only if the same k-mers are smallest and stand in the same order, which
follows edit similarity. Documents with a common key are aligned: the longest
common subsequence of labelled k-mers within a band decides. The band is as
wide as any pair at the threshold can need, so it loses none.

Equal documents are reduced to one first. In each group of a common key all
documents are compared with the smallest. Groups whose documents then still
lie in different components are compared as a whole, in blocks: a product of
k-mer matrices gives every pair's overlap inside the task, pairs that can reach
the threshold are aligned until they are connected, and only links leave it.

Short documents have too few k-mers for that to be sure, so they get further
keys: their first k-mers in the order of a hash, as many as it takes that any
two similar documents have one in common.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.blocks import block_pairs, by_unit, units
from wardbook.llm.components import connected_components
from wardbook.llm.frames import stage
from wardbook.llm.words import MIX_A, label_repeats, mix, slices, windows_of, words_of

#: A long pair of similarity 0.8 shares a key with chance 0.8 ** 5 per table, and misses all 24 with 7e-5; just above
#: the short ones it is 6e-4.
TABLES, SAMPLED = 24, 5
#: K-mers up to which a document is short. At 0.8 this covers all pairs whose shorter document has up to 12.
SHORT = 15
#: Documents per block of a group compared as a whole, and columns of its k-mer matrix held at once.
BLOCK, COLUMNS = 1024, 4096
SEEDS = mix(np.arange(1, TABLES + 1, dtype=np.uint64) * MIX_A)


def order_keys(kmers: np.ndarray) -> np.ndarray:
    """One key per table from labelled k-mers in text order."""
    count = min(SAMPLED, len(kmers))
    keys = np.empty(TABLES, np.uint64)
    for table, seed in enumerate(SEEDS):
        ranks = (kmers ^ seed) * MIX_A
        if len(ranks) > count:
            smallest = np.partition(ranks, count - 1)[count - 1]
            ranks = ranks[ranks <= smallest]
        key = seed
        for rank in ranks.tolist():
            key = (int(key) * 0x9E3779B97F4A7C15 + rank ^ int(key) >> 29) & 0xFFFFFFFFFFFFFFFF
        keys[table] = key
    return mix(keys)


def short_keys(kmers: np.ndarray, threshold: float) -> np.ndarray:
    """Keys of a short document, of which any similar short document has at least one.

    Similar documents share at least ``threshold`` of the k-mers of either, so the
    smallest shared one is among the first that are left when those are taken off.
    """
    if len(kmers) > SHORT:
        return np.zeros(0, np.uint64)
    return np.sort(mix(kmers))[:len(kmers) - ceil(threshold * len(kmers) - 1e-9) + 1]


def signatures(documents: DataFrame, words: int, threshold: float) -> DataFrame:
    """doc_id, two digests of the word sequence and keys, for documents that have words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words_of(batch["text"])
            rows = []
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), found.first, found.first[1:]):
                if b > a:
                    own = found.hashes[a:b]
                    place = np.arange(1, len(own) + 1, dtype=np.uint64)
                    kmers = label_repeats(windows_of(own, words))
                    rows.append((doc_id, int(mix(own + place * MIX_A).sum().view(np.int64)),
                                 int(mix(own ^ mix(place)).sum().view(np.int64)),
                                 np.r_[order_keys(kmers), short_keys(kmers, threshold)].view(np.int64)))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["doc_id", "digest_a", "digest_b", "keys"])
    return documents.mapInArrow(run, "doc_id long, digest_a long, digest_b long, keys array<long>")


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Common k-mers in the best banded alignment over all k-mers of both; exact from ``threshold`` on."""
    if len(a) == len(b) and (a == b).all():
        return 1.0
    least = ceil(threshold * (len(a) + len(b)) / (1 + threshold) - 1e-9)
    band = max(len(a), len(b)) - least
    if band < 0 or least > min(len(a), len(b)):
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    if len(j) < least:
        return 0.0
    matched = len(j)
    if (np.diff(j) < 0).any():
        tails: list[int] = []
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at:at + 1] = [x]
        matched = len(tails)
    return matched / (len(a) + len(b) - matched)


def similar_pairs(pairs: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """Those of the pairs (a, b) whose texts align to at least ``threshold``, with their similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            left, right = words_of(batch["text_a"]), words_of(batch["text_b"])
            kmers = lambda found, i: label_repeats(windows_of(found.hashes[found.first[i]:found.first[i + 1]], words))
            values = np.array([aligned_similarity(kmers(left, i), kmers(right, i), threshold) for i in range(batch.num_rows)])
            kept = pa.array(values >= threshold)
            yield pa.RecordBatch.from_arrays([batch["a"].filter(kept), batch["b"].filter(kept),
                                              pa.array(values).filter(kept)], ["a", "b", "similarity"])
    first, second = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b").mapInArrow(
        run, "a long, b long, similarity double")


def near_duplicates(documents: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id, group_id (smallest doc_id of its group) and kept (doc_id = group_id).

    A group is connected by links: similarity of at least ``threshold`` over runs of
    ``words`` words (white space between, A-Z as a-z). A text of fewer words is one
    run. Null texts and texts without words link with nothing, like rows without
    doc_id; rows of one doc_id count as one document. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    found = stage(signatures(documents.where("doc_id IS NOT NULL"), words, threshold), "signatures")
    same = ["digest_a", "digest_b"]
    firsts = found.groupBy(*same).agg(F.min("doc_id").alias("first"))
    copies = found.select("doc_id", *same).join(firsts, same).select("doc_id", "first").distinct()
    distinct = found.join(firsts.select("first"), F.col("doc_id") == F.col("first"), "left_semi")
    keyed = distinct.select("doc_id", F.posexplode("keys").alias("table", "key")).select(
        "doc_id", F.xxhash64(F.least("table", F.lit(TABLES)), "key").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    members = stage(keyed.join(hubs, "key").select("key", "doc_id", "hub"), "key-groups")
    texts = stage(documents.join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidates")
    tried = members.where("doc_id > hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stage(similar_pairs(tried, texts, words, threshold), "links")
    rest = stage(remaining_links(members, links, texts, words, threshold), "links")
    groups = connected_components(links.select("a", "b").unionByName(rest)).withColumnRenamed("node", "first")
    named = copies.join(groups, "first", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "first")).alias("group_id"))
    return documents.select("doc_id").join(named, "doc_id", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"),
        F.coalesce(F.col("group_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def remaining_links(members: DataFrame, links: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links (a, b) that connect components left apart by ``links`` although they have documents of a common key."""
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = members.select("key", "doc_id").join(groups, "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    apart = placed.join(mixed.select("key"), "key", "left_semi")
    rows = block_pairs(apart, ["key"], "doc_id", BLOCK).select("doc_id", "component", "side", "unit").join(texts, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            found = connect(unit, words, threshold)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    return by_unit(rows).mapInArrow(run, "a long, b long")


def shared_kmers(kmers: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many k-mers each text of ``left`` has in common with each of ``right``."""
    sizes = np.array([len(k) for k in kmers])
    _, codes, counts = np.unique(np.concatenate(kmers), return_inverse=True, return_counts=True)
    owners, repeated = np.repeat(np.arange(len(kmers)), sizes), counts > 1
    columns = np.cumsum(repeated) - 1
    owners, codes = owners[repeated[codes]], columns[codes[repeated[codes]]]
    order = np.argsort(codes, kind="stable")
    owners, codes = owners[order], codes[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(repeated.sum()), COLUMNS):
        a, b = np.searchsorted(codes, (low, low + COLUMNS))
        has = np.zeros((len(kmers), COLUMNS), np.float32)
        has[owners[a:b], codes[a:b] - low] = 1
        total += has[left] @ has[right].T
    return total


def connect(rows: pa.Table, words: int, threshold: float) -> list[tuple[int, int]]:
    """Links between documents of different components, as many as it takes to connect all that are similar."""
    ids, components, side = (rows[c].to_numpy() for c in ("doc_id", "component", "side"))
    if (components == components[0]).all():
        return []
    found = words_of(rows["text"].combine_chunks())
    kmers = [label_repeats(windows_of(found.hashes[a:b], words)) for a, b in zip(found.first, found.first[1:])]
    left, right = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
    sizes = np.array([len(k) for k in kmers], np.float32)
    common = shared_kmers(kmers, left, right)
    enough = common >= threshold / (1 + threshold) * (sizes[left][:, None] + sizes[right]) - 0.01
    a, b = np.nonzero(enough & (components[left][:, None] != components[right]))
    parents = {c: c for c in components.tolist()}

    def root(c: int) -> int:
        while parents[c] != c:
            parents[c] = c = parents[parents[c]]
        return c

    links = []
    for i, j in zip(left[a].tolist(), right[b].tolist()):
        first, second = root(int(components[i])), root(int(components[j]))
        if first != second and aligned_similarity(kmers[i], kmers[j], threshold) >= threshold:
            parents[max(first, second)] = min(first, second)
            links.append((int(ids[i]), int(ids[j])))
    return links


def first_of_groups(documents: DataFrame) -> DataFrame:
    """The documents with the smallest doc_id of their group, with all their columns."""
    copies = near_duplicates(documents).where("NOT kept").select(F.col("doc_id").alias("copy")).distinct()
    return documents.join(copies, documents["doc_id"] == copies["copy"], "left_anti")
