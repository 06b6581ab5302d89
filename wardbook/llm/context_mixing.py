"""Language-model scores by logistic mixing of hashed-context bit predictors.

A text is a sequence of words, and each word a few binary decisions: first how
frequent it is, then which word of that frequency. Several predictors, each a
hashed table of how often a decision went either way after the last word, the
last two or the last five, give their odds; the longest finds passages that
occur elsewhere. A mixer with one weight vector per gate, chosen by how much is
known about the contexts, adds up their logarithms. It learns online, batch by
batch, by second-order steps. Words of texts that are learned from are costed
without their own occurrence, so it knows how new text behaves.

All contexts hold the last word, so the words of all texts are dealt by it: a
task holds every occurrence of its contexts and has its own tables and mixer.
The model so grows with the corpus while each task stays small.

Words outside a list of fixed length, or learned only once, count as one word in
these decisions and are then spelled: as bytes, each byte as the binary
decisions of a Huffman code, predicted after one or three bytes or after the
whole beginning of the word. The spelling depends on the word only, so each
distinct word is spelled once. Words are cut into ranges of their spelling; each
range has its own tables and mixer and costs its share of all words. A last
table refines the mixed probability by what happened at such odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.frames import stage
from wardbook.llm.words import BASE, BYTE_VALUES, MIX_A, MIX_B, mix, powers, slices, words_of

#: Bytes of distinct words per range; slots of a predictor's table, as a power of two; words held by every task.
RANGE_BYTES, SLOT_BITS, FREQUENT = 600_000, 22, 1 << 18
#: Bytes of context per predictor; the last one takes the whole beginning of the word.
ORDERS = (1, 3, None)
#: Added to both counts of a decision, so odds stay finite; decisions per step of the mixer.
DOUBT, STEP = 0.1, 16_384
#: The hash that stands for the end of a text.
END = np.uint64(0)
#: How many words back the contexts of running text reach, shortest first.
REACH = (1, 2, 5)
#: Words of running text per part and per step of its mixer, and decisions on how frequent a word is.
PART_WORDS, WORD_STEP, CLASS_BITS = 1 << 19, 1 << 14, 5
#: How many occurrences the odds of the next shorter context count for.
BACKING = 1.0
WORD_COLUMNS = "hash long, word binary, n long"
#: Occurrences of each context from which on another gate is taken.
GATE_BOUNDS = ((1, 16, 256), (1, 4, 32), (1, 2, 4))
TEXT_COLUMNS = ("row long, doc_id long, learned boolean, n_tokens long, n_bytes long, known long, "
                "base double, score double, rare array<long>")


def count_words(documents: DataFrame) -> DataFrame:
    """Every distinct word with its number of occurrences in rows to learn from; the empty word ends a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=8 << 20):
            words = words_of(batch["text"])
            learned = np.repeat(batch["learned"].to_numpy(zero_copy_only=False), np.diff(words.first))
            hashes, first, codes = np.unique(words.hashes, return_index=True, return_inverse=True)
            counts = np.bincount(codes, learned, len(hashes)).astype(np.int64)
            data = words.data.tobytes()
            spelled = [data[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
            ends = int(batch["learned"].to_numpy(zero_copy_only=False).sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(hashes, END).view(np.int64)), pa.array([*spelled, b""], pa.binary()),
                 pa.array(np.append(counts, ends))], ["hash", "word", "n"])
    return documents.mapInArrow(run, WORD_COLUMNS).groupBy("hash", "word").agg(F.sum("n").alias("n"))


def byte_code(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A Huffman code for bytes: per byte the number of decisions, the tree node of each, and the way taken."""
    heap = [(count + 0.01, symbol, None) for symbol, count in enumerate(np.bincount(data, minlength=256).tolist())]
    heapify(heap)
    node = 256
    while len(heap) > 1:
        low, high = heappop(heap), heappop(heap)
        heappush(heap, (low[0] + high[0], node, (low, high)))
        node += 1
    paths: dict[int, list[tuple[int, int]]] = {}
    open_nodes = [(heap[0], [])]
    while open_nodes:
        (_, name, below), path = open_nodes.pop()
        if below is None:
            paths[name] = path
        else:
            open_nodes += [(child, [*path, (name, way)]) for way, child in enumerate(below)]
    sizes = np.array([len(paths[b]) for b in range(256)])
    table = np.zeros((256, sizes.max(), 2), np.int64)
    for b, path in paths.items():
        table[b, :len(path)] = path
    return sizes, table[..., 0], table[..., 1].astype(bool)


def decisions(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For all decisions of all words: the way taken, its word, and per predictor the slot of its context."""
    sizes = np.array([len(w) + 1 for w in words])
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    word = np.repeat(np.arange(len(words)), sizes)
    start = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - start[word]
    up, down = powers(len(data) + 1)
    running = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[data] * up[:-1])]
    lengths, nodes, ways = byte_code(data)
    taken = lengths[data]
    at = np.repeat(np.arange(len(data)), taken)
    step = np.arange(len(at)) - np.repeat(np.cumsum(taken) - taken, taken)
    node = nodes[data[at], step].astype(np.uint64) * np.uint64(BASE)
    slots = []
    for order in ORDERS:
        since = np.maximum(np.arange(len(data)) - (order or len(data)), start[word])
        context = (running[:-1] - running[since]) * down[since] + np.minimum(place, order or 255).astype(np.uint64) * MIX_B
        keys = (mix(context)[at] + node) * MIX_A
        slots.append(((keys ^ keys >> np.uint64(29)) * MIX_B >> np.uint64(64 - SLOT_BITS)).astype(np.int32))
    return ways[data[at], step], word[at], slots


class Mixer:
    """Weights per gate, learned online, and the table that refines the result."""

    GATES, LEVELS = 64, 33

    def __init__(self, inputs: int):
        self.weights = np.tile(np.eye(inputs)[-1], (self.GATES, 1))
        self.curve = np.tile(np.eye(inputs), (self.GATES, 1, 1))
        self.refined = np.zeros((self.GATES, self.LEVELS))

    def mixed(self, odds: np.ndarray, gates: np.ndarray) -> np.ndarray:
        return np.clip(np.einsum("ij,ij->i", odds, self.weights[gates]), -16, 16)

    def learn(self, odds: np.ndarray, gates: np.ndarray, bits: np.ndarray, times: np.ndarray, chance: np.ndarray | None = None) -> None:
        """One step towards the observed bits, each weighted by how often it occurred, scaled by the curvature so far."""
        if chance is None:
            chance = 1 / (1 + np.exp(-self.mixed(odds, gates)))
        errors, spread = times * (bits - chance), times * chance * (1 - chance)
        slope = np.stack([np.bincount(gates, errors * column, self.GATES) for column in odds.T], axis=1)
        for i, a in enumerate(odds.T):
            for j, b in enumerate(odds.T[:i + 1]):
                self.curve[:, i, j] += (more := np.bincount(gates, spread * a * b, self.GATES))
                self.curve[:, j, i] += more * (i != j)
        self.weights += np.linalg.solve(self.curve, slope[..., None])[..., 0]

    def level(self, mixed: np.ndarray) -> np.ndarray:
        return np.rint(mixed + self.LEVELS // 2).astype(np.int64)

    def refine(self, mixed: np.ndarray, gates: np.ndarray, bits: np.ndarray, times: np.ndarray) -> None:
        """Per gate and level of the mixed odds, how far the observed odds lie from them."""
        cell, cells = gates * self.LEVELS + self.level(mixed), self.GATES * self.LEVELS
        expected = np.bincount(cell, times / (1 + np.exp(-mixed)), cells)
        ones, total = np.bincount(cell, times * bits, cells), np.bincount(cell, times, cells)
        self.refined = (np.log((ones + expected * 1e-2 + 0.5) / (total - ones + (total - expected) * 1e-2 + 0.5))
                        - np.log((expected * 1.01 + 0.5) / ((total - expected) * 1.01 + 0.5))).reshape(self.GATES, -1)

    def final(self, mixed: np.ndarray, gates: np.ndarray) -> np.ndarray:
        return mixed + self.refined[gates, self.level(mixed)]


def word_costs(words: list[bytes], counts: np.ndarray) -> np.ndarray:
    """log10 probability of each word's spelling under a model learned from the words with their counts."""
    bits, word, slots = decisions(words)
    times = counts[word].astype(np.float64)
    tables = [(np.bincount(s, times * ~bits, 1 << SLOT_BITS).astype(np.float32),
               np.bincount(s, times * bits, 1 << SLOT_BITS).astype(np.float32)) for s in slots]

    def inputs(part: slice, left_out: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds per predictor, and gates by the counts behind the longest and a middle context."""
        own = bits[part]
        seen = [(zeros[s[part]] - left_out * ~own, ones[s[part]] - left_out * own) for s, (zeros, ones) in zip(slots, tables)]
        odds = np.stack([np.log((np.maximum(one, 0) + DOUBT) / (np.maximum(zero, 0) + DOUBT)) for zero, one in seen], axis=1)
        known = [np.log2(np.maximum(zero + one, 0) + 1) for zero, one in (seen[-1], seen[-3])]
        return odds, np.minimum(known[0], 15).astype(np.int64) * 4 + np.minimum(known[1] / 3, 3).astype(np.int64)

    mixer = Mixer(len(ORDERS))
    learned = np.flatnonzero(times)
    shuffled = np.argsort(mix(word[learned].astype(np.uint64)), kind="stable")
    steps = [learned[shuffled[i:i + STEP]] for i in range(0, len(learned), STEP)]
    for step in steps:
        mixer.learn(*inputs(step, 1), bits[step], times[step])
    if steps:
        mixed, gates = zip(*((mixer.mixed(odds, gate), gate) for odds, gate in (inputs(step, 1) for step in steps)))
        order = np.concatenate(steps)
        mixer.refine(np.concatenate(mixed), np.concatenate(gates), bits[order], times[order])
    costs = np.zeros(len(words))
    for i in range(0, len(bits), 1 << 20):
        part = slice(i, i + (1 << 20))
        odds, gates = inputs(part, 0)
        final = mixer.final(mixer.mixed(odds, gates), gates)
        costs -= np.bincount(word[part], np.logaddexp(0, np.where(bits[part], -final, final)), len(words))
    return costs / log(10)


def score_words(words: DataFrame, total: int) -> DataFrame:
    """(hash, n, score) of every word; score is its log10 probability."""
    size = words.agg(F.sum(F.octet_length("word") + 1)).first()[0] or 0
    ranges = max(1, ceil(size / RANGE_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table = pa.Table.from_batches(held).sort_by("word")
            counts = table["n"].to_numpy()
            share = log10((counts.sum() + 1) / (total + ranges))
            scores = word_costs(table["word"].to_pylist(), counts) + share
            yield from table.select(["hash", "n"]).append_column("score", pa.array(scores)).combine_chunks().to_batches()
    return words.repartitionByRange(ranges, "word").mapInArrow(run, "hash long, n long, score double")


def rank_decisions(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all decisions of words given by rank: the node of the code's tree, the way taken, and the word's place."""
    ranks = ranks.astype(np.int64) + 1
    level = np.frexp(ranks)[1].astype(np.int64) - 1
    code, taken = (level << level) + ranks - (1 << level), level + CLASS_BITS
    word = np.repeat(np.arange(len(ranks)), taken)
    step = np.arange(len(word)) - np.repeat(np.cumsum(taken) - taken, taken)
    left, code = taken[word] - step, code[word]
    inner = np.maximum(step - CLASS_BITS, 0)
    before = code >> left
    below = (1 << CLASS_BITS) + (1 << level[word]) + (1 << inner) - 1 + (before & (1 << inner) - 1)
    return np.where(step < CLASS_BITS, (1 << np.minimum(step, CLASS_BITS)) + before, below), (code >> left - 1 & 1).astype(bool), word


def usual_ways(counts: np.ndarray) -> np.ndarray:
    """How often each node's decision went either way in all texts, from the occurrences of each rank."""
    node, way, word = rank_decisions(np.arange(len(counts)))
    size = (1 << CLASS_BITS) + (1 << len(counts).bit_length())
    return np.bincount(node * 2 + way, counts[word], 2 * size).astype(np.float32)


def text_costs(ranks: np.ndarray, contexts: np.ndarray, learned: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """log10 probability of each word after its contexts (one row per reach), learned from the words marked so."""
    tables = np.zeros((len(contexts), 2 << SLOT_BITS), np.float32)

    def cells(part: slice) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """The way and word of each decision, and its cells for way 0, the usual one first; way 1 has the next cell."""
        node, way, word = rank_decisions(ranks[part])
        spread = node.astype(np.uint64) * np.uint64(BASE)
        keys = [(context[part].astype(np.uint64) * MIX_B)[word] + spread for context in contexts]
        return way, word, [node * 2, *(((k ^ k >> np.uint64(29)) * MIX_A >> np.uint64(64 - SLOT_BITS)).astype(np.int64) * 2 for k in keys)]

    steps = [slice(i, i + WORD_STEP) for i in range(0, len(ranks), WORD_STEP)]
    for part in steps:
        way, word, found = cells(part)
        own = learned[part][word]
        for table, cell in zip(tables, found[1:]):
            np.add.at(table, (cell + way)[own], np.float32(1))
    mixer, costs = Mixer(len(contexts) + 1), np.zeros(len(ranks))
    for part in steps:
        way, word, found = cells(part)
        own = learned[part][word].astype(np.float32)
        chance, odds, known = np.float32(0.5), [], []
        for table, cell in zip((usual, *tables), found):
            one = np.maximum(table[cell + 1] - own * way, 0)
            both = one + np.maximum(table[cell] - own * ~way, 0)
            chance = np.clip((one + BACKING * chance) / (both + BACKING), 1e-6, 1 - 1e-6)
            odds.append(np.log(chance / (1 - chance)))
            known.append(both)
        gates = sum((both >= least) * np.int64(worth) for both, bounds, worth in zip(known[1:], GATE_BOUNDS, (16, 4, 1)) for least in bounds)
        inputs = np.stack(odds, axis=1)
        chance = 1 / (1 + np.exp(-mixer.mixed(inputs, gates)))
        costs[part] = np.bincount(word, np.log10(np.where(way, chance, 1 - chance)), len(ranks[part]))
        mixer.learn(inputs, gates, way, own, chance)
    return costs


def compress_words(held: np.ndarray) -> bytes:
    """Rows of numbers below 2**32 (texts, rising; ranks; contexts, shortest first) as compressed byte planes.

    Texts are kept as steps, and the shortest contexts, which repeat most, as places in a list.
    """
    shortest, place = np.unique(held[2], return_inverse=True)
    rows = np.ascontiguousarray(np.vstack([np.diff(held[:1], prepend=0), held[1:2], place[None], held[3:]]), "<u4")
    planes = rows.view(np.uint8).reshape(*rows.shape, 4).transpose(0, 2, 1)
    return zstandard.compress(np.r_[len(shortest), shortest].astype("<u4").tobytes() + planes.tobytes(), 1)


def restore_words(data: bytes) -> np.ndarray:
    """What :func:`compress_words` was given."""
    whole = np.frombuffer(zstandard.decompress(data), "<u4")
    size = int(whole[0])
    planes = whole[size + 1:].view(np.uint8).reshape(2 + len(REACH), 4, -1)
    held = planes.transpose(0, 2, 1).copy().view("<u4")[..., 0]
    held[0], held[2] = np.cumsum(held[0]), whole[1:size + 1][held[2]]
    return held


def score_documents(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    Texts count as words between ASCII white space with A-Z as a-z, then one end
    token. The model learns from rows whose crc32 of doc_id modulo 10 is not 0;
    the others are held out. ``score`` is the log10 probability of the tokens,
    ``base_score`` that of single words with 0.1 added to each count, and
    ``bits_per_byte`` the first per byte of the words and their ends. A null text is
    just the end token; a null doc_id is learned from; repeated rows are scored one
    by one and learned from as often. Other columns are ignored.
    """
    learned = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0, F.lit(True))
    texts = documents.select(F.col("doc_id").cast("long"), "text", learned.alias("learned"))
    counted = stage(count_words(texts), "words")
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    words = stage(score_words(counted, total), "word-scores")
    top = words.orderBy(F.desc("n"), "hash").limit(FREQUENT).toArrow()
    counts = top["n"].to_numpy()
    # A word learned once is new without its own occurrence, so it stands for the new words of other texts.
    ranks = np.where(counts > 1, np.arange(1, len(counts) + 1), 0)
    listed = counts[ranks > 0]
    spelled = total - int(listed.sum())
    share = log10((spelled + 1) / (total + 1))
    order = np.argsort(top["hash"].to_numpy())
    frequent = documents.sparkSession.sparkContext.broadcast(
        [*(top[c].to_numpy()[order] for c in ("hash", "n", "score")), ranks[order], usual_ways(np.r_[spelled + 1, listed])])
    parts = max(1, ceil(total / PART_WORDS))
    base = lambda n: np.log10((n + 0.1) / (total + 0.1 * (distinct + 1)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text, and per part the words that belong to it with their contexts."""
        hashes, counts, scores, ranks, _ = frequent.value
        bases = base(counts)
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            found = words_of(batch["text"])
            tokens = np.insert(found.hashes, found.first[1:], END)
            size = np.insert(found.end - found.start, found.first[1:], 0) + 1
            lengths = np.diff(found.first) + 1
            text = np.repeat(np.arange(batch.num_rows), lengths)
            place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            own = tokens.view(np.int64)
            at = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
            hit = hashes[at] == own
            rank = np.where(hit, ranks[at], 0)
            context, contexts = np.zeros(len(tokens), np.uint64), []
            for back in range(1, max(REACH) + 1):
                context = (context + np.where(place >= back, np.roll(tokens, back), END)) * np.uint64(BASE) + MIX_A
                if back in REACH:
                    contexts.append(mix(context))
            # What follows a word too frequent for one part is dealt by the last two words.
            pieces = np.where(place > 0, np.roll(np.where(hit, counts[at], 0), 1), 0) // PART_WORDS + 1
            part = (mix(contexts[0] + contexts[1] % pieces.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
            learned = batch["learned"].to_numpy(zero_copy_only=False)
            held = np.stack([text * 2 + learned[text], rank, *(c >> np.uint64(32) for c in contexts)]).astype(np.int64)
            by_part = np.argsort(part, kind="stable")
            held, cuts = held[:, by_part], np.r_[0, np.flatnonzero(np.diff(part[by_part])) + 1, len(part)]
            add = lambda chosen, values: np.bincount(text[chosen], values[at[chosen]], batch.num_rows).astype(np.float64)
            spelled = rank == 0
            lists = np.r_[0, np.cumsum(np.bincount(text[~hit], minlength=batch.num_rows))].astype(np.int32)
            rows = np.arange(batch.num_rows) + row
            columns = {
                "row": rows, "doc_id": batch["doc_id"], "learned": batch["learned"], "n_tokens": lengths,
                "n_bytes": np.bincount(text, size, batch.num_rows).astype(np.int64), "known": add(hit, counts > 0).astype(np.int64),
                "base": add(hit, bases), "score": add(hit & spelled, np.minimum(scores - share, 0)),
                "rare": pa.ListArray.from_arrays(lists, pa.array(own[~hit])), "part": (rows % parts).astype(np.int32),
                "words": pa.nulls(batch.num_rows, pa.binary())}
            texts_of = pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], [*columns])
            yield texts_of
            dealt = {"row": pa.array(np.full(len(cuts) - 1, row)), "part": pa.array(part[by_part[cuts[:-1]]].astype(np.int32)),
                     "words": pa.array([compress_words(held[:, a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())}
            yield pa.RecordBatch.from_arrays([dealt.get(f.name, pa.nulls(len(cuts) - 1, f.type)) for f in texts_of.schema], [*columns])
            row += batch.num_rows

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of texts as they are, and for each text the cost of its words in each part."""
        held: dict[int, list[tuple[int, bytes]]] = {}
        for batch in batches:
            is_text = batch["words"].is_null()
            yield batch.filter(is_text).select(names)
            for row, part, words in zip(*(batch.filter(pc.invert(is_text))[c].to_pylist() for c in ("row", "part", "words"))):
                held.setdefault(part, []).append((row, words))
        for part in sorted(held):
            pieces = sorted(held.pop(part))
            restored = [restore_words(words) for _, words in pieces]
            found = np.concatenate(restored, axis=1)
            rows = np.repeat([row for row, _ in pieces], [words.shape[1] for words in restored]) + (found[0] >> 1)
            costs = text_costs(found[1], found[2:], (found[0] & 1).astype(bool), frequent.value[-1])
            texts, place = np.unique(rows, return_inverse=True)
            sums = {"row": pa.array(texts), "score": pa.array(np.bincount(place, costs))}
            yield pa.RecordBatch.from_arrays([sums.get(f.name, pa.nulls(len(texts), f.type)) for f in kinds], names)

    kinds = pa.schema([(c, pa.int64()) for c in ("row", "doc_id")] + [("learned", pa.bool_())]
                      + [(c, pa.int64()) for c in ("n_tokens", "n_bytes", "known")]
                      + [(c, pa.float64()) for c in ("base", "score")] + [("rare", pa.list_(pa.int64()))])
    names = kinds.names
    dealt = texts.mapInArrow(deal, f"{TEXT_COLUMNS}, part int, words binary").repartition(parts, "part")
    costed = stage(dealt.mapInArrow(cost, TEXT_COLUMNS), "text-scores")
    rare = costed.select("row", F.explode("rare").alias("hash")).join(words, "hash")
    rest = rare.groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("rare_known"),
        F.sum(F.log10((F.col("n") + 0.1) / F.lit(total + 0.1 * (distinct + 1)))).alias("rare_base"),
        F.sum(F.least(F.col("score") - share, F.lit(0.0))).alias("rare_score"))
    sums = costed.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("learned").alias("learned"),
                                     *[F.sum(c).alias(c) for c in ("n_tokens", "n_bytes", "known", "base", "score")])
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    score = plus("score", "rare_score")
    return sums.join(rest, "row", "left").select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", plus("known", "rare_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), plus("base", "rare_base").alias("base_score"),
        score.alias("score"), (-score * log(10, 2) / F.col("n_bytes")).alias("bits_per_byte"))
