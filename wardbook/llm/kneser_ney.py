"""Quality filter: perplexity under an interpolated modified Kneser-Ney trigram model of trusted text.

Words become symbols: a frequent word is its own symbol, any other is its shape
(case, signs, digits) and whether it occurred before in the text; a word equal to
the one before it is a repeat, told apart by how long the row already is (1, 2, 4 to 32
repeats), as a few repeats in trusted text say nothing about endless ones. So the model also judges words that it never saw.

Every trusted document takes part: the model learns from one half of them, whole, and
the other half, which it has not seen, sets the bound. Counts, continuation counts
and discounts are aggregates and joins of count tables hashed by context. The model
grows with the trusted text, so it is dealt to parts, and the trigrams of all documents
are dealt alike and looked up there. A document is rejected if its perplexity exceeds
a high quantile of its language's trusted documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.frames import stage
from wardbook.llm.words import slices, words_of

#: Symbols: 0 starts and ends texts, then repeats by the length of their row so far, 512 shapes, and frequent words.
EDGE, REPEAT, REPEAT_LENGTHS, SHAPES = 0, 1, 6, 7
VOCABULARY, FIRST_WORD, BITS = 8192, 519, 14
#: The model is looked up in at least so many parts, of at most about so many different trigrams each.
LEAST_PARTS, PART_TRIGRAMS = 16, 1 << 22
#: Kinds of rows that meet in a part, in the order in which they are read.
PAIR_SHARES, PAIR_RESTS, TRIGRAM_SHARES, TRIGRAM_RESTS, TEXT, TRIGRAMS = range(6)
#: A text's mean counts as if so many symbols of usual probability came with it, which steadies short texts.
STEADY = 20
#: The median and the quantile of trusted documents that bounds what is kept, and the bound's least distance (in nats) from the median.
QUANTILES, LEAST_DISTANCE = (0.5, 0.998), 1.0
SIGN = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum()])
UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
DIGIT = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))


def seen_before(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word occurred earlier in its text."""
    order = np.lexsort((hashes, text))
    again = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    seen = np.zeros(len(hashes), bool)
    seen[order[1:]] = again
    return seen


def symbols_of(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, each text between two edges, and where each text begins, then the end."""
    words = words_of(texts, fold_case=False)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    def count(kind: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(kind[words.data])]
        return total[words.end] - total[words.start]
    size, signs, capitals = words.end - words.start, count(SIGN), count(UPPER)
    first = UPPER[words.data[words.start]] if len(size) else np.zeros(0, bool)
    case = np.where(capitals == 0, 0, np.where((capitals == 1) & first, 1, np.where(capitals + signs >= size, 3, 2)))
    last = words.data[words.end - 1] if len(size) else np.zeros(0, np.uint8)
    end = np.select([~SIGN[last], last == ord("."), last == ord(",")], [0, 1, 2], 3)
    shape = (((case * 4 + end) * 4 + np.minimum(signs, 3)) * 2 + (count(DIGIT) > 0)) * 2 + seen_before(words.hashes, text)
    symbol = SHAPES + shape
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        symbol = np.where(vocabulary[at] == words.hashes, FIRST_WORD + at, symbol)
    same = np.r_[False, (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])][:len(text)]
    place = np.arange(len(text))
    repeats = place - np.maximum.accumulate(np.where(same, 0, place))
    symbol[same] = REPEAT + np.minimum(np.frexp(repeats[same])[1] - 1, REPEAT_LENGTHS - 1)
    bounds = words.first + 2 * np.arange(len(words.first))
    laid = np.full(bounds[-1], EDGE, np.int64)
    laid[np.arange(len(symbol)) + 2 * text + 1] = symbol
    return laid, bounds


def trigrams(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys (two symbols before, one before, symbol) for all but the first edge of each text, and their text."""
    before = np.r_[EDGE, symbols[:-1]]
    earlier = np.r_[EDGE, before[:-1]]
    scored = np.ones(len(symbols), bool)
    scored[bounds[:-1]] = False
    earlier[np.minimum(bounds[:-1] + 1, len(symbols) - 1)] = EDGE
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return (earlier << 2 * BITS | before << BITS | symbols)[scored], text[scored]


def frequent_words(texts: DataFrame, min_count: int) -> np.ndarray:
    """Sorted hashes of the most frequent words of the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, counts = np.unique(words_of(batch["text"], fold_case=False).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["word", "n"])
    counts = texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= min_count).orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()
    return np.sort(np.array([row["word"] for row in top], np.int64).view(np.uint64))


def count_trigrams(texts: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, counts = np.unique(trigrams(*symbols_of(batch["text"], vocabulary))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])
    return texts.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def discounted(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Modified Kneser-Ney terms of one order from (context, key, n).

    Gives (context, key, share), the discounted share of each n-gram, and
    (context, rest), the weight that the context leaves to the lower order.
    """
    n1, n2, n3, n4 = (max(1, x or 0) for x in counts.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first())
    y = n1 / (n1 + 2 * n2)
    discounts = [min(max(d, 0.05), i + 0.95) for i, d in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3))]
    taken = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
    whole = Window.partitionBy("context")
    # Both results read all three columns of the same rows, so Spark moves the counts once for the two of them.
    summed = counts.select("context", "key", "n").repartition("context").select(
        "context", "key", "n", F.sum("n").over(whole).alias("total"), F.sum(taken).over(whole).alias("taken"),
        F.row_number().over(whole.orderBy("key")).alias("place"))
    shares = summed.select("context", "key", ((F.col("n") - taken) / F.col("total")).alias("share"))
    return shares, summed.where("place = 1").select("context", (F.col("taken") / F.col("total")).alias("rest"))


class Parts:
    """Deals n-grams to parts by the word before the last; a frequent one has several places, chosen by the word before it."""

    def __init__(self, occurrences: np.ndarray, count: int):
        self.count = count
        self.places = (occurrences * 2 * count // max(1, int(occurrences.sum())) + 1).astype(np.int64)
        self.first = np.cumsum(self.places) - self.places

    def of(self, earlier: np.ndarray, before: np.ndarray) -> np.ndarray:
        return (self.first[before] + earlier % self.places[before]) % self.count


class Model(NamedTuple):
    """The model's small tables, and its ``terms``: shares and rests of pairs and trigrams as (kind, key, value)."""

    vocabulary: np.ndarray
    words: np.ndarray
    parts: Parts
    terms: DataFrame


def pack(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Rising keys and a 64-bit value for each, compressed by planes of bytes."""
    rows = np.stack([np.diff(keys, prepend=0), values.view(np.int64)])
    return zstandard.compress(rows.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1).tobytes(), 3)


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`pack` was given, the values as whole numbers."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(2, 8, -1)
    keys, values = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[..., 0]
    return np.cumsum(keys), values


def packed_by_part(part: np.ndarray, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The parts that occur, and the packed keys and values of each."""
    order = np.lexsort((keys, part))
    part, keys, values = part[order], keys[order], values[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    return part[cuts], [pack(keys[a:b], values[a:b]) for a, b in zip(cuts, [*cuts[1:], len(part)])]


def train(texts: DataFrame, min_count: int = 5) -> Model | None:
    """Fit the model on all texts given; None without texts. Only tables bounded by the vocabulary reach the driver."""
    vocabulary = frequent_words(texts, min_count)
    three = stage(count_trigrams(texts, vocabulary), "trigrams")
    word = lambda key: key.bitwiseAND(F.lit((1 << BITS) - 1))

    def per_word(counts: DataFrame, key: Column, value: Column) -> np.ndarray:
        result = np.zeros(1 << BITS, np.int64)
        for symbol, n in counts.groupBy(word(key).alias("symbol")).agg(value).collect():
            result[symbol] = n
        return result

    occurrences = per_word(three, F.shiftright("key", BITS), F.sum("n"))
    if not occurrences.any():
        return None
    two = stage(three.groupBy(F.col("key").bitwiseAND(F.lit((1 << 2 * BITS) - 1)).alias("key")).agg(F.count("n").alias("n")), "pairs")
    counts = per_word(two, F.col("key"), F.count("n"))
    words = (counts + 0.5) / (counts.sum() + 0.5 * (FIRST_WORD + len(vocabulary)))
    terms = []
    for grams in (two, three):
        shares, rests = discounted(grams.withColumn("context", F.shiftright("key", BITS)))
        terms += [shares.select("key", "share"), rests.select("context", "rest")]
    terms = [t.toDF("key", "value").select(F.lit(kind).alias("kind"), "key", "value") for kind, t in enumerate(terms)]
    parts = Parts(occurrences, max(LEAST_PARTS, ceil(three.count() / PART_TRIGRAMS)))
    return Model(vocabulary, words, parts, reduce(DataFrame.unionAll, terms))


def deal_terms(model: Model) -> DataFrame:
    """The model's terms by part; those of pairs go to every part that may need them."""
    parts = model.parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, keys, values = (c.to_numpy() for c in batch.columns)
            for kind in np.unique(kinds):
                key, value = keys[kinds == kind], values[kinds == kind]
                context = key if kind in (PAIR_RESTS, TRIGRAM_RESTS) else key >> BITS
                before, earlier = context & (1 << BITS) - 1, context >> BITS
                if kind in (PAIR_SHARES, PAIR_RESTS):
                    copies = np.minimum(parts.places[before], parts.count)
                    key, value, before = (np.repeat(x, copies) for x in (key, value, before))
                    earlier = np.arange(len(key)) - np.repeat(np.cumsum(copies) - copies, copies)
                value = value.astype(np.float32).astype(np.float64)  # single precision is enough and packs into half the space
                part, data = packed_by_part(parts.of(earlier, before), key, value)
                yield pa.RecordBatch.from_pydict({"part": part.astype(np.int32), "kind": np.full(len(part), kind, np.int32), "data": data})
    return model.terms.mapInArrow(run, "part int, kind int, data binary")


def probabilities(keys: np.ndarray, words: np.ndarray, tables: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Each symbol's probability after the two before it, from one part's terms of pairs and trigrams."""
    result = words[keys & (1 << BITS) - 1]
    for order, (shares, rests) in enumerate((tables[:2], tables[2:]), 2):
        own = keys & (1 << order * BITS) - 1
        look = lambda table, key, other: other if not len(table[0]) else np.where(
            table[0][at := np.minimum(np.searchsorted(table[0], key), len(table[0]) - 1)] == key, table[1][at], other)
        result = look(shares, own, 0.0) + look(rests, own >> BITS, 1.0) * result
    return result


def surprises(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang, n_words and surprise (negative log probability of the whole text) of every row.

    The trigrams of all texts meet the model part by part, so no task holds more than a part of it.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.vocabulary, model.words, model.parts))
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("lang", pa.string()), ("n_words", pa.int64()), ("surprise", pa.float64())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text, and per part the trigrams that belong to it with their texts."""
        vocabulary, _, parts = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            symbols, bounds = symbols_of(batch["text"], vocabulary)
            keys, text = trigrams(symbols, bounds)
            rows = np.arange(batch.num_rows) + row
            texts = pa.RecordBatch.from_pydict({
                "row": rows, "doc_id": batch["doc_id"], "lang": batch["lang"], "n_words": np.diff(bounds) - 2,
                "part": (rows % parts.count).astype(np.int32), "kind": np.full(len(rows), TEXT, np.int32),
                "data": pa.nulls(len(rows), pa.binary())})
            yield texts
            part, data = packed_by_part(parts.of(keys >> 2 * BITS, keys >> BITS & (1 << BITS) - 1), keys, text)
            dealt = {"row": np.full(len(part), row), "part": part.astype(np.int32), "kind": np.full(len(part), TRIGRAMS, np.int32),
                     "data": pa.array(data, pa.binary())}
            yield pa.RecordBatch.from_pydict({f.name: dealt.get(f.name, pa.nulls(len(part), f.type)) for f in texts.schema})
            row += batch.num_rows

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of texts as they are, and for each text the surprise of its trigrams in each part."""
        words, current, held, tables = shared.value[1], None, [], None
        for batch in batches:
            texts = batch.filter(pc.equal(batch["kind"], TEXT))
            yield pa.RecordBatch.from_pydict({f.name: texts[f.name] if f.name in texts.schema.names else pa.nulls(len(texts), f.type)
                                              for f in schema})
            others = batch.filter(pc.not_equal(batch["kind"], TEXT))
            for row, part, kind, data in zip(*(others[c].to_pylist() for c in ("row", "part", "kind", "data"))):
                if part != current:
                    current, held, tables = part, [[] for _ in range(TEXT)], None
                if kind < TEXT:
                    held[kind].append(unpack(data))
                    continue
                if tables is None:
                    tables, held = [joined(pieces) for pieces in held], []
                keys, text = unpack(data)
                found, place = np.unique(text, return_inverse=True)
                sums = {"row": found + row, "surprise": -np.bincount(place, np.log(probabilities(keys, words, tables)))}
                yield pa.RecordBatch.from_pydict({f.name: sums.get(f.name, pa.nulls(len(found), f.type)) for f in schema})

    dealt = documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text").mapInArrow(
        deal, "row long, doc_id long, lang string, n_words long, part int, kind int, data binary")
    both = dealt.unionByName(deal_terms(model), allowMissingColumns=True)
    met = both.repartitionById(model.parts.count, "part").sortWithinPartitions("part", "kind").mapInArrow(
        add_up, "row long, doc_id long, lang string, n_words long, surprise double")
    return met.groupBy("row").agg(*[F.max(c).alias(c) for c in ("doc_id", "lang", "n_words")], F.sum("surprise").alias("surprise")).drop("row")


def joined(pieces: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Packed terms of one kind as one table sorted by key."""
    if not pieces:
        return np.zeros(0, np.int64), np.zeros(0)
    keys, values = (np.concatenate(x) for x in zip(*pieces))
    order = np.argsort(keys)
    return keys[order], values.view(np.float64)[order]


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, lang, n_words, log_perplexity, highest and kept.

    Trusted are documents with quality 1 in ``labels`` (doc_id, quality). A language
    without trusted documents, and a null one, take the bound of all languages
    together. Null and empty texts have the usual perplexity and are kept, and so
    is everything if no document is trusted. Repeated rows are judged alike; other
    columns are ignored.
    """
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    trusted = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct().withColumn("half", half)
    # Written ids have a known size, so Spark moves no texts to join them while they are few.
    learned = stage(trusted.where("half = 0").select("doc_id"), "learned-ids")
    model = train(documents.select("doc_id", "text").where(half == 0).join(learned, "doc_id", "left_semi"))
    if model is None:
        nothing = F.lit(None).cast("double")
        return documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.lit(0).cast("long").alias("n_words"),
                                nothing.alias("log_perplexity"), nothing.alias("highest"), F.lit(True).alias("kept"))
    whole = stage(surprises(documents, model), "surprises")
    usual = whole.join(learned, "doc_id", "left_semi").agg(F.sum("surprise") / F.sum(F.col("n_words") + 1)).first()[0]
    scored = whole.select("doc_id", "lang", "n_words", (
        (F.col("surprise") + STEADY * usual) / (F.col("n_words") + 1 + STEADY)).alias("log_perplexity"))
    held_out = scored.join(trusted.where("half = 1").select("doc_id"), "doc_id", "left_semi")
    bounds = held_out.rollup("lang").agg(F.percentile_approx("log_perplexity", list(QUANTILES), 10_000).alias("q"),
                                         F.grouping("lang").alias("overall")).select(
        "lang", "overall", F.greatest(F.col("q")[1], F.col("q")[0] + LEAST_DISTANCE).alias("highest"))
    overall = bounds.where("overall = 1").select("highest").first() or [None]
    by_language = bounds.where("overall = 0 AND lang IS NOT NULL").drop("overall")
    judged = scored.join(by_language, "lang", "left").withColumn(
        "highest", F.coalesce("highest", F.lit(overall[0]).cast("double")))
    return judged.select("doc_id", "lang", "n_words", "log_perplexity", "highest",
                         F.coalesce(F.col("log_perplexity") <= F.col("highest"), F.lit(True)).alias("kept"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not rejected, with all their columns."""
    rejected = judge(documents, labels).where("NOT kept").select(F.col("doc_id").alias("rejected")).distinct()
    return documents.join(rejected, documents["doc_id"] == rejected["rejected"], "left_anti")
