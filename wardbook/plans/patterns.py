"""Patterns in treatments: given in the same stay, in the same order, or more often than before."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.stays import distinct_stays, stay_columns, treatment_facts
from wardbook.functions.text import strip_ctl
from wardbook.operators.intervals import with_stay
from wardbook.schema import Hospital
from wardbook.session import checkpoint_root

def _common_treatments(db: Hospital, min_share: float) -> tuple[DataFrame, int, list[str]]:
    """Treatments during stays as (admit_id, treated_at, bit), the number of stays, and the names that ``bit`` counts through.

    Names with fewer treatments than ``min_share`` of all stays are left out, as no frequent pattern holds them.
    """
    stays = distinct_stays(stay_columns(db.admissions, "discharge_date"))
    total = max(1, stays.count())
    name = strip_ctl("treatment_name").alias("treatment_name")
    often = db.treatments.groupBy(name).count().filter(F.col("count") / F.lit(total) >= min_share)
    names = sorted(r.treatment_name for r in often.collect())
    bits = db.spark.createDataFrame(list(enumerate(names)), "bit int, treatment_name string")
    given = db.treatments.select("patient_id", "treated_at", name).join(F.broadcast(bits), "treatment_name").drop("treatment_name")
    checkpoint_root(db.spark)
    held = with_stay(given, stays, "treated_at").filter(F.col("admit_id").isNotNull())
    return held.select("admit_id", "treated_at", "bit"), total, names


def _larger_sets(found: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets with one more member all of whose subsets of the size of ``found`` are in it."""
    known, by_start = set(found), {}
    for items in sorted(found):
        by_start.setdefault(items[:-1], []).append(items[-1])
    return [(*start, *pair) for start, ends in by_start.items() for pair in combinations(ends, 2)
            if all((*start[:i], *start[i + 1:], *pair) in known for i in range(len(start)))]


def _count_sets(held: DataFrame, sets: list[tuple[int, ...]]) -> dict[tuple[int, ...], int]:
    """How many rows of ``held`` have all bits of each set; the bits are numbered through its columns of 64."""
    wanted = np.array(sets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(wanted), np.int64)
        for batch in batches:
            words = np.stack([column.to_numpy() for column in batch.columns], axis=1).astype("<i8")
            having = np.packbits(np.unpackbits(words.view(np.uint8), axis=1, bitorder="little").T, axis=1)
            for first in range(0, len(wanted), 1000):
                part = wanted[first:first + 1000]
                common = having[part[:, 0]]
                for members in part.T[1:]:
                    common &= having[members]
                totals[first:first + 1000] += np.bitwise_count(common).sum(axis=1, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(totals)], ["place", "n"])

    counted = held.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    return {sets[r.place]: r.n for r in counted.collect()}


def treatments_given_together(db: Hospital, min_share: float = 0.05) -> DataFrame:
    """Sets of treatments that at least ``min_share`` of all stays hold, and how strongly they point to each member.

    One row per set and member: ``confidence`` is the share of stays with the
    ``given`` others that hold it too, ``lift`` compares that with all stays.
    Repeated treatments count once per stay; stays without any count among all stays.

    A stay is kept as one bit per name that is common enough. Sets grow by one name a pass, from sets
    that were frequent themselves; tasks count them in their own stays, and only sets and counts reach the driver.
    """
    given, total, names = _common_treatments(db, min_share)
    found: dict[tuple[int, ...], int] = {}
    if names:
        words = [F.bit_or(F.when(F.floor(F.col("bit") / 64) == w, F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit") % 64))
                          .otherwise(F.lit(0).cast("long"))).alias(f"word{w}") for w in range((len(names) + 63) // 64)]
        held = given.groupBy("admit_id").agg(*words).drop("admit_id").checkpoint()
        sets = [(bit,) for bit in range(len(names))]
        while sets:
            frequent = {items: n for items, n in _count_sets(held, sets).items() if n / total >= min_share}
            found |= frequent
            sets = _larger_sets(list(frequent))
    counts = db.spark.createDataFrame([([names[i] for i in items], n) for items, n in found.items()], "items array<string>, n bigint")
    members = counts.filter(F.size("items") > 1).select("items", F.col("n").alias("stays"), F.explode("items").alias("treatment_name"))
    others = counts.select(F.col("items").alias("given"), F.col("n").alias("_given"))
    single = counts.filter(F.size("items") == 1).select(F.col("items")[0].alias("treatment_name"), F.col("n").alias("_single"))
    confidence = F.col("stays") / F.col("_given")
    return (members.withColumn("given", F.array_remove("items", F.col("treatment_name")))
            .join(others, "given").join(single, "treatment_name")
            .select("given", "treatment_name", "stays", confidence.alias("confidence"),
                    (confidence / (F.col("_single") / F.lit(total))).alias("lift")))


def _next_moments(moments: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each moment, the first later one of the same stay that is among ``wanted``; else the number of moments."""
    none = len(end)
    at = np.full(none + 1, none)
    at[moments[wanted]] = moments[wanted]
    later = np.minimum.accumulate(at[::-1])[::-1][1:]
    return np.where(later < end, later, none)


def _count_pathways(care: DataFrame, paths: list[tuple[int, ...]]) -> dict[tuple[int, ...], int]:
    """How many stays follow each path; ``care`` has a stay's times in order and the bits given at them."""
    paths = sorted(paths)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(paths), np.int64)
        for batch in batches:
            lengths = np.diff(batch["times"].offsets.to_numpy())
            times, bits = (batch[c].flatten().to_numpy() for c in ("times", "bits"))
            stay = np.repeat(np.arange(len(lengths)), lengths)
            new = np.ones(len(stay), np.int64)
            new[1:] = (np.diff(stay) > 0) | (np.diff(times) > 0)
            # every stay begins with a moment without treatments, from which all paths start
            moments = np.cumsum(new) + stay
            sizes = np.bincount(stay, weights=new, minlength=len(lengths)).astype(np.int64) + 1
            ends = np.cumsum(sizes)
            end = np.repeat(ends, sizes)
            later = {bit: _next_moments(moments, end, bits == bit) for bit in {bit for path in paths for bit in path}}
            reached, before = [ends - sizes], ()
            for place, path in enumerate(paths):
                same = next((i for i, (x, y) in enumerate(zip(path, before)) if x != y), len(before))
                del reached[same + 1:]
                for bit in path[same:]:
                    then = later[bit][reached[-1]]
                    reached.append(then[then < len(end)])
                totals[place] += len(reached[-1])
                before = path
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(paths))), pa.array(totals)], ["place", "n"])

    counted = care.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    return {paths[r.place]: r.n for r in counted.collect()}


def treatment_pathways(db: Hospital, min_share: float = 0.1) -> DataFrame:
    """Sequences of two or more treatments that at least ``min_share`` of all stays go through in this order.

    Each step is later than the one before, and others may lie between.
    Treatments at the same time have no order. Stays without treatments count among all stays.

    Paths grow by one step a pass, from paths that were frequent themselves. Tasks follow them
    through their own stays, and only paths and counts reach the driver.
    """
    given, total, names = _common_treatments(db, min_share)
    steps = F.sort_array(F.collect_set(F.struct(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("treated_at")).alias("time"), "bit")))
    care = given.groupBy("admit_id").agg(steps.alias("steps")).select(F.col("steps.time").alias("times"), F.col("steps.bit").alias("bits")).checkpoint()
    found: dict[tuple[int, ...], int] = {}
    paths = [(bit,) for bit in range(len(names))]
    while paths:
        frequent = {path: n for path, n in _count_pathways(care, paths).items() if n / total >= min_share}
        found |= frequent
        steps_after = {}
        for path in frequent:
            steps_after.setdefault(path[:-1], []).append(path[-1])
        paths = [(*path, bit) for path in frequent for bit in steps_after.get(path[1:], ())]
    rows = [([names[bit] for bit in path], n, n / total) for path, n in found.items() if len(path) > 1]
    return db.spark.createDataFrame(rows, "pathway array<string>, stays bigint, share double")


def find_surges(counts: np.ndarray, window: int = 28, slack: float = 0.5, alarm: float = 5.0) -> Iterator[tuple[int, int, int, int]]:
    """Start, alarm and peak day and the count up to the peak of each surge in one series of daily counts.

    A day adds its distance from the mean of the ``window`` days before it, in
    standard deviations (of at least 1) and less ``slack``, to a sum that never
    falls below 0. A surge is a run of days with a positive sum that reaches ``alarm``.
    """
    total, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (counts, counts * counts))
    own, own_squares = total[window:-1] - total[:-window - 1], squares[window:-1] - squares[:-window - 1]
    deviation = np.maximum(np.sqrt(window * own_squares - own * own) / window, 1)
    steps = (counts[window:] - own / window) / deviation - slack
    sums = [0.0]
    for step in steps.tolist():
        sums.append(round(max(0.0, sums[-1] + step), 9))
    level = np.array(sums + [0.0])
    edges = np.flatnonzero(np.diff(level > 0)) + 1
    for first, end in edges.reshape(-1, 2):
        run = level[first:end]
        if run.max() >= alarm:
            start = first + window - 1
            peak = start + int(run.argmax())
            yield start, start + int((run >= alarm).argmax()), peak, int(total[peak + 1] - total[start])


def treatment_surges(db: Hospital) -> DataFrame:
    """Periods in which a treatment was given clearly more often than in the four weeks before.

    Facts are counted per name and day first, so a task sees days, never treatments.
    Days without the treatment count as 0; the first four weeks of the table only serve as a measure.
    """
    schema = "treatment_name string, start_day int, alarm_day int, peak_day int, treatments bigint"
    first, last = db.treatments.agg(F.to_date(F.min("treated_at")), F.to_date(F.max("treated_at"))).first()
    days = 0 if first is None else (last - first).days + 1
    daily = (treatment_facts(db.treatments).groupBy("treatment_name", F.date_diff(F.to_date("treated_at"), F.lit(first).cast("date")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n")))

    def surges(key: tuple[str], group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days, np.int64)
        counts[group["day"]] = group["n"]
        found = find_surges(counts) if days > 28 else ()
        return pd.DataFrame([(key[0], *surge) for surge in found], columns=["treatment_name", "start_day", "alarm_day", "peak_day", "treatments"])

    found = daily.groupBy("treatment_name").applyInPandas(surges, schema)
    return found.select("treatment_name", *[F.date_add(F.lit(first).cast("date"), c).alias(c) for c in ("start_day", "alarm_day", "peak_day")], "treatments")
