"""Near matches of misspelt names against measuring every pair."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wardbook.operators.names import folded_name, stored_name_keys, suggest_name_matches, wanted_name_keys
from wardbook.schema import EMPLOYEES, FEED_SCHEMA, PATIENTS, Feeds, Hospital


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_every_near_pair_shares_a_key(spark, distance):
    rng = random.Random(distance)
    stored, wanted = {"", "a"}, {"b", "ab"}
    for length in [1, 2, 3, 5, 8, 17, 18, 19, 20, 21, 22, 23, 24, 40]:
        for _ in range(6):
            name = [rng.choice("abcé") for _ in range(length)]
            stored.add("".join(name))
            for _ in range(distance):
                at = rng.randrange(len(name) + 1)
                name[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "b"])
            wanted.add("".join(name))
    left = spark.createDataFrame([(n,) for n in sorted(wanted)], "a string").select(
        "a", F.explode(wanted_name_keys(F.col("a"), distance)).alias("key"))
    right = spark.createDataFrame([(n,) for n in sorted(stored)], "b string").select(
        "b", F.explode(stored_name_keys(F.col("b"), distance)).alias("key"))
    met = {(r.a, r.b) for r in left.join(right, "key").select("a", "b").distinct().collect()}
    near = {(a, b) for a in wanted for b in stored if edits(a, b) <= distance}
    assert near and near <= met


def test_names_are_folded(spark):
    names = [" \tÉmile\r", "Óscar", "İnci", "Straße", "한글", "", None]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    assert [r[0] for r in rows.orderBy("i").select(folded_name("n")).collect()] == [
        "emile", "oscar", "inci", "straße", "한글", "", None]


def test_suggestions_per_role(spark):
    """Invented people: equal names, copies of a row, and a name that only the other role holds."""
    people = [(1, "Ann", "Quéll"), (2, "Bob", "QUELL "), (3, "Cy", "Marchetti")]
    patients = spark.createDataFrame([(i, f, n, 1, i, i, 1) for i, f, n in people], PATIENTS)
    employees = spark.createDataFrame([(7, "Dee", "Okafor", "Doctor")] * 2, EMPLOYEES)
    lines = spark.createDataFrame([
        ("a.txt", 1, "Qwell,Okafor"), ("a.txt", 2, "qwéll,Okafro"), ("a.txt", 3, "Quell,Marchetti"),
        ("a.txt", 4, "Zzzzzz,okáfor")], FEED_SCHEMA)
    none = spark.createDataFrame([], FEED_SCHEMA)
    stored = Hospital(spark, tables={"patients": patients, "employees": employees})
    found = suggest_name_matches(Feeds(none, lines, none), stored)
    assert {tuple(r) for r in found.collect()} == {
        ("patient", "qwell", 1, "Quéll", 1, 2), ("patient", "qwell", 2, "QUELL", 1, 2), ("employee", "okafro", 7, "Okafor", 2, 1)}
    assert found.count() == 3
    assert suggest_name_matches(Feeds(none, none, none), stored).count() == 0


def test_the_key_index_is_not_broadcast(spark):
    """Each name has dozens of keys, so an index of few stored names may already be too large for one machine."""
    people = Hospital(spark, tables={"patients": spark.createDataFrame([], PATIENTS), "employees": spark.createDataFrame([], EMPLOYEES)})
    none = spark.createDataFrame([], FEED_SCHEMA)
    plan = suggest_name_matches(Feeds(none, none, none), people)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "_key#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
