"""Suggestions for misspelt last names, found through an index of names with letters left out.

Two names at most ``d`` edits apart become equal when at most ``d`` letters are
left out of each. So every name is indexed under the texts it becomes that way,
names meet where these are equal, and only such pairs are measured: no feed name is
compared with all stored names. A long name has too many such texts. It is cut
into ``d + 1`` pieces instead, of which ``d`` edits leave at least one whole, at most ``d``
places away from where it was.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.text import strip_ctl
from wardbook.operators.load import name_fields
from wardbook.schema import Feeds, Hospital

#: Stored names longer than this are indexed by pieces.
LONGEST_SHORT_NAME = 20


@cache
def accent_table() -> tuple[str, str]:
    """Accented letters followed by accents, and the plain letters that replace the former (accents have none)."""
    letters, plain, accents = [], [], set()
    for c in map(chr, range(0x80, sys.maxunicode + 1)):
        parts = unicodedata.normalize("NFD", c)
        marks = {p for p in parts if unicodedata.category(p).startswith("M")}
        base = unicodedata.normalize("NFC", "".join(p for p in parts if p not in marks))
        if parts != c and marks:
            accents |= marks
            if len(base) == 1:
                letters.append(c)
                plain.append(base)
    return "".join(letters + sorted(accents)), "".join(plain)


def folded_name(c: Column | str) -> Column:
    """A name trimmed, in lower case and without accents."""
    accented, plain = accent_table()
    return F.translate(F.lower(strip_ctl(c)), accented, plain)


def _shortened(name: Column, distance: int) -> Column:
    """Hashes of the name with up to ``distance`` letters left out."""
    without_one = lambda text: F.when(F.length(text) > 0, F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
    )).otherwise(F.array(text))
    levels = [F.array(name)]
    for _ in range(distance):
        levels.append(F.array_distinct(F.flatten(F.transform(levels[-1], without_one))))
    return F.transform(F.array_distinct(F.concat(*levels)), lambda text: F.xxhash64(text))


def _piece(name: Column, length: Column, i: int, pieces: int, shift: Column | int = 0) -> Column:
    """Hash of piece ``i`` of a name of ``length`` letters, read ``shift`` places further on in ``name``."""
    start = F.floor(length * i / pieces).cast("int")
    size = F.floor(length * (i + 1) / pieces).cast("int") - start
    first = start + 1 + shift
    return F.when(first > 0, F.xxhash64(F.lit(i), length, F.substring(name, first, size)))


def stored_name_keys(name: Column, distance: int) -> Column:
    """Keys under which a stored name is indexed."""
    pieces = F.array(*[_piece(name, F.length(name), i, distance + 1) for i in range(distance + 1)])
    return F.when(F.length(name) > LONGEST_SHORT_NAME, pieces).otherwise(_shortened(name, distance))


def wanted_name_keys(name: Column, distance: int) -> Column:
    """Keys under which all stored names at most ``distance`` edits away are found."""
    shifts = range(-distance, distance + 1)
    pieces = F.array_compact(F.array(*[
        F.when(F.length(name) + change > LONGEST_SHORT_NAME, _piece(name, F.length(name) + change, i, distance + 1, shift))
        for change in shifts for i in range(distance + 1) for shift in shifts]))
    short = F.when(F.length(name) - distance <= LONGEST_SHORT_NAME, _shortened(name, distance))
    return F.array_distinct(F.concat(pieces, F.coalesce(short, F.array().cast("array<bigint>"))))


def suggest_name_matches(feeds: Feeds, stored: Hospital, max_distance: int = 2) -> DataFrame:
    """Stored people whose last names are at most ``max_distance`` edits from a feed name that nobody has.

    Names are compared per role (patient or employee), ignoring case and accents; an edit
    inserts, deletes or replaces one character. ``lines`` counts the name's
    occurrences in the feeds. Empty names and names without a near match give no row.
    """
    def people(table: DataFrame, role: str, key: str) -> DataFrame:
        return table.dropDuplicates([key]).select(
            F.lit(role).alias("role"), folded_name("lastname").alias("stored_name"), F.col(key).alias("candidate_id"),
            strip_ctl("lastname").alias("candidate_lastname"))

    persons = people(stored.patients, "patient", "patient_id").unionByName(people(stored.employees, "employee", "employee_id"))
    known = persons.select("role", "stored_name").distinct()
    named = name_fields(feeds).groupBy("role", folded_name("lastname").alias("lastname")).agg(F.count(F.lit(1)).alias("lines"))
    unknown = named.filter(F.col("lastname") != "").join(
        known.withColumnRenamed("stored_name", "lastname"), ["role", "lastname"], "left_anti")
    wanted = unknown.select("*", F.explode(wanted_name_keys(F.col("lastname"), max_distance)).alias("_key"))
    index = known.select("*", F.explode(stored_name_keys(F.col("stored_name"), max_distance)).alias("_key"))
    distance = F.levenshtein("lastname", "stored_name")
    # A name has dozens of keys, which Spark's size estimates ignore: left to itself, it would broadcast the whole index.
    near = (wanted.join(index.hint("merge"), ["role", "_key"]).withColumn("distance", distance)
            .filter(F.col("distance") <= max_distance)
            .select("role", "lastname", "stored_name", "distance", "lines").distinct())
    return near.join(persons, ["role", "stored_name"]).select(
        "role", "lastname", "candidate_id", "candidate_lastname", "distance", "lines")
