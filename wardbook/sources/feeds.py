"""Scanning delivery feeds into typed, validated columns.

A delivery is comma-separated text with no header and no quoting. A feed is
handled as a DataFrame of positioned lines (feed_file, line_no, line): either
a table that already holds them or text files read by :func:`read_feed_text`.
Every field is split and validated with JVM expressions; an invalid line is
not dropped but carries the first problem found, so rejects can be reported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.keys import number_in_order
from wardbook.functions.text import (
    MAX_FIELD_LENGTH, feed_time_parts, is_blank, parse_integer, strip_ctl, time_from_parts,
)

# Staff tags of the person feed and the job category each stands for.
STAFF_CATEGORIES = {"D": "doctor", "N": "nurse", "T": "technician", "A": "administrator"}
STAY_TAG = "P"
STAY_FIELDS = 12
TREATMENT_FIELDS = 5
TREATMENT_TYPES = ("P", "M")  # procedure, medication

PERSON_COLUMNS = ["feed_file", "line_no", "tag", "firstname", "lastname", "room_number", "contact_name",
                  "contact_phone", "insurance_policy", "insurance_company", "doctor_lastname",
                  "initial_diagnosis", "arrival_date", "discharge_date", "problem"]


def read_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files below a folder into positioned lines (feed_file, line_no, line).

    ``feed_file`` is a file's path below ``path`` and ``line_no`` a line's
    position in its file from 1. A line ends at LF, CR or CRLF; all its other
    characters are kept, and blank lines count. A large file is read as several
    splits: each line is ranked by its place in its split and the splits of a
    file are ordered by byte offset, so no window holds a whole file and the
    numbers do not depend on how files are cut.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(path)
           .select(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_row"),
                   F.col("value").alias("line")))
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("_path", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    in_split = F.row_number().over(Window.partitionBy("_path", "_block").orderBy("_row"))
    root = "/" + path.split("://")[-1].strip("/").removeprefix("file:").strip("/") + "/"
    return (raw.withColumn("_in_split", in_split).join(before, ["_path", "_block"])
            .select(F.substring_index("_path", root, -1).alias("feed_file"),
                    (F.col("_before") + F.col("_in_split")).cast("long").alias("line_no"), "line"))


def scan_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """All lines of a delivery of text files: (feed, feed_file, line_no, line).

    ``root`` holds the folders person, assignment and treatment with the files of each feed.
    """
    feeds = [read_feed_text(spark, f"{root.rstrip('/')}/{feed}").select(F.lit(feed).alias("feed"), "*")
             for feed in ("person", "assignment", "treatment")]
    return reduce(DataFrame.unionByName, feeds)


def _computed_once(df: DataFrame) -> DataFrame:
    """The same rows behind a generator, which the optimizer does not merge with later steps.

    A later filter on a derived column would otherwise repeat the whole
    expression behind it, down to the split of the line, at every use.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _split_fields(feed: DataFrame, count: int) -> DataFrame:
    """Non-blank lines with the field count ``_n`` and trimmed fields ``_f0`` .. ``_f{count-1}``.

    Each later step reads these columns by name, so every field is split and
    trimmed once per line however often the validation rules look at it.
    """
    parts = _computed_once(non_blank(feed).select("feed_file", "line_no", F.split("line", ",", -1).alias("_parts")))
    return _computed_once(parts.select(
        "feed_file", "line_no", F.size("_parts").alias("_n"),
        *[strip_ctl(F.get(F.col("_parts"), i)).alias(f"_f{i}") for i in range(count)]))


def _present(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c != F.lit(""), F.lit(False))


def _any_too_long(cols: list[str]) -> Column:
    flags = [F.coalesce(F.length(c) > MAX_FIELD_LENGTH, F.lit(False)) for c in cols]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def non_blank(feed: DataFrame) -> DataFrame:
    """Lines that are not blank after trimming U+0000 to U+0020."""
    return feed.filter(~is_blank("line"))


def parse_person_feed(feed: DataFrame) -> DataFrame:
    """Typed staff and stay fields for each non-blank person feed line, with a validation verdict.

    Staff lines (D, N, T, A) need a first and last name; their later fields
    are ignored. Stay lines (P) need exactly 12 fields, an integer room, valid
    arrival and discharge times (or the text ``null`` for an open stay) and a
    discharge not before arrival. ``problem`` is null for a valid line, else
    the first of unknown_tag, malformed, too_long.
    """
    fields = _split_fields(feed, STAY_FIELDS)
    staged = fields.select(
        "*", F.col("_f0").isin(*STAFF_CATEGORIES).alias("_staff"), (F.col("_f0") == F.lit(STAY_TAG)).alias("_stay"),
        parse_integer("_f3").alias("_room"), feed_time_parts("_f10").alias("_ap"), feed_time_parts("_f11").alias("_dp"),
        (F.col("_f11") == F.lit("null")).alias("_open"))
    typed = _computed_once(staged.select("*", time_from_parts("_ap").alias("_arr"), time_from_parts("_dp").alias("_dis")))
    stay_ok = F.coalesce(
        (F.col("_n") == STAY_FIELDS) & F.col("_room").isNotNull() & F.col("_arr").isNotNull()
        & (F.col("_open") | (F.col("_dis") >= F.col("_arr"))), F.lit(False))
    staff_ok = _present("_f1") & _present("_f2")
    problem = (F.when(~F.col("_staff") & ~F.col("_stay"), F.lit("unknown_tag"))
               .when(F.col("_staff") & ~staff_ok, F.lit("malformed"))
               .when(F.col("_stay") & ~stay_ok, F.lit("malformed"))
               .when(F.col("_staff") & _any_too_long(["_f1", "_f2"]), F.lit("too_long"))
               .when(F.col("_stay") & _any_too_long([f"_f{i}" for i in range(STAY_FIELDS)]), F.lit("too_long")))

    def stay_only(c: str) -> Column:
        return F.when(~F.col("_staff"), F.col(c))

    return typed.select(
        "feed_file", "line_no", F.col("_f0").alias("tag"), F.col("_f1").alias("firstname"),
        F.col("_f2").alias("lastname"), stay_only("_room").alias("room_number"),
        stay_only("_f4").alias("contact_name"), stay_only("_f5").alias("contact_phone"),
        stay_only("_f6").alias("insurance_policy"), stay_only("_f7").alias("insurance_company"),
        stay_only("_f8").alias("doctor_lastname"), stay_only("_f9").alias("initial_diagnosis"),
        stay_only("_arr").alias("arrival_date"),
        F.when(~F.col("_staff") & ~F.col("_open"), F.col("_dis")).alias("discharge_date"),
        problem.alias("problem"))


def route_person_records(feed: DataFrame) -> DataFrame:
    """Label each non-blank person feed line as a patient stay, a staff record or unknown."""
    tagged = non_blank(feed).select("feed_file", "line_no",
                                    strip_ctl(F.substring_index(F.col("line"), ",", 1)).alias("_tag"))
    tag = F.col("_tag")
    category = F.lit(None).cast("string")
    for code, name in STAFF_CATEGORIES.items():
        category = F.when(tag == F.lit(code), F.lit(name)).otherwise(category)
    kind = (F.when(tag == F.lit(STAY_TAG), F.lit("patient"))
            .when(tag.isin(*STAFF_CATEGORIES), F.lit("staff"))
            .otherwise(F.lit("unknown")))
    return tagged.select("feed_file", "line_no", kind.alias("record_kind"), category.alias("category"))


def parse_assignment_feed(feed: DataFrame) -> DataFrame:
    """Trimmed (patient last name, doctor last name) pairs with position and verdict."""
    fields = _split_fields(feed, 2)
    well_formed = (F.col("_n") == 2) & _present("_f0") & _present("_f1")
    problem = (F.when(~well_formed, F.lit("malformed"))
               .when(_any_too_long(["_f0", "_f1"]), F.lit("too_long")))
    return fields.select("feed_file", "line_no", F.col("_f0").alias("patient_lastname"),
                         F.col("_f1").alias("doctor_lastname"), problem.alias("problem"))


def parse_treatment_feed(feed: DataFrame) -> DataFrame:
    """Typed (patient, employee, type, name, time) treatment fields with position and verdict."""
    fields = _split_fields(feed, TREATMENT_FIELDS)
    staged = fields.select("*", F.upper("_f2").alias("_type"), feed_time_parts("_f4").alias("_tp"))
    typed = _computed_once(staged.select("*", time_from_parts("_tp").alias("_at")))
    well_formed = F.coalesce(
        (F.col("_n") == TREATMENT_FIELDS) & _present("_f0") & _present("_f1") & _present("_f3")
        & F.col("_type").isin(*TREATMENT_TYPES) & F.col("_at").isNotNull(), F.lit(False))
    problem = (F.when(~well_formed, F.lit("malformed"))
               .when(_any_too_long(["_f0", "_f1", "_type", "_f3", "_f4"]), F.lit("too_long")))
    return typed.select("feed_file", "line_no", F.col("_f0").alias("patient_lastname"),
                        F.col("_f1").alias("employee_lastname"), F.col("_type").alias("treatment_type"),
                        F.col("_f3").alias("treatment_name"), F.col("_at").alias("treated_at"),
                        problem.alias("problem"))


def assign_surrogate_keys(feed: DataFrame) -> DataFrame:
    """Number non-blank lines 1, 2, 3 ... in feed order (file name, then line number).

    The numbering is independent of file sizes, partitioning and worker count.
    """
    return number_in_order(non_blank(feed).select("feed_file", "line_no"), ["feed_file", "line_no"], "seq")


def file_day(feed_file: Column | str = "feed_file") -> Column:
    """The delivery day written as yyyymmdd before ``.txt`` in a feed file name; null if there is none."""
    return F.try_to_timestamp(F.regexp_extract(feed_file, r"([0-9]{8})\.txt$", 1), F.lit("yyyyMMdd")).cast("date")


def late_feed_lines(person: DataFrame, treatment: DataFrame) -> DataFrame:
    """Valid stay and treatment lines delivered more than a day after their event.

    A stay's event is its discharge, or its arrival while open; a
    treatment's is the time it was given. Lines of a file whose name tells no
    day are not late.
    """
    stays = (parse_person_feed(person).filter(F.col("problem").isNull() & (F.col("tag") == STAY_TAG))
             .select("feed_file", "line_no",
                     F.coalesce("discharge_date", "arrival_date").alias("event_time")))
    given = (parse_treatment_feed(treatment).filter(F.col("problem").isNull())
             .select("feed_file", "line_no", F.col("treated_at").alias("event_time")))
    both = stays.unionByName(given)
    lateness = F.datediff(file_day(), F.to_date("event_time"))
    return (both.withColumn("lateness_days", lateness.cast("int"))
            .filter(F.col("lateness_days") > 1))


# DuckDB statements stating what each scanner returns --------------------------------
def _t(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _ts_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{2}}:[0-9]{{2}}$') "
            f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M') END")


_PERSON_FIELDS = ", ".join(f"{_t(f'p[{i + 1}]')} AS f{i}" for i in range(12))
_PERSON_LONG = " OR ".join(f"length(f{i}) > 45" for i in range(12))

PARSE_PERSON_FEED_SQL = f"""WITH l AS (
  SELECT feed_file, line_no, string_split(line, ',') AS p FROM person_feed WHERE {_t('line')} <> ''
), f AS (
  SELECT feed_file, line_no, len(p) AS n, {_PERSON_FIELDS} FROM l
), g AS (
  SELECT *, f0 IN ('D', 'N', 'T', 'A') AS staff, f0 = 'P' AS stay,
    CASE WHEN regexp_matches(f3, '^[+-]?[0-9]+$') THEN TRY_CAST(f3 AS BIGINT) END AS room,
    {_ts_sql('f10')} AS arr, {_ts_sql('f11')} AS dis
  FROM f
)
SELECT feed_file, line_no, f0 AS tag, f1 AS firstname, f2 AS lastname,
  CASE WHEN NOT staff THEN room END AS room_number,
  CASE WHEN NOT staff THEN f4 END AS contact_name,
  CASE WHEN NOT staff THEN f5 END AS contact_phone,
  CASE WHEN NOT staff THEN f6 END AS insurance_policy,
  CASE WHEN NOT staff THEN f7 END AS insurance_company,
  CASE WHEN NOT staff THEN f8 END AS doctor_lastname,
  CASE WHEN NOT staff THEN f9 END AS initial_diagnosis,
  CASE WHEN NOT staff THEN arr END AS arrival_date,
  CASE WHEN NOT staff AND f11 IS DISTINCT FROM 'null' THEN dis END AS discharge_date,
  CASE WHEN NOT staff AND NOT stay THEN 'unknown_tag'
       WHEN staff AND NOT (coalesce(f1, '') <> '' AND coalesce(f2, '') <> '') THEN 'malformed'
       WHEN stay AND NOT coalesce(n = 12 AND room IS NOT NULL AND arr IS NOT NULL
            AND (f11 = 'null' OR dis >= arr), false) THEN 'malformed'
       WHEN staff AND (length(f1) > 45 OR length(f2) > 45) THEN 'too_long'
       WHEN stay AND ({_PERSON_LONG}) THEN 'too_long'
  END AS problem
FROM g"""

ROUTE_PERSON_RECORDS_SQL = f"""WITH l AS (
  SELECT feed_file, line_no, {_t("split_part(line, ',', 1)")} AS tag FROM person_feed WHERE {_t('line')} <> ''
)
SELECT feed_file, line_no,
  CASE WHEN tag = 'P' THEN 'patient' WHEN tag IN ('D', 'N', 'T', 'A') THEN 'staff' ELSE 'unknown' END AS record_kind,
  CASE tag WHEN 'D' THEN 'doctor' WHEN 'N' THEN 'nurse' WHEN 'T' THEN 'technician' WHEN 'A' THEN 'administrator' END
    AS category
FROM l"""

PARSE_ASSIGNMENT_FEED_SQL = f"""WITH l AS (
  SELECT feed_file, line_no, string_split(line, ',') AS p FROM assignment_feed WHERE {_t('line')} <> ''
), f AS (SELECT feed_file, line_no, len(p) AS n, {_t('p[1]')} AS a, {_t('p[2]')} AS b FROM l)
SELECT feed_file, line_no, a AS patient_lastname, b AS doctor_lastname,
  CASE WHEN NOT coalesce(n = 2 AND a <> '' AND b <> '', false) THEN 'malformed'
       WHEN length(a) > 45 OR length(b) > 45 THEN 'too_long' END AS problem
FROM f"""

PARSE_TREATMENT_FEED_SQL = f"""WITH l AS (
  SELECT feed_file, line_no, string_split(line, ',') AS p FROM treatment_feed WHERE {_t('line')} <> ''
), f AS (
  SELECT feed_file, line_no, len(p) AS n, {_t('p[1]')} AS a, {_t('p[2]')} AS b, upper({_t('p[3]')}) AS ty,
    {_t('p[4]')} AS nm, {_t('p[5]')} AS tm FROM l
), g AS (SELECT *, {_ts_sql('tm')} AS tat FROM f)
SELECT feed_file, line_no, a AS patient_lastname, b AS employee_lastname, ty AS treatment_type,
  nm AS treatment_name, tat AS treated_at,
  CASE WHEN NOT coalesce(n = 5 AND a <> '' AND b <> '' AND nm <> '' AND ty IN ('P', 'M') AND tat IS NOT NULL, false)
         THEN 'malformed'
       WHEN length(a) > 45 OR length(b) > 45 OR length(ty) > 45 OR length(nm) > 45 OR length(tm) > 45
         THEN 'too_long' END AS problem
FROM g"""

ASSIGN_SURROGATE_KEYS_SQL = f"""SELECT feed_file, line_no, row_number() OVER (ORDER BY feed_file, line_no) AS seq
FROM treatment_feed WHERE {_t('line')} <> ''"""

LATE_FEED_LINES_SQL = f"""WITH p AS ({PARSE_PERSON_FEED_SQL}), t AS ({PARSE_TREATMENT_FEED_SQL}),
e AS (
  SELECT feed_file, line_no, coalesce(discharge_date, arrival_date) AS event_time FROM p
  WHERE problem IS NULL AND tag = 'P'
  UNION ALL
  SELECT feed_file, line_no, treated_at FROM t WHERE problem IS NULL
), d AS (
  SELECT *, CAST(date_diff('day', event_time::DATE,
    try_strptime(regexp_extract(feed_file, '([0-9]{{8}})\\.txt$', 1), '%Y%m%d')::DATE) AS INTEGER) AS lateness_days
  FROM e
)
SELECT * FROM d WHERE lateness_days > 1"""


def delivery_completeness(person: DataFrame, assignment: DataFrame, treatment: DataFrame) -> DataFrame:
    """Per site, feed and day: whether the file arrived, its lines, and how many of them are not usable.

    Each site has one row per feed and calendar day from its first to its last
    delivery of any feed, so missing files show. Files whose name tells no day
    are counted together in a row without one.
    """
    feeds = {"person": (person, parse_person_feed), "assignment": (assignment, parse_assignment_feed),
             "treatment": (treatment, parse_treatment_feed)}
    arrived = []
    for name, (feed, parse) in feeds.items():
        files = feed.select("feed_file").distinct().select("feed_file", F.lit(0).alias("lines"), F.lit(0).alias("invalid_lines"))
        judged = parse(feed).groupBy("feed_file").agg(
            F.count(F.lit(1)).alias("lines"), F.count("problem").alias("invalid_lines"))
        arrived.append(files.unionByName(judged).withColumn("feed", F.lit(name)))
    slash = F.instr("feed_file", "/")
    found = reduce(DataFrame.unionByName, arrived).groupBy(
        F.when(slash > 0, F.substring_index("feed_file", "/", 1)).alias("site"), "feed", file_day().alias("file_day")).agg(
        F.lit(True).alias("arrived"), F.sum("lines").alias("lines"), F.sum("invalid_lines").alias("invalid_lines"))
    spans = found.where("file_day IS NOT NULL").groupBy("site").agg(F.min("file_day").alias("_a"), F.max("file_day").alias("_b"))
    expected = spans.select("site", F.explode(F.sequence("_a", "_b")).alias("file_day")).select(
        "site", F.explode(F.array(*map(F.lit, feeds))).alias("feed"), "file_day", F.lit(False).alias("arrived"),
        F.lit(0).alias("lines"), F.lit(0).alias("invalid_lines"))
    return found.unionByName(expected).groupBy("site", "feed", "file_day").agg(
        F.max("arrived").alias("arrived"), F.sum("lines").alias("lines"), F.sum("invalid_lines").alias("invalid_lines"))


DELIVERY_COMPLETENESS_SQL = f"""WITH files AS (
  SELECT 'person' AS feed, feed_file, 0 AS line, 0 AS invalid FROM person_feed
  UNION ALL SELECT 'assignment', feed_file, 0, 0 FROM assignment_feed
  UNION ALL SELECT 'treatment', feed_file, 0, 0 FROM treatment_feed
  UNION ALL SELECT 'person', feed_file, 1, (problem IS NOT NULL)::INT FROM ({PARSE_PERSON_FEED_SQL})
  UNION ALL SELECT 'assignment', feed_file, 1, (problem IS NOT NULL)::INT FROM ({PARSE_ASSIGNMENT_FEED_SQL})
  UNION ALL SELECT 'treatment', feed_file, 1, (problem IS NOT NULL)::INT FROM ({PARSE_TREATMENT_FEED_SQL})
),
found AS (
  SELECT CASE WHEN contains(feed_file, '/') THEN split_part(feed_file, '/', 1) END AS site, feed,
    try_strptime(regexp_extract(feed_file, '([0-9]{{8}})\\.txt$', 1), '%Y%m%d')::DATE AS file_day,
    sum(line)::BIGINT AS lines, sum(invalid)::BIGINT AS invalid_lines
  FROM files GROUP BY ALL
),
days AS (
  SELECT site, unnest(generate_series(min(file_day), max(file_day), INTERVAL 1 DAY))::DATE AS file_day
  FROM found WHERE file_day IS NOT NULL GROUP BY site
),
expected AS (SELECT site, unnest(['person', 'assignment', 'treatment']) AS feed, file_day FROM days)
SELECT coalesce(f.site, e.site) AS site, coalesce(f.feed, e.feed) AS feed, coalesce(f.file_day, e.file_day) AS file_day,
  f.feed IS NOT NULL AS arrived, coalesce(f.lines, 0) AS lines, coalesce(f.invalid_lines, 0) AS invalid_lines
FROM found f FULL JOIN expected e ON f.site IS NOT DISTINCT FROM e.site AND f.feed = e.feed AND f.file_day = e.file_day"""
