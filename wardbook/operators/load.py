"""Loading one delivery of feeds into the hospital tables, with rejects.

The load is a handful of joins and aggregations over the whole delivery:

* people are matched by last name ignoring case and accents (a collated key);
* "first line wins" is a min over (feed_file, line_no) per key, an aggregate
  that absorbs hot keys map-side, then a join back on the unique position;
* ids are consecutive numbers in feed order from :func:`number_in_order`.

Each feed line gets one verdict: accepted, or the first reject reason. The
tables are the accepted lines; the rejects report is all the others.

With ``stored`` tables the same load becomes incremental: names also match
stored people, stored facts count as already loaded, and new ids continue
above the stored maxima.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.keys import number_in_order
from wardbook.functions.text import name_key, strip_ctl
from wardbook.schema import TABLE_KEYS, Feeds, Hospital
from wardbook.session import checkpoint_root
from wardbook.sources.feeds import (
    STAFF_CATEGORIES, STAY_TAG, parse_assignment_feed, parse_person_feed, parse_treatment_feed,
)

_POS = ["feed_file", "line_no"]

#: Doctor of patients and stays whose line names nobody known; such a line is accepted all the same.
UNKNOWN_DOCTOR = -1


def first_in_feed_order(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """The first row in feed order per key: keys plus feed_file, line_no and ``cols``."""
    best = df.groupBy(*keys).agg(F.min(F.struct(*_POS, *cols)).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [*_POS, *cols]])


def name_index(people: DataFrame, id_col: str, extra: list[str] | None = None) -> DataFrame:
    """One row per last-name key with the lowest id holding it (and that row's ``extra`` columns)."""
    extra = extra or []
    keyed = people.filter(F.col(id_col).isNotNull()).select(
        name_key("lastname").alias("_key"), F.struct(id_col, *extra).alias("_v"))
    best = keyed.groupBy("_key").agg(F.min("_v").alias("_v"))
    return best.select("_key", *[F.col(f"_v.{c}").alias(c) for c in [id_col, *extra]])


def _category(tag: Column) -> Column:
    out = F.lit(None).cast("string")
    for code, name in STAFF_CATEGORIES.items():
        out = F.when(tag == F.lit(code), F.lit(name)).otherwise(out)
    return out


def _stage(df: DataFrame) -> DataFrame:
    """Materialise a loaded table in the session's checkpoint folder.

    Several later tables and the rejects read each staged frame; cutting the
    lineage here keeps their plans short, computes the frame once, and lets a
    job resume from this stage after a lost executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _next_id(df: DataFrame | None, id_col: str) -> int:
    """One above the largest stored id (1 for an empty or absent table): a single scalar."""
    if df is None:
        return 1
    top = df.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1


def _of_same_times(stored: DataFrame, new: DataFrame, time: str) -> DataFrame:
    """Stored rows within the time range of ``new``: equal facts have equal times, so no match is lost."""
    first, last = new.agg(F.min(time), F.max(time)).first()
    return stored.filter(F.col(time).between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))


class DeliveryLoad:
    """All tables and rejects of one delivery, each computed once and on demand."""

    def __init__(self, feeds: Feeds, stored: Hospital | None = None,
                 people: tuple[DataFrame, DataFrame] | None = None,
                 known_treatments: DataFrame | None = None):
        """``people`` optionally supplies ready (patient_index, employee_index) frames, and
        ``known_treatments`` facts already loaded, so that stream micro-batches reuse both."""
        self.feeds = feeds
        self.stored = stored
        self.known_treatments = known_treatments
        if people is not None:
            self.__dict__["patient_index"], self.__dict__["employee_index"] = people

    def _stored(self, name: str) -> DataFrame | None:
        return None if self.stored is None else self.stored.table(name)

    # Person feed -------------------------------------------------------------------
    @cached_property
    def person(self) -> DataFrame:
        """Parsed person feed, materialised once for the five tables and the rejects that read it."""
        return _stage(parse_person_feed(self.feeds.person))

    @cached_property
    def _staff_winners(self) -> DataFrame:
        staff = (self.person.filter(F.col("problem").isNull() & F.col("tag").isin(*STAFF_CATEGORIES))
                 .withColumn("_key", name_key("lastname")))
        winners = first_in_feed_order(staff, ["_key"], ["firstname", "lastname", "tag"])
        stored = self._stored("employees")
        if stored is not None:
            winners = winners.join(name_index(stored, "employee_id"), "_key", "left_anti")
        return winners

    @cached_property
    def employees(self) -> DataFrame:
        """New employees: the first valid staff line per person, numbered in feed order."""
        start = _next_id(self._stored("employees"), "employee_id")
        numbered = number_in_order(self._staff_winners, _POS, "employee_id", start)
        return _stage(numbered.select("employee_id", "firstname", "lastname",
                                      _category(F.col("tag")).alias("category")))

    @cached_property
    def employee_index(self) -> DataFrame:
        people = self.employees.select("employee_id", "lastname")
        stored = self._stored("employees")
        if stored is not None:
            people = people.unionByName(stored.select("employee_id", "lastname"))
        return name_index(people, "employee_id")

    @cached_property
    def _stay_lines(self) -> DataFrame:
        """Valid stay lines with their matched doctor, or UNKNOWN_DOCTOR."""
        stays = (self.person.filter(F.col("problem").isNull() & (F.col("tag") == STAY_TAG))
                 .withColumn("_key", name_key("lastname"))
                 .withColumn("_doc", name_key("doctor_lastname")))
        doctors = self.employee_index.select(F.col("_key").alias("_doc"), F.col("employee_id"))
        return _stage(stays.join(doctors, "_doc", "left").fillna(UNKNOWN_DOCTOR, "employee_id"))

    @cached_property
    def _new_patient_lines(self) -> DataFrame:
        """Winning line of each new patient: the person's first stay line."""
        cols = ["firstname", "lastname", "room_number", "employee_id", "contact_name", "contact_phone",
                "insurance_policy", "insurance_company"]
        winners = first_in_feed_order(self._stay_lines, ["_key"], cols)
        stored = self._stored("patients")
        if stored is not None:
            winners = winners.join(name_index(stored, "patient_id"), "_key", "left_anti")
        rank = number_in_order(winners, _POS, "_rank", 0)
        pid = _next_id(stored, "patient_id")
        ins = _next_id(self._stored("insurance"), "insurance_id")
        con = _next_id(self._stored("emergency_contacts"), "emergency_contact_id")
        if stored is None:
            ins = con = pid
        return _stage(rank.withColumn("patient_id", F.col("_rank") + pid)
                      .withColumn("insurance_id", F.col("_rank") + ins)
                      .withColumn("emergency_contact_id", F.col("_rank") + con))

    @cached_property
    def patients(self) -> DataFrame:
        return self._new_patient_lines.select("patient_id", "firstname", "lastname", "room_number",
                                              "insurance_id", "emergency_contact_id", "employee_id")

    @cached_property
    def emergency_contacts(self) -> DataFrame:
        return self._new_patient_lines.select("emergency_contact_id", "contact_name", "contact_phone")

    @cached_property
    def insurance(self) -> DataFrame:
        return self._new_patient_lines.select("insurance_id", "insurance_policy", "insurance_company")

    @cached_property
    def patient_index(self) -> DataFrame:
        people = self.patients.select("patient_id", "lastname", "firstname")
        stored = self._stored("patients")
        if stored is not None:
            people = people.unionByName(stored.select("patient_id", "lastname", strip_ctl("firstname").alias("firstname")))
        return name_index(people, "patient_id", ["firstname"])

    @cached_property
    def _stay_verdicts(self) -> DataFrame:
        """Every valid stay line with its patient and its reason (null when accepted)."""
        who = self.patient_index.select("_key", "patient_id", F.col("firstname").alias("_pfirst"))
        lines = self._stay_lines.join(who, "_key", "left")
        conflict = F.coalesce(F.lower("firstname") != F.lower("_pfirst"), F.lit(False))
        lines = lines.withColumn("_pre", F.when(conflict, F.lit("name_conflict")))
        ok = lines.filter(F.col("_pre").isNull())
        firsts = first_in_feed_order(ok, ["patient_id", "arrival_date"], [])
        stored = self._stored("admissions")
        if stored is not None:
            known = _of_same_times(stored.select("patient_id", "arrival_date"), self._stay_lines, "arrival_date")
            firsts = firsts.join(known, ["patient_id", "arrival_date"], "left_anti")
        firsts = firsts.select(*_POS).withColumn("_first", F.lit(True))
        return _stage(lines.join(firsts, _POS, "left")
                      .withColumn("reason", F.coalesce(
                          F.col("_pre"), F.when(F.col("_first").isNull(), F.lit("duplicate")))))

    @property
    def accepted_stay_lines(self) -> DataFrame:
        """Parsed stay lines that become admissions, with their patient."""
        return self._stay_verdicts.filter(F.col("reason").isNull())

    @cached_property
    def admissions(self) -> DataFrame:
        """One stay per accepted stay line, numbered in feed order."""
        accepted = self.accepted_stay_lines
        start = _next_id(self._stored("admissions"), "admit_id")
        numbered = number_in_order(accepted.select(*_POS, "patient_id", "initial_diagnosis", "arrival_date",
                                                   "discharge_date", "room_number", "employee_id"),
                                   _POS, "admit_id", start)
        return _stage(numbered.select("admit_id", "patient_id", "initial_diagnosis", "arrival_date",
                                      "discharge_date", "room_number", "employee_id"))

    @cached_property
    def _person_verdicts(self) -> DataFrame:
        staff_first = self._staff_winners.select(*_POS).withColumn("_first", F.lit(True))
        stays = self._stay_verdicts.select(*_POS, F.col("reason").alias("_stay_reason"))
        lines = self.person.join(staff_first, _POS, "left").join(stays, _POS, "left")
        is_staff = F.col("tag").isin(*STAFF_CATEGORIES)
        reason = (F.when(F.col("problem").isNotNull(), F.col("problem"))
                  .when(is_staff, F.when(F.col("_first").isNull(), F.lit("duplicate")))
                  .otherwise(F.col("_stay_reason")))
        return lines.select(*_POS, reason.alias("reason"))

    # Assignment feed ---------------------------------------------------------------
    def _resolve(self, lines: DataFrame, patient_col: str, employee_col: str) -> DataFrame:
        pats = self.patient_index.select(F.col("_key").alias("_pk"), "patient_id")
        emps = self.employee_index.select(F.col("_key").alias("_ek"), "employee_id")
        keyed = (lines.withColumn("_pk", name_key(patient_col)).withColumn("_ek", name_key(employee_col)))
        return keyed.join(pats, "_pk", "left").join(emps, "_ek", "left").withColumn(
            "_pre", F.when(F.col("problem").isNotNull(), F.col("problem"))
            .when(F.col("patient_id").isNull(), F.lit("unknown_patient"))
            .when(F.col("employee_id").isNull(), F.lit("unknown_employee")))

    @cached_property
    def _assignment_verdicts(self) -> DataFrame:
        lines = self._resolve(parse_assignment_feed(self.feeds.assignment), "patient_lastname", "doctor_lastname")
        ok = lines.filter(F.col("_pre").isNull())
        firsts = first_in_feed_order(ok, ["patient_id", "employee_id"], [])
        stored = self._stored("assigned_doctors")
        if stored is not None:
            firsts = firsts.join(stored.select("patient_id", "employee_id"), ["patient_id", "employee_id"],
                                 "left_anti")
        firsts = firsts.select(*_POS).withColumn("_first", F.lit(True))
        return _stage(lines.join(firsts, _POS, "left")
                      .withColumn("reason", F.coalesce(F.col("_pre"),
                                                       F.when(F.col("_first").isNull(), F.lit("duplicate")))))

    @cached_property
    def assigned_doctors(self) -> DataFrame:
        return self._assignment_verdicts.filter(F.col("reason").isNull()).select("patient_id", "employee_id")

    # Treatment feed ----------------------------------------------------------------
    @cached_property
    def _treatment_verdicts(self) -> DataFrame:
        lines = _stage(self._resolve(parse_treatment_feed(self.feeds.treatment), "patient_lastname", "employee_lastname"))
        fact = ["patient_id", "employee_id", "treatment_type", "treatment_name", "treated_at"]
        ok = lines.filter(F.col("_pre").isNull())
        firsts = first_in_feed_order(ok, fact, [])
        stored = self.known_treatments if self.known_treatments is not None else self._stored("treatments")
        if stored is not None:
            known = _of_same_times(stored, ok, "treated_at").select(
                "patient_id", "employee_id", F.upper(strip_ctl("treatment_type")).alias("treatment_type"),
                strip_ctl("treatment_name").alias("treatment_name"), "treated_at")
            firsts = firsts.join(known, fact, "left_anti")
        firsts = firsts.select(*_POS).withColumn("_first", F.lit(True))
        return _stage(lines.join(firsts, _POS, "left")
                      .withColumn("reason", F.coalesce(F.col("_pre"),
                                                       F.when(F.col("_first").isNull(), F.lit("duplicate")))))

    @cached_property
    def treatments(self) -> DataFrame:
        """Accepted treatment facts numbered in feed order."""
        accepted = self._treatment_verdicts.filter(F.col("reason").isNull())
        known = self.known_treatments if self.known_treatments is not None else self._stored("treatments")
        start = _next_id(known, "treatment_id")
        numbered = number_in_order(accepted.select(*_POS, "patient_id", "employee_id", "treatment_name",
                                                   "treatment_type", "treated_at"), _POS, "treatment_id", start)
        return _stage(numbered.select("treatment_id", "patient_id", "employee_id", "treatment_name",
                                      "treatment_type", "treated_at"))

    # Rejects -----------------------------------------------------------------------
    @cached_property
    def rejects(self) -> DataFrame:
        """Every non-blank line that was not accepted, with its raw text and one reason."""
        parts = [("person", self.feeds.person, self._person_verdicts),
                 ("assignment", self.feeds.assignment, self._assignment_verdicts.select(*_POS, "reason")),
                 ("treatment", self.feeds.treatment, self._treatment_verdicts.select(*_POS, "reason"))]
        out = None
        for feed_name, raw, verdicts in parts:
            bad = (verdicts.filter(F.col("reason").isNotNull())
                   .join(raw.select(*_POS, F.col("line").alias("raw_line")), _POS)
                   .select(F.lit(feed_name).alias("feed"), *_POS, "raw_line", "reason"))
            out = bad if out is None else out.unionByName(bad)
        return out

    def tables(self) -> dict[str, DataFrame]:
        """The seven loaded tables in dependency order (parents first)."""
        return {
            "employees": self.employees,
            "patients": self.patients,
            "emergency_contacts": self.emergency_contacts,
            "insurance": self.insurance,
            "admissions": self.admissions,
            "assigned_doctors": self.assigned_doctors,
            "treatments": self.treatments,
        }


def name_fields(feeds: Feeds) -> DataFrame:
    """Every last name in the three feeds with its feed, position and role (patient or employee)."""
    person = parse_person_feed(feeds.person)
    stay = person.filter(F.col("tag") == STAY_TAG)
    staff = person.filter(F.col("tag").isin(*STAFF_CATEGORIES))
    assignment = parse_assignment_feed(feeds.assignment)
    treatment = parse_treatment_feed(feeds.treatment)

    def names(df: DataFrame, feed: str, role: str, col: str) -> DataFrame:
        return df.filter(F.col(col).isNotNull()).select(
            F.lit(feed).alias("feed"), *_POS, F.lit(role).alias("role"), F.col(col).alias("lastname"))

    return (names(stay, "person", "patient", "lastname")
            .unionByName(names(stay, "person", "employee", "doctor_lastname"))
            .unionByName(names(staff, "person", "employee", "lastname"))
            .unionByName(names(assignment, "assignment", "patient", "patient_lastname"))
            .unionByName(names(assignment, "assignment", "employee", "doctor_lastname"))
            .unionByName(names(treatment, "treatment", "patient", "patient_lastname"))
            .unionByName(names(treatment, "treatment", "employee", "employee_lastname")))


def resolve_lastnames(feeds: Feeds, stored: Hospital) -> DataFrame:
    """Every last name in the three feeds resolved to a stored patient or employee id (null on a miss)."""
    pats = name_index(stored.patients, "patient_id").select("_key", F.col("patient_id").alias("_pid"))
    emps = name_index(stored.employees, "employee_id").select("_key", F.col("employee_id").alias("_eid"))
    keyed = name_fields(feeds).withColumn("_key", name_key("lastname"))
    resolved = keyed.join(pats, "_key", "left").join(emps, "_key", "left")
    rid = F.when(F.col("role") == "patient", F.col("_pid")).otherwise(F.col("_eid"))
    return resolved.select("feed", *_POS, "role", "lastname", rid.alias("resolved_id"))


def name_conflicts(person_feed: DataFrame, stored: Hospital) -> DataFrame:
    """Valid stay lines naming a stored patient's last name with a different first name."""
    stays = parse_person_feed(person_feed).filter(F.col("problem").isNull() & (F.col("tag") == STAY_TAG))
    who = name_index(stored.patients.select("patient_id", "lastname", strip_ctl("firstname").alias("firstname")),
                     "patient_id", ["firstname"])
    hits = stays.withColumn("_key", name_key("lastname")).join(
        who.select("_key", "patient_id", F.col("firstname").alias("stored_firstname")), "_key")
    differs = F.coalesce(F.lower("firstname") != F.lower("stored_firstname"), F.lit(False))
    return hits.filter(differs).select(*_POS, "patient_id", F.col("firstname").alias("feed_firstname"),
                                       "stored_firstname")


#: Tables that a delivery adds to, parents first.
LOAD_ORDER = ["employees", "patients", "emergency_contacts", "insurance", "admissions", "assigned_doctors", "treatments"]
ADDED_SCHEMA = "table_name string, n_added bigint"
REJECTS_SCHEMA = "feed string, feed_file string, line_no bigint, raw_line string, reason string"


def full_feed_load(feeds: Feeds, rooms: DataFrame, target: str) -> DataFrame:
    """Load one delivery into empty tables under ``target`` and report rows written per table.

    Parents are written before children (employees; then patients, contacts,
    insurance and admissions; then assignments and treatments), every table
    with its declared schema. Tables are overwritten, so running the job
    again on the same delivery writes the same tables.
    """
    from wardbook.sources.tables import read_table, table_path, write_table

    spark = rooms.sparkSession
    load = DeliveryLoad(feeds)
    written = []
    for name, df in [*load.tables().items(), ("rooms", rooms)]:
        write_table(df, target, name, mode="overwrite")
        written.append((name, read_table(spark, target, name).count()))
    load.rejects.write.mode("overwrite").parquet(table_path(target, "rejects"))
    written.append(("rejects", spark.read.schema(REJECTS_SCHEMA).parquet(table_path(target, "rejects")).count()))
    return spark.createDataFrame(written, "table_name string, n_rows bigint")


def delivery_name(feeds: Feeds) -> str:
    """A name that depends on the delivery's lines alone, so a repeated delivery is recognised."""
    lines = reduce(DataFrame.unionByName, [feed.select(F.lit(i).alias("feed"), *_POS, "line") for i, feed in
                                           enumerate((feeds.person, feeds.assignment, feeds.treatment))])
    digests = [F.sum(F.pmod(F.xxhash64(F.lit(seed), "feed", *_POS, "line"), F.lit(1 << 31))) for seed in (1, 2)]
    count, first, second = lines.agg(F.count(F.lit(1)), *digests).first()
    return f"{count}-{first or 0:x}-{second or 0:x}"


def take_over(planned: DataFrame, store: str, table: str) -> int:
    """Append the planned rows that a stored table does not hold yet, by key; return how many."""
    from wardbook.sources.tables import read_table, write_table

    key = list(TABLE_KEYS[table])
    missing = planned.join(read_table(planned.sparkSession, store, table).select(*key), key, "left_anti")
    n = missing.count()
    if n:
        write_table(missing, store, table, mode="append")
    return n


def _take_over_delivery(spark: SparkSession, store: str, delivery: str) -> list[tuple[str, int]]:
    """Add a planned delivery to the store, parents first, then mark it as done; return rows added per table."""
    from wardbook.sources.tables import read_table, table_path

    added = [(name, take_over(read_table(spark, delivery, name), store, name)) for name in LOAD_ORDER]
    rejects = spark.read.schema(REJECTS_SCHEMA).parquet(table_path(delivery, "rejects"))
    rejects.write.mode("overwrite").parquet(table_path(store, "rejects"))
    spark.createDataFrame(added, ADDED_SCHEMA).write.mode("overwrite").parquet(table_path(delivery, "done"))
    return added


def incremental_load(feeds: Feeds, store: str) -> DataFrame:
    """Merge a delivery into the Parquet store at ``store``, appending only rows not stored yet.

    All new rows, with their ids, and the rejects are first written to the
    delivery's own folder, judged against the store as it was before. Then each
    table takes over the rows that it does not hold yet, parents first. A run
    stopped at any point can be started again: an unfinished plan is written
    anew, a finished one is taken over as it is, so ids stay the same and
    nothing is lost or added twice. Deliveries may follow each other in any
    order: one that was planned but not taken over whole is finished before the
    next is planned, so no two plans ever give out the same ids. Run one load
    per store at a time. Returns rows added per table by this call for this
    delivery; a second run adds 0.
    """
    from wardbook.sources.tables import create_tables, folders_in, path_exists, read_store, table_path, write_table

    spark = feeds.person.sparkSession
    create_tables(spark, store)
    delivery = table_path(store, f"deliveries/{delivery_name(feeds)}")

    def planned(path: str) -> bool:
        return path_exists(spark, f"{path}/rejects/_SUCCESS")

    if not planned(delivery):
        for earlier in folders_in(spark, table_path(store, "deliveries")):
            if planned(earlier) and not path_exists(spark, f"{earlier}/done/_SUCCESS"):
                _take_over_delivery(spark, store, earlier)
        load = DeliveryLoad(feeds, read_store(spark, store))
        for name, df in load.tables().items():
            write_table(df, delivery, name, mode="overwrite")
        load.rejects.write.mode("overwrite").parquet(f"{delivery}/rejects")
    return spark.createDataFrame(_take_over_delivery(spark, store, delivery), ADDED_SCHEMA)


# DuckDB statements stating what a full load of one delivery returns -------------------
def _loader_ctes() -> str:
    from wardbook.functions.sqltext import name_key_sql
    from wardbook.sources.feeds import PARSE_ASSIGNMENT_FEED_SQL, PARSE_PERSON_FEED_SQL, PARSE_TREATMENT_FEED_SQL

    def nk(x: str) -> str:
        return name_key_sql(x)

    return f"""WITH pf AS ({PARSE_PERSON_FEED_SQL}),
staff AS (SELECT *, {nk('lastname')} AS k FROM pf WHERE problem IS NULL AND tag IN ('D', 'N', 'T', 'A')),
emp_lines AS (SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY k ORDER BY feed_file, line_no) = 1),
employees AS (
  SELECT row_number() OVER (ORDER BY feed_file, line_no) AS employee_id, firstname, lastname,
    CASE tag WHEN 'D' THEN 'doctor' WHEN 'N' THEN 'nurse' WHEN 'T' THEN 'technician' WHEN 'A' THEN 'administrator' END
      AS category, k, feed_file, line_no
  FROM emp_lines
),
stays AS (
  SELECT pf.*, {nk('pf.lastname')} AS k, coalesce(e.employee_id, -1) AS employee_id FROM pf
  LEFT JOIN employees e ON e.k = {nk('pf.doctor_lastname')}
  WHERE pf.problem IS NULL AND pf.tag = 'P'
),
pat_lines AS (
  SELECT * FROM stays
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY feed_file, line_no) = 1
),
patients AS (
  SELECT row_number() OVER (ORDER BY feed_file, line_no) AS patient_id, firstname, lastname, room_number,
    employee_id, contact_name, contact_phone, insurance_policy, insurance_company, k
  FROM pat_lines
),
verd AS (
  SELECT s.*, p.patient_id,
    CASE WHEN lower(s.firstname) <> lower(p.firstname) THEN 'name_conflict' END AS pre
  FROM stays s LEFT JOIN patients p USING (k)
),
acc AS (
  SELECT * FROM verd WHERE pre IS NULL
  QUALIFY row_number() OVER (PARTITION BY patient_id, arrival_date ORDER BY feed_file, line_no) = 1
),
admissions AS (
  SELECT row_number() OVER (ORDER BY feed_file, line_no) AS admit_id, patient_id, initial_diagnosis, arrival_date,
    discharge_date, room_number, employee_id
  FROM acc
),
af AS ({PARSE_ASSIGNMENT_FEED_SQL}),
ar AS (
  SELECT a.*, p.patient_id, e.employee_id,
    CASE WHEN a.problem IS NOT NULL THEN a.problem WHEN p.patient_id IS NULL THEN 'unknown_patient'
         WHEN e.employee_id IS NULL THEN 'unknown_employee' END AS pre
  FROM af a LEFT JOIN patients p ON p.k = {nk('a.patient_lastname')}
  LEFT JOIN employees e ON e.k = {nk('a.doctor_lastname')}
),
a_first AS (
  SELECT feed_file, line_no FROM ar WHERE pre IS NULL
  QUALIFY row_number() OVER (PARTITION BY patient_id, employee_id ORDER BY feed_file, line_no) = 1
),
tf AS ({PARSE_TREATMENT_FEED_SQL}),
tr AS (
  SELECT t.*, p.patient_id, e.employee_id,
    CASE WHEN t.problem IS NOT NULL THEN t.problem WHEN p.patient_id IS NULL THEN 'unknown_patient'
         WHEN e.employee_id IS NULL THEN 'unknown_employee' END AS pre
  FROM tf t LEFT JOIN patients p ON p.k = {nk('t.patient_lastname')}
  LEFT JOIN employees e ON e.k = {nk('t.employee_lastname')}
),
t_first AS (
  SELECT * FROM tr WHERE pre IS NULL
  QUALIFY row_number() OVER (PARTITION BY patient_id, employee_id, treatment_type, treatment_name, treated_at
                             ORDER BY feed_file, line_no) = 1
),
treatments AS (
  SELECT row_number() OVER (ORDER BY feed_file, line_no) AS treatment_id, patient_id, employee_id, treatment_name,
    treatment_type, treated_at
  FROM t_first
),
rejects AS (
  SELECT 'person' AS feed, feed_file, line_no, CASE
      WHEN problem IS NOT NULL THEN problem
      WHEN tag IN ('D', 'N', 'T', 'A') THEN
        CASE WHEN (feed_file, line_no) NOT IN (SELECT (feed_file, line_no) FROM employees) THEN 'duplicate' END
      ELSE (SELECT coalesce(v.pre, CASE WHEN (v.feed_file, v.line_no) NOT IN (SELECT (feed_file, line_no) FROM acc)
                                        THEN 'duplicate' END)
            FROM verd v WHERE v.feed_file = pf.feed_file AND v.line_no = pf.line_no)
    END AS reason
  FROM pf
  UNION ALL
  SELECT 'assignment', feed_file, line_no,
    coalesce(pre, CASE WHEN (feed_file, line_no) NOT IN (SELECT (feed_file, line_no) FROM a_first) THEN 'duplicate' END)
  FROM ar
  UNION ALL
  SELECT 'treatment', feed_file, line_no,
    coalesce(pre, CASE WHEN (feed_file, line_no) NOT IN (SELECT (feed_file, line_no) FROM t_first) THEN 'duplicate' END)
  FROM tr
)"""


LOAD_EMPLOYEES_SQL = _loader_ctes() + "\nSELECT employee_id, firstname, lastname, category FROM employees"
LOAD_PATIENTS_SQL = _loader_ctes() + """
SELECT patient_id, firstname, lastname, room_number, patient_id AS insurance_id, patient_id AS emergency_contact_id,
  employee_id FROM patients"""
LOAD_ADMISSIONS_SQL = _loader_ctes() + "\nSELECT * FROM admissions"
LOAD_EMERGENCY_CONTACTS_SQL = _loader_ctes() + """
SELECT patient_id AS emergency_contact_id, contact_name, contact_phone FROM patients"""
LOAD_INSURANCE_SQL = _loader_ctes() + "\nSELECT patient_id AS insurance_id, insurance_policy, insurance_company FROM patients"
LOAD_ASSIGNED_DOCTORS_SQL = _loader_ctes() + """
SELECT DISTINCT patient_id, employee_id FROM ar WHERE pre IS NULL"""
LOAD_TREATMENTS_SQL = _loader_ctes() + "\nSELECT * FROM treatments"
LOAD_REJECTS_SQL = _loader_ctes() + """
SELECT r.feed, r.feed_file, r.line_no, x.line AS raw_line, r.reason FROM rejects r
JOIN (SELECT feed_file, line_no, line FROM person_feed UNION ALL SELECT feed_file, line_no, line FROM assignment_feed
      UNION ALL SELECT feed_file, line_no, line FROM treatment_feed) x USING (feed_file, line_no)
WHERE r.reason IS NOT NULL"""
FULL_FEED_LOAD_SQL = _loader_ctes() + """
SELECT 'employees' AS table_name, count(*) AS n_rows FROM employees
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'admissions', count(*) FROM admissions
UNION ALL SELECT 'emergency_contacts', count(*) FROM patients
UNION ALL SELECT 'insurance', count(*) FROM patients
UNION ALL SELECT 'assigned_doctors', count(*) FROM (SELECT DISTINCT patient_id, employee_id FROM ar WHERE pre IS NULL)
UNION ALL SELECT 'treatments', count(*) FROM treatments
UNION ALL SELECT 'rooms', count(*) FROM rooms
UNION ALL SELECT 'rejects', count(*) FROM rejects WHERE reason IS NOT NULL"""


def _incremental_ctes() -> str:
    from wardbook.functions.sqltext import name_key_sql, trim_sql
    from wardbook.sources.feeds import PARSE_ASSIGNMENT_FEED_SQL, PARSE_PERSON_FEED_SQL, PARSE_TREATMENT_FEED_SQL

    def nk(x: str) -> str:
        return name_key_sql(x)

    return f"""WITH pf AS ({PARSE_PERSON_FEED_SQL}),
semp AS (SELECT DISTINCT employee_id, {nk('lastname')} AS k FROM employees WHERE employee_id IS NOT NULL AND lastname IS NOT NULL),
staff AS (SELECT *, {nk('lastname')} AS k FROM pf WHERE problem IS NULL AND tag IN ('D', 'N', 'T', 'A')),
emp_lines AS (
  SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY k ORDER BY feed_file, line_no) = 1
),
new_emp AS (
  SELECT (SELECT coalesce(max(employee_id), 0) FROM employees) + row_number() OVER (ORDER BY feed_file, line_no)
    AS employee_id, k, feed_file, line_no
  FROM emp_lines WHERE k NOT IN (SELECT k FROM semp)
),
emp_idx AS (SELECT k, min(employee_id) AS employee_id FROM (
  SELECT k, employee_id FROM new_emp UNION ALL SELECT k, employee_id FROM semp) GROUP BY k),
stays AS (
  SELECT pf.*, {nk('pf.lastname')} AS k, coalesce(e.employee_id, -1) AS employee_id FROM pf
  LEFT JOIN emp_idx e ON e.k = {nk('pf.doctor_lastname')}
  WHERE pf.problem IS NULL AND pf.tag = 'P'
),
spat AS (
  SELECT patient_id, {nk('lastname')} AS k, {trim_sql('firstname')} AS firstname FROM patients
  WHERE patient_id IS NOT NULL AND lastname IS NOT NULL
),
pat_lines AS (
  SELECT * FROM stays
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY feed_file, line_no) = 1
),
new_pat AS (
  SELECT (SELECT coalesce(max(patient_id), 0) FROM patients) + row_number() OVER (ORDER BY feed_file, line_no)
    AS patient_id, k, firstname
  FROM pat_lines WHERE k NOT IN (SELECT k FROM spat)
),
pat_idx AS (
  SELECT k, min(patient_id) AS patient_id, arg_min(firstname, patient_id) AS firstname FROM (
    SELECT patient_id, k, firstname FROM new_pat UNION ALL SELECT patient_id, k, firstname FROM spat) GROUP BY k
),
verd AS (
  SELECT s.*, p.patient_id,
    CASE WHEN lower(s.firstname) <> lower(p.firstname) THEN 'name_conflict' END AS pre
  FROM stays s LEFT JOIN pat_idx p USING (k)
),
acc AS (
  SELECT * FROM verd v WHERE pre IS NULL
    AND NOT EXISTS (SELECT 1 FROM admissions a WHERE a.patient_id = v.patient_id AND a.arrival_date = v.arrival_date)
  QUALIFY row_number() OVER (PARTITION BY patient_id, arrival_date ORDER BY feed_file, line_no) = 1
),
af AS ({PARSE_ASSIGNMENT_FEED_SQL}),
ar AS (
  SELECT a.*, p.patient_id, e.employee_id,
    CASE WHEN a.problem IS NOT NULL THEN a.problem WHEN p.patient_id IS NULL THEN 'unknown_patient'
         WHEN e.employee_id IS NULL THEN 'unknown_employee' END AS pre
  FROM af a LEFT JOIN pat_idx p ON p.k = {nk('a.patient_lastname')}
  LEFT JOIN emp_idx e ON e.k = {nk('a.doctor_lastname')}
),
new_pairs AS (
  SELECT DISTINCT patient_id, employee_id FROM ar r WHERE pre IS NULL
    AND NOT EXISTS (SELECT 1 FROM assigned_doctors d WHERE d.patient_id = r.patient_id AND d.employee_id = r.employee_id)
),
tf AS ({PARSE_TREATMENT_FEED_SQL}),
tr AS (
  SELECT t.*, p.patient_id, e.employee_id,
    CASE WHEN t.problem IS NOT NULL THEN t.problem WHEN p.patient_id IS NULL THEN 'unknown_patient'
         WHEN e.employee_id IS NULL THEN 'unknown_employee' END AS pre
  FROM tf t LEFT JOIN pat_idx p ON p.k = {nk('t.patient_lastname')}
  LEFT JOIN emp_idx e ON e.k = {nk('t.employee_lastname')}
),
new_facts AS (
  SELECT DISTINCT patient_id, employee_id, treatment_type, treatment_name, treated_at FROM tr r WHERE pre IS NULL
    AND NOT EXISTS (SELECT 1 FROM treatments s WHERE s.patient_id = r.patient_id AND s.employee_id = r.employee_id
      AND upper({trim_sql('s.treatment_type')}) = r.treatment_type AND {trim_sql('s.treatment_name')} = r.treatment_name
      AND s.treated_at = r.treated_at)
)"""


INCREMENTAL_LOAD_SQL = _incremental_ctes() + """
SELECT 'employees' AS table_name, count(*) AS n_added FROM new_emp
UNION ALL SELECT 'patients', count(*) FROM new_pat
UNION ALL SELECT 'emergency_contacts', count(*) FROM new_pat
UNION ALL SELECT 'insurance', count(*) FROM new_pat
UNION ALL SELECT 'admissions', count(*) FROM acc
UNION ALL SELECT 'assigned_doctors', count(*) FROM new_pairs
UNION ALL SELECT 'treatments', count(*) FROM new_facts"""
