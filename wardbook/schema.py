"""Declared schemas of the eight hospital tables and the three feeds.

Tables are always read with these schemas, never inferred, so a file written
with a different type fails loudly instead of silently changing a report.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


EMPLOYEES = _struct(("employee_id", _L), ("firstname", _S), ("lastname", _S), ("category", _S))
PATIENTS = _struct(
    ("patient_id", _L), ("firstname", _S), ("lastname", _S), ("room_number", _L),
    ("insurance_id", _L), ("emergency_contact_id", _L), ("employee_id", _L),
)
ADMISSIONS = _struct(
    ("admit_id", _L), ("patient_id", _L), ("initial_diagnosis", _S), ("arrival_date", _TS),
    ("discharge_date", _TS), ("room_number", _L), ("employee_id", _L),
)
TREATMENTS = _struct(
    ("treatment_id", _L), ("patient_id", _L), ("employee_id", _L), ("treatment_name", _S),
    ("treatment_type", _S), ("treated_at", _TS),
)
ASSIGNED_DOCTORS = _struct(("patient_id", _L), ("employee_id", _L))
INSURANCE = _struct(("insurance_id", _L), ("insurance_policy", _S), ("insurance_company", _S))
EMERGENCY_CONTACTS = _struct(("emergency_contact_id", _L), ("contact_name", _S), ("contact_phone", _S))
ROOMS = _struct(("room_number", _L))

# One raw text line of a delivery, with the file it came from and its 1-based position.
FEED_SCHEMA = _struct(("feed_file", _S), ("line_no", _L), ("line", _S))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "employees": EMPLOYEES,
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "treatments": TREATMENTS,
    "assigned_doctors": ASSIGNED_DOCTORS,
    "insurance": INSURANCE,
    "emergency_contacts": EMERGENCY_CONTACTS,
    "rooms": ROOMS,
}

# Primary key and id column of each table; the loader numbers new rows in it.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "employees": ("employee_id",),
    "patients": ("patient_id",),
    "admissions": ("admit_id",),
    "treatments": ("treatment_id",),
    "assigned_doctors": ("patient_id", "employee_id"),
    "insurance": ("insurance_id",),
    "emergency_contacts": ("emergency_contact_id",),
    "rooms": ("room_number",),
}

FEED_NAMES = ("person_feed", "assignment_feed", "treatment_feed")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table from ``folder/name.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(os.path.join(folder, f"{name}.parquet"))


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one positioned feed table (feed_file, line_no, line)."""
    return spark.read.schema(FEED_SCHEMA).parquet(os.path.join(folder, f"{name}.parquet"))


@dataclass
class Hospital:
    """The eight stored tables as lazy DataFrames.

    Build it with :meth:`read` for a folder of ``<table>.parquet`` paths, or
    pass DataFrames directly (tests, streaming micro-batches, JDBC reads).
    A table that is not given is read from the folder on first use.
    """

    spark: SparkSession
    folder: str | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Hospital":
        return cls(spark, folder)

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            if self.folder is None:
                raise KeyError(f"table {name} was neither given nor has a folder to read from")
            self.tables[name] = read_table(self.spark, self.folder, name)
        return self.tables[name]

    @property
    def employees(self) -> DataFrame:
        return self.table("employees")

    @property
    def patients(self) -> DataFrame:
        return self.table("patients")

    @property
    def admissions(self) -> DataFrame:
        return self.table("admissions")

    @property
    def treatments(self) -> DataFrame:
        return self.table("treatments")

    @property
    def assigned_doctors(self) -> DataFrame:
        return self.table("assigned_doctors")

    @property
    def insurance(self) -> DataFrame:
        return self.table("insurance")

    @property
    def emergency_contacts(self) -> DataFrame:
        return self.table("emergency_contacts")

    @property
    def rooms(self) -> DataFrame:
        return self.table("rooms")


@dataclass
class Feeds:
    """One delivery: the three positioned feeds as lazy DataFrames."""

    person: DataFrame
    assignment: DataFrame
    treatment: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls(
            read_feed(spark, folder, "person_feed"),
            read_feed(spark, folder, "assignment_feed"),
            read_feed(spark, folder, "treatment_feed"),
        )
