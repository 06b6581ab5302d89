"""wardbook: inpatient care records on Apache Spark.

Loads delimited feeds of staff, stays, doctor assignments and treatments into
validated tables, reports rejected lines and integrity violations, and answers
questions about rooms, patients, diagnoses, treatments and staff. Every
operator is a function from DataFrames to a lazy DataFrame, so Catalyst plans
the whole query and nothing is collected to the driver.
"""

from wardbook.schema import Hospital, Feeds, TABLE_SCHEMAS, FEED_SCHEMA

__all__ = ["Hospital", "Feeds", "TABLE_SCHEMAS", "FEED_SCHEMA"]
