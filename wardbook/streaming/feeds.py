"""Streaming versions of the treatment and person loads, and event-time treatment counts.

Feed files land in a folder in feed order (file name order); each holds
positioned lines (feed_file, line_no, line) as Parquet. Every job keeps its
progress in a checkpoint folder, so a stopped job restarted on the same
folders continues where it stopped. A batch can be replayed after a failure,
so each writes to a folder of its own number, which a replay overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.load import DeliveryLoad, first_in_feed_order, take_over
from wardbook.functions.text import name_key
from wardbook.schema import FEED_SCHEMA, Feeds
from wardbook.sources.feeds import STAY_TAG, parse_person_feed, parse_treatment_feed
from wardbook.sources.tables import create_tables, path_exists, read_table, table_path, write_table

_FACT = ["patient_id", "employee_id", "treatment_type", "treatment_name", "treated_at"]


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Positioned feed lines from Parquet files arriving in ``landing``, oldest first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _people(person_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Patient and employee name indexes of the delivery, materialised once for all batches."""
    empty = person_feed.limit(0)
    base = DeliveryLoad(Feeds(person_feed, empty, empty))
    return base.patient_index.checkpoint(eager=True), base.employee_index.checkpoint(eager=True)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def streaming_feed_load(spark: SparkSession, landing: str, person_feed: DataFrame, store: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append accepted treatments from the streamed treatment feed to ``store``'s treatments table.

    Each micro-batch is resolved against the delivery's people, stripped of
    facts already stored, and numbered after the largest stored id in feed
    order. The result is written whole beside the stream's progress before the
    table takes over any of it, and a replayed batch reuses it. So the final
    table equals a batch load of the whole feed, id for id, however the stream
    was cut and wherever it was stopped.
    """
    create_tables(spark, store)
    people = _people(person_feed)
    empty = person_feed.limit(0)

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        planned = f"{checkpoint}/planned/{epoch_id}"
        if not path_exists(spark, f"{table_path(planned, 'treatments')}/_SUCCESS"):
            stored = read_table(spark, store, "treatments")
            load = DeliveryLoad(Feeds(empty, empty, batch), people=people, known_treatments=stored)
            write_table(load.treatments, planned, "treatments", mode="overwrite")
        take_over(read_table(spark, planned, "treatments"), store, "treatments")

    _run(feed_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(load_batch), checkpoint)
    return read_table(spark, store, "treatments")


def _accepted(lines: DataFrame, people: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Valid treatment lines of known patients and employees, with their ids."""
    pats, emps = people
    return (lines.filter(F.col("problem").isNull())
            .join(pats.select(F.col("_key").alias("_pk"), "patient_id"), name_key("patient_lastname") == F.col("_pk"))
            .join(emps.select(F.col("_key").alias("_ek"), "employee_id"), name_key("employee_lastname") == F.col("_ek")))


def streaming_treatment_counts(spark: SparkSession, landing: str, person_feed: DataFrame, sink: str,
                               checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of accepted treatments per name, with de-duplication state in the checkpoint.

    A fact seen before is dropped by streaming de-duplication (its state is
    checkpointed), so a restart never counts a line twice; the counts table is
    rewritten from the complete aggregate after every batch.
    """
    lines = parse_treatment_feed(feed_stream(spark, landing, max_files_per_trigger))
    counts = _accepted(lines, _people(person_feed)).dropDuplicates(_FACT).groupBy("treatment_name").agg(F.count(F.lit(1)).alias("occurrences"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return spark.read.schema("treatment_name string, occurrences bigint").parquet(sink)


def _first_stay_lines(lines: DataFrame) -> DataFrame:
    """The first line in feed order per last name, first name and arrival; of several such results together, again the first."""
    keyed = lines.withColumn("_key", name_key("lastname")).withColumn("_first", F.lower("firstname"))
    return first_in_feed_order(keyed, ["_key", "_first", "arrival_date"], ["firstname", "lastname", "room_number", "discharge_date"])


def room_occupancy(stay_lines: DataFrame) -> DataFrame:
    """Open stays and latest arrival per room, from the lines that :func:`streaming_room_occupancy` keeps.

    A last name belongs to the first name on its first line; lines with another one don't count.
    """
    lines = _first_stay_lines(stay_lines)
    owners = lines.groupBy("_key").agg(F.min_by("_first", F.struct("feed_file", "line_no")).alias("_first"))
    open_stays = lines.filter(F.col("discharge_date").isNull() & F.col("room_number").isNotNull())
    return (open_stays.join(owners, ["_key", "_first"]).groupBy("room_number")
            .agg(F.count(F.lit(1)).alias("open_stays"), F.max("arrival_date").alias("latest_arrival")))


def streaming_room_occupancy(spark: SparkSession, landing: str, stays: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Open stays and latest arrival per room, kept current as person feed files arrive.

    Each batch reads its own lines only and adds each person's first line per arrival
    to the folder ``stays``. The first of several firsts is the first of all, so batches may be
    cut anywhere, come in any order and be repeated after a stop. The result
    reads that folder; use :func:`room_occupancy` on it at any time between batches.
    """
    schema = "feed_file string, line_no bigint, firstname string, lastname string, arrival_date timestamp_ntz, room_number bigint, discharge_date timestamp_ntz"
    kept = spark.createDataFrame([], schema)
    kept.write.mode("append").parquet(stays)

    def keep_first_lines(batch: DataFrame, epoch_id: int) -> None:
        lines = parse_person_feed(batch).filter(F.col("problem").isNull() & (F.col("tag") == STAY_TAG))
        _first_stay_lines(lines).select(*kept.columns).write.mode("append").parquet(stays)

    _run(feed_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(keep_first_lines), checkpoint)
    return room_occupancy(spark.read.schema(schema).parquet(stays))


def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _as_instant(ntz: str) -> F.Column:
    """A zone-free time as the instant with the same UTC wall clock (independent of the session zone)."""
    return F.timestamp_seconds(F.timestamp_diff("SECOND", _epoch(), F.col(ntz)))


def _as_wall_clock(instant: F.Column) -> F.Column:
    return F.timestamp_add("SECOND", F.unix_seconds(instant), _epoch())


def windowed_treatment_counts(spark: SparkSession, landing: str, person_feed: DataFrame, sink: str, checkpoint: str,
                              lateness: str = "1 day", max_files_per_trigger: int | None = None) -> DataFrame:
    """Accepted treatments per hour of treatment time; lines later than ``lateness`` are dropped.

    A fact delivered twice counts once. The state holds only the facts and hours
    that the watermark has not passed. Each batch writes the hours it changed to
    its own folder; counts only grow, so an hour's count is its largest one, and
    the latest hours are there although later lines may still raise them.
    """
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, treatments bigint"
    lines = parse_treatment_feed(feed_stream(spark, landing, max_files_per_trigger))
    timed = _accepted(lines, _people(person_feed)).withColumn("event_time", _as_instant("treated_at"))
    hourly = (timed.withWatermark("event_time", lateness)
              .dropDuplicates([*_FACT, "event_time"])
              .groupBy(F.window("event_time", "1 hour"))
              .agg(F.count(F.lit(1)).alias("treatments"))
              .select(_as_wall_clock(F.col("window.start")).alias("window_start"),
                      _as_wall_clock(F.col("window.end")).alias("window_end"), "treatments"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={epoch_id}")

    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{sink}/batch=-1")
    _run(hourly.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return (spark.read.schema(schema).parquet(sink).groupBy("window_start", "window_end")
            .agg(F.max("treatments").alias("treatments")))
