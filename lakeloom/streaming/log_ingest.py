"""Incremental ingestion of hub log files into the logs fact table.

Each micro-batch parses and classifies its lines exactly as the batch
warehouse job does (no aggregation, no watermark) and writes them as one
folder named after the batch id. A batch replayed after a failure rewrites
its own folder, and the checkpoint records which files were processed, so a
stop and restart neither loses nor doubles a line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeloom.functions.logs import header_timestamp
from lakeloom.plans import warehouse
from lakeloom.session import stream_dir
from lakeloom.sources.tables import stream_source_path, table_path


def _batch_writer(table_dir: str, rows: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows(batch).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
    return write


def start_log_ingest(spark: SparkSession, source_path: str, table_dir: str, checkpoint_dir: str,
                     fmt: str = "parquet", max_files_per_trigger: int | None = None,
                     available_now: bool = True, rows: Callable[[DataFrame], DataFrame] = warehouse.activity_facts) -> StreamingQuery:
    """Start the stream from ``source_path`` (a folder of raw log files); each batch stores its ``rows``.

    The input is read under the declared all-string schema. With
    ``available_now`` the query processes what is present and stops;
    otherwise it keeps polling for new files.
    """
    reader = spark.readStream.schema(warehouse.RAW_LOG_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        from lakeloom.sources.csv import lossless_options
        opts = lossless_options()
        opts["emptyValue"] = ""
        reader = reader.options(**opts)
    lines = reader.load(source_path)
    writer = (lines.writeStream.foreachBatch(_batch_writer(table_dir, rows))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_fact_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested facts (all committed batches)."""
    return spark.read.parquet(table_dir).select(*warehouse.FACT_COLUMNS)


def catch_up(spark: SparkSession, source_path: str, table_dir: str, checkpoint_dir: str, **kwargs) -> None:
    """Run the stream until it has read all files that are there."""
    query = start_log_ingest(spark, source_path, table_dir, checkpoint_dir, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_all(spark: SparkSession, source_path: str, table_dir: str, checkpoint_dir: str,
               **kwargs) -> DataFrame:
    catch_up(spark, source_path, table_dir, checkpoint_dir, **kwargs)
    return read_fact_table(spark, table_dir)


def hour_counts(raw: DataFrame) -> DataFrame:
    """``n_lines``, ``n_warnings`` and ``n_errors`` of the raw lines per ``hub`` and ``hour`` of their header time."""
    parsed = warehouse.parse_log_lines(raw, ("head", "ts", "hub"))
    return (parsed.select("hub", F.date_trunc("hour", header_timestamp(F.col("ts"))).cast("timestamp_ntz").alias("hour"), "head")
            .where("hour IS NOT NULL").groupBy("hub", "hour").agg(
                F.count("*").alias("n_lines"), F.count_if(F.col("head") == "W").alias("n_warnings"),
                F.count_if(F.col("head") == "E").alias("n_errors")))


def problem_hours(spark: SparkSession, source_path: str, table_dir: str, checkpoint_dir: str, **kwargs) -> DataFrame:
    """Warnings and errors per hub and hour of all lines streamed so far.

    Every batch stores its own counts, which are added up on reading. So a line
    counts in its hour however late it comes, nothing waits in a state store,
    and a batch that runs again replaces its counts.
    """
    catch_up(spark, source_path, table_dir, checkpoint_dir, rows=hour_counts, **kwargs)
    counts = ("n_lines", "n_warnings", "n_errors")
    return spark.read.parquet(table_dir).groupBy("hub", "hour").agg(*(F.sum(c).alias(c) for c in counts))


def hub_problem_hours_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problem hours of ``hub_log_lines``; called again, it reads only files that are new."""
    source = stream_source_path(spark, table_path(base_dir, "hub_log_lines"))
    work = stream_dir(spark, "problem_hours", source)
    return problem_hours(spark, source, f"{work}/hours", f"{work}/checkpoint")


def log_stream_ingest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``hub_log_lines`` into the fact table of that folder; called again, it reads only files that are new."""
    source = stream_source_path(spark, table_path(base_dir, "hub_log_lines"))
    work = stream_dir(spark, "log_ingest", source)
    return ingest_all(spark, source, f"{work}/logs", f"{work}/checkpoint")


HUB_PROBLEM_HOURS_SQL = f"""
WITH lines AS (SELECT hub, head, CASE WHEN regexp_full_match(ts, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d\\.\\d{{3}}')
                                      THEN TRY_CAST(ts AS TIMESTAMP) END AS t
               FROM ({warehouse.PARSE_LOG_LINES_SQL}))
SELECT hub, CAST(date_trunc('hour', t) AS TIMESTAMP) AS hour, count(*) AS n_lines, count(*) FILTER (WHERE head = 'W') AS n_warnings,
       count(*) FILTER (WHERE head = 'E') AS n_errors
FROM lines WHERE t IS NOT NULL GROUP BY ALL
"""
