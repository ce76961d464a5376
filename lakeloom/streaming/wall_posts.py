"""Incremental maintenance of the posts table as wall snapshot files arrive.

Each batch turns its files into post tuples as the batch job does; a
streaming de-duplication keeps every tuple seen so far in the state store
(checkpointed with the query), so a tuple reaches the table only once. The
file sink commits each batch atomically through its metadata log; after a
stop, the query resumes from the checkpoint and the table ends the same.

The seen-tuple state grows with the number of distinct posts; on large
deployments configure the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeloom.plans import social
from lakeloom.session import stream_dir
from lakeloom.sources.tables import stream_source_path, table_path


def start_posts_stream(spark: SparkSession, source_path: str, table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(social.WALL_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    walls = reader.load(source_path)
    writer = (social.posts(walls).writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_posts_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(
        "date timestamp, text string, comments bigint, likes bigint, reposts bigint").parquet(table_dir)


def maintain_posts(spark: SparkSession, source_path: str, table_dir: str, checkpoint_dir: str,
                   **kwargs) -> DataFrame:
    query = start_posts_stream(spark, source_path, table_dir, checkpoint_dir, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_posts_table(spark, table_dir)


def wall_posts_incremental_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The posts table of ``wall_snapshots``; called again, it reads only files that are new."""
    source = stream_source_path(spark, table_path(base_dir, "wall_snapshots"))
    work = stream_dir(spark, "wall_posts", source)
    return maintain_posts(spark, source, f"{work}/posts", f"{work}/checkpoint")
