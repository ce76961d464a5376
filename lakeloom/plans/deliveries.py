"""Loading the activity warehouse delivery by delivery.

Each day of deliveries adds its facts, and the users and instances that were
not stored yet. All tables are partitioned by day of delivery, and a day counts
as stored once it has a row in ``days``, which is written last. A load that
broke off is therefore repeated as a whole, replacing what it had written, and
a stored day is never loaded again.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.plans import warehouse
from lakeloom.session import checkpointed, fresh_dir
from lakeloom.sinks.tables import append_table, replace_partitions

USER = ("login",)
INSTANCE = ("hub", "img", "host")
SCHEMAS = {
    "logs": "timestamp timestamp, hub string, img string, host string, event_code int, event_type string, log string, "
            "login string, day date",
    "users": "login string, name string, email string, day date",
    "instances": "hub string, img string, host string, day date",
    "days": "day date, n_lines bigint, n_facts bigint, n_new_users bigint, n_new_instances bigint",
}


def delivery_day(date: Column) -> Column:
    """UTC date of epoch seconds given as text; null if they are no number."""
    days = F.floor(date.try_cast("decimal(20,6)") / 86400)
    return F.when(days.between(-719162, 2932896), F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int")))


def stored(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``out_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{out_dir}/{name}")


def _same(left: DataFrame, right: DataFrame, columns: tuple[str, ...]) -> Column:
    return reduce(and_, [left[c].eqNullSafe(right[c]) for c in columns])


def _first_seen(facts: DataFrame, known: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Different values of ``columns`` that ``known`` lacks, with the day that had them first (a null day is last)."""
    first = F.min(F.struct(F.col("day").isNull(), F.col("day")))["day"]
    seen = facts.groupBy(*columns).agg(first.alias("day"))
    return seen.join(known, _same(seen, known, columns), "left_anti")


def load_deliveries(raw: DataFrame, out_dir: str) -> DataFrame:
    """Load the days of ``raw`` that ``out_dir`` does not hold yet; returns the report on all stored days.

    Several days in one call give the same tables as one call for each in
    order. The report counts, per day: delivered lines, facts, and users and
    instances that no day before had.
    """
    spark = raw.sparkSession
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{out_dir}/{name}")
    raw = raw.withColumn("day", delivery_day(F.col("date")))
    done = stored(spark, out_dir, "days").select("day")
    lines = raw.groupBy("day").agg(F.count("*").alias("n_lines"))
    lines = checkpointed(lines.join(done, _same(lines, done, ("day",)), "left_anti"))  # one row a day
    fresh = raw.join(lines.select("day"), _same(raw, lines, ("day",)), "left_semi")
    replace_partitions(warehouse.activity_facts(fresh, keep=("day",)), f"{out_dir}/logs", "day")

    def committed(name: str) -> DataFrame:
        rows = stored(spark, out_dir, name)
        return rows.join(done, _same(rows, done, ("day",)), "left_semi")

    facts = stored(spark, out_dir, "logs")
    facts = facts.join(lines.select("day"), _same(facts, lines, ("day",)), "left_semi")
    users = checkpointed(_first_seen(facts, committed("users"), USER))
    instances = checkpointed(_first_seen(facts, committed("instances"), INSTANCE))
    login = F.col("login")
    replace_partitions(users.select("login", warehouse.display_name(login).alias("name"),
                                    warehouse.email_of(login).alias("email"), "day"), f"{out_dir}/users", "day")
    replace_partitions(instances, f"{out_dir}/instances", "day")

    report = lines
    for counted, column in ((facts, "n_facts"), (users, "n_new_users"), (instances, "n_new_instances")):
        n = counted.groupBy(F.col("day").alias("_day")).agg(F.count("*").alias(column))
        report = report.join(n, F.col("day").eqNullSafe(F.col("_day")), "left").drop("_day")
    append_table(report.na.fill(0, ["n_facts", "n_new_users", "n_new_instances"]), f"{out_dir}/days")
    return stored(spark, out_dir, "days")


def warehouse_daily_append_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all delivered hub log lines into new tables and report what each day added."""
    return load_deliveries(warehouse.read_raw_logs(spark, base_dir), fresh_dir(spark, "deliveries"))
