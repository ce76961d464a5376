"""Loading the warehouse by day of delivery, over the stored log lines and a few made-up ones."""

import datetime

from pyspark.sql import functions as F

from lakeloom.plans import deliveries, warehouse


def contents(spark, folder, *names):
    return {name: sorted(map(str, deliveries.stored(spark, folder, name).collect())) for name in names or deliveries.SCHEMAS}


def test_all_at_once_equals_one_load_per_part(spark, odd_dir, scratch):
    raw = warehouse.read_raw_logs(spark, odd_dir)
    deliveries.load_deliveries(raw, f"{scratch}/once")
    day, cut = deliveries.delivery_day(F.col("date")), F.lit("2024-02-01")
    deliveries.load_deliveries(raw.where(day < cut), f"{scratch}/parts")
    report = deliveries.load_deliveries(raw, f"{scratch}/parts")  # holds the stored days once more
    assert contents(spark, f"{scratch}/once") == contents(spark, f"{scratch}/parts")
    facts = warehouse.activity_facts(raw)
    sums = report.agg(*[F.sum(c) for c in ("n_lines", "n_facts", "n_new_users", "n_new_instances")]).first()
    assert tuple(sums) == (raw.count(), facts.count(), warehouse.dim_users(facts).count(), warehouse.dim_instances(facts).count())


def test_delivery_day(spark):
    texts = {"1696118399.999999": datetime.date(2023, 9, 30), "1696118400.000000": datetime.date(2023, 10, 1),
             "-1": datetime.date(1969, 12, 31), "soon": None, "": None, "NaN": None, None: None, "1e30": None}
    rows = spark.createDataFrame([(t,) for t in texts], "date string")
    assert {r.date: r.day for r in rows.withColumn("day", deliveries.delivery_day(F.col("date"))).collect()} == texts
