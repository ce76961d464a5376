"""Reports over small rows made up for the tests."""

import datetime
import json
import math
import os
import statistics

from pyspark.sql import functions as F

from lakeloom.plans import documents, lake, markets, quote_pricing, social, warehouse


def test_server_start_times(spark):
    took = lambda s: f"User ann took {s} seconds to start"
    rows = [("904", took(n), "a") for n in range(1, 21)] + [
        ("963", took("2.5"), None), ("963", "took  seconds to start", "b"), ("1", took(9), "c"), ("904", None, "a")]
    parsed = spark.createDataFrame(rows, "event_code string, message string, img string")
    found = {r.img: tuple(r)[1:] for r in warehouse.server_start_times(parsed).collect()}
    assert found == {"a": (20, 10.0, 19.0, 20.0), None: (1, 2.5, 2.5, 2.5)}


def test_user_retention(spark):
    times = [("ann", "2023-11-30 23:00:00"), ("ann", "2024-01-01 00:00:00"), ("ann", "2024-01-31 10:00:00"),
             ("bob", "2023-11-01 00:00:00"), ("Bob", "2024-01-05 00:00:00"), ("eve", None)]
    facts = spark.createDataFrame(times, "login string, t string").selectExpr("login", "CAST(t AS timestamp) AS timestamp")
    nov, jan = datetime.date(2023, 11, 1), datetime.date(2024, 1, 1)
    assert {tuple(r) for r in warehouse.user_retention(facts).collect()} == {
        (nov, 0, 2, 1.0), (nov, 2, 1, 0.5), (jan, 0, 1, 1.0)}


def test_courses_find_their_staff(spark):
    docs = spark.createDataFrame([(1, "Ann  Lee"), (1, "Ann  Lee"), (2, "Bo Straße"), (3, "Cy"), (4, "cy"), (None, "Di"), (5, None)],
                                 "Id long, FullName string")
    links = [(1, "Bo Straße", "a"), (None, " ann\u00a0LEE ", "b"), (9, "BO STRASSE", "c"), (9, "CY", "d"),
             (None, "Di", "e"), (None, None, "f"), (None, None, "f")]
    found = documents.match_courses(docs, spark.createDataFrame(links, "Id long, FullName string, Course string")).collect()
    assert sorted((r.Course, r.staff_id, r.match) for r in found) == [
        ("a", 1, "id"), ("b", 1, "name"), ("c", 2, "name"), ("d", None, "ambiguous"), ("e", None, "unknown"),
        ("f", None, "unknown"), ("f", None, "unknown")]


def test_migration_status(spark):
    rows = [("old", "f/a", 1), ("old", "f/b/c", 2), ("old", "f/d", 4), ("new", "f/a", 1), ("new", "f/b/c", 3),
            ("old", "top", 0), ("new", "top", 0), ("new", "g/only", 5), ("other", "f/d", 4)]
    listing = spark.createDataFrame(rows, "bucket string, key string, size long")
    assert {tuple(r) for r in lake.migration_status(listing, "old", "new").collect()} == {
        ("f", 3, 1, 1, 1, 6, False), ("", 1, 1, 0, 0, 0, True)}


def test_room_peak_load(spark, scratch):
    event = lambda room, start, end, subject="a": {
        "Start": start, "End": end, "Subject": subject, "LocationsDisplayText": room}
    day = "2024-03-31T"
    events = [event("hall", day + "09:00:00", day + "10:00:00"), event("hall", day + "09:00:00", day + "10:00:00"),
              event("hall", day + "10:00:00", day + "11:00:00"), event("hall", day + "10:30:00", "2024-04-02T01:00:00"),
              event("hall", "2024-04-01T23:30:00", "2024-04-02T00:30:00"), event("lab", day + "09:00:00", day + "09:00:00"),
              event("lab", day + "02:30:00", day + "03:30:00"), event("lab", "2024-02-30T09:00:00", day + "09:00:00"),
              event(None, day + "09:00:00", day + "10:00:00")]
    with open(f"{scratch}/events.json", "w") as f:
        json.dump(events, f)
    found = documents.room_peak_load(documents.read_timetable_json(spark, scratch)).collect()
    assert {tuple(r) for r in found} == {("hall", 4, 2, datetime.datetime(2024, 3, 31, 10, 30), 90.0),
                                         ("lab", 1, 1, datetime.datetime(2024, 3, 31, 2, 30), 0.0)}


def test_post_history(spark, scratch):
    post = lambda likes, text, **more: {"id": 1, "owner_id": -5, "date": 60, "text": text,
                                        "likes": None if likes is None else {"count": likes}, **more}
    files = {"b c+d-2023-01-02-00-00-00-000001/walls/w.json": [post(7, "new"), post(9, "newer"), {"id": 2}],
             "a-2023-01-01-00-00-00-000000/w.json": [post(4, "old")], "a-2023-13-01-00-00-00-000000/w.json": [post(1, "undated")],
             "a-2023-01-03-00-00-00-000000/w.json": None}
    for key, items in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{key}"))
        with open(f"{scratch}/{key}", "w") as f:
            json.dump({"count": 1, "items": items}, f)
    row, = social.post_history(social.read_wall_archive(spark, scratch)).collect()
    assert tuple(row) == (-5, 1, datetime.datetime(2023, 1, 1), datetime.datetime(2023, 1, 2, 0, 0, 0, 1), 2,
                          datetime.datetime(1970, 1, 1, 0, 1), "newer", None, 9, None, None, 5)
    assert [r.file_key for r in social.undated_files(spark, scratch).collect()] == ["a-2023-13-01-00-00-00-000000/w.json"]


def test_sector_volatility(spark, scratch):
    quotes = spark.createDataFrame([
        ("A", "01/31/2024", 10.0), ("A", "02/01/2024", 11.0), ("A", "02/05/2024", 11.0), ("B", "02/01/2024", 0.0),
        ("B", "02/02/2024", 5.0), ("B", "02/03/2024", 10.0), ("C", "02/01/2024", 1.0), ("C", "02/02/2024", 2.0)],
        "base_symbol string, date string, base_price float")
    with open(f"{scratch}/profiles.csv", "w") as f:
        f.write("Ticker,Sector,Industry,Country,MarketCap\nA,Tech,x,US,1\nA,Tech,x,UK,1\nB,Tech,x,US,\nB,,x,US,1\nC ,Tech,x,US,1\n")
    found = markets.sector_volatility(quotes, markets.read_profiles_csv(spark, scratch)).collect()
    february = datetime.date(2024, 2, 1)
    assert {(r.Sector, r.month, r.n_symbols, r.n_returns, r.volatility and round(r.volatility, 6)) for r in found} == {
        ("Tech", february, 2, 3, round(statistics.stdev([0.1, 0, 1]), 6)), (None, february, 1, 1, None)}


def test_new_quotes_are_priced_without_their_own_prices(spark, odd_dir, scratch):
    quotes = markets.quotes(spark, odd_dir)
    features = markets.option_row_features(quotes).where("date IS NOT NULL")
    quote_pricing.train_price_model(features, scratch)
    priced = quote_pricing.price_quotes(features, scratch).where("date >= '2023-12-01'")
    hidden = features.withColumns({"bid_ask_mean": F.lit(None).cast("double")})
    blind = quote_pricing.price_quotes(hidden, scratch).where("date >= '2023-12-01'")
    both = [sorted((r.option_symbol, r.date, r.prediction) for r in rows.collect()) for rows in (priced, blind)]
    assert both[0] == both[1] and all(math.isfinite(p) for *_, p in both[0])
