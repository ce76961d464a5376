"""Social-wall analysis: nested wall snapshots → group/post pairs → posts → reports.

``wall_snapshots`` holds one wall file per row: ``file_key``, ``groups[]`` and
``items[]`` (posts with nested counters). The same post appears in many
snapshots with growing counters.

Pair tables follow the file layout (every group of a file with every post of
the file). Reports that only need counts avoid materialising the pairs: a
file contributes ``|items|`` pairs to each of its groups.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lakeloom.operators.nested import explode_pairs, flatten_structs
from lakeloom.session import shared_dir
from lakeloom.sinks.tables import overwrite_table
from lakeloom.sources.tables import table_path

COUNTER = T.StructType([T.StructField("count", T.LongType())])
GROUP = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("type", T.StringType()),
])
ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("from_id", T.LongType()),
    T.StructField("date", T.LongType()),
    T.StructField("post_type", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("comments", COUNTER),
    T.StructField("likes", COUNTER),
    T.StructField("reposts", COUNTER),
    T.StructField("views", COUNTER),
])
WALL_SCHEMA = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("groups", T.ArrayType(GROUP)),
    T.StructField("items", T.ArrayType(ITEM)),
])
POST_COLUMNS = ("date", "text", "comments", "likes", "reposts")
METRICS = ("comments", "likes", "reposts")


def read_walls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wall snapshot files under the declared nested schema (unused fields pruned)."""
    return spark.read.schema(WALL_SCHEMA).parquet(table_path(base_dir, "wall_snapshots"))


def read_walls_json(spark: SparkSession, paths) -> DataFrame:
    """Wall files as JSON (one document per file), with their path as ``file_key``."""
    df = spark.read.schema(WALL_SCHEMA).json(paths, multiLine=True, recursiveFileLookup=True)
    return df.withColumn("file_key", F.col("_metadata.file_path"))


def _below(path: Column, root: str) -> Column:
    """The part of a file's path below the folder ``root``."""
    return F.substring_index(path, re.sub(r"^\w+:(//[^/]*)?", "", root.rstrip("/")) + "/", -1)


def read_wall_archive(spark: SparkSession, root: str) -> DataFrame:
    """All wall files below ``root``; ``file_key`` is the path from there."""
    path = F.url_decode(F.replace("file_key", F.lit("+"), F.lit("%2B")))
    return read_walls_json(spark, root).withColumn("file_key", _below(path, root))


# --------------------------------------------------------------------------- pairs and posts

def group_post_pairs(walls: DataFrame) -> DataFrame:
    """Every (group, post) pair of every file, flattened into prefixed columns."""
    pairs = explode_pairs(walls, "groups", "items", keep=("file_key",))
    return flatten_structs(pairs, depth=2)


def wall_group_post_pairs_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return group_post_pairs(read_walls(spark, base_dir))


def posts(walls: DataFrame) -> DataFrame:
    """Distinct ``(date, text, comments, likes, reposts)`` tuples of posts.

    A post only counts in files that have at least one group (as in the pair
    table); the distinct tuples are the same whether or not every group is
    paired, so only the posts are exploded.
    """
    items = (walls.filter(F.size("groups") > 0)
             .select(F.explode("items").alias("i")))
    return items.select(
        F.timestamp_seconds(F.col("i.date")).alias("date"),
        F.col("i.text").alias("text"),
        F.col("i.comments.count").alias("comments"),
        F.col("i.likes.count").alias("likes"),
        F.col("i.reposts.count").alias("reposts"),
    ).distinct()


def wall_posts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the posts table from the snapshots and store it; returns the stored rows."""
    return overwrite_table(posts(read_walls(spark, base_dir)), shared_dir(spark, "tables", "wall_posts"))


def _posts(spark, base_dir):
    return posts(read_walls(spark, base_dir))


# --------------------------------------------------------------------------- history of posts

def snapshot_time(file_key: Column) -> Column:
    """When a wall file was taken, from the end of its folder's name (UTC); null without a valid time."""
    stamp = F.regexp_extract(F.substring_index(file_key, "/", 1), r"-(\d{4}(-\d\d){5}-\d{6})\z", 1)
    return F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyy-MM-dd-HH-mm-ss-SSSSSSX"))


def undated_files(spark: SparkSession, root: str) -> DataFrame:
    """``file_key`` of the files below ``root`` that :func:`post_history` cannot place in time; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return files.select(_below(F.col("path"), root).alias("file_key")).where(snapshot_time(F.col("file_key")).isNull())


def post_history(walls: DataFrame) -> DataFrame:
    """Every post followed through the snapshots, whatever order they are read in.

    Returns when a post was first and last seen and in how many files, its
    latest date, text and counters, and the likes gained in between. Files
    without a valid time and elements without owner or id are left out.
    """
    seen = walls.select("file_key", snapshot_time(F.col("file_key")).alias("time"),
                        F.posexplode("items").alias("place", "i")).where(
        "time IS NOT NULL AND i.owner_id IS NOT NULL AND i.id IS NOT NULL")
    order = ("time", "file_key", "place")
    counters = [F.col(f"i.{name}.count").alias(name) for name in (*METRICS, "views")]
    posts = seen.groupBy("i.owner_id", F.col("i.id").alias("post_id")).agg(
        F.min(F.struct(*order, F.col("i.likes.count").alias("likes"))).alias("first"),
        F.max(F.struct(*order, "i.date", "i.text", *counters)).alias("last"),
        F.count_distinct("file_key").alias("n_files"))
    return posts.select(
        "owner_id", "post_id", F.col("first.time").alias("first_seen"), F.col("last.time").alias("last_seen"), "n_files",
        F.timestamp_seconds("last.date").alias("date"), "last.text", *[f"last.{c}" for c in (*METRICS, "views")],
        (F.col("last.likes") - F.col("first.likes")).alias("likes_gained"))


# --------------------------------------------------------------------------- pair reports

def posts_per_group(walls: DataFrame) -> DataFrame:
    """Pairs per (group name, type): each group element of a file counts ``|items|``."""
    per_group = (walls.select(F.explode("groups").alias("g"), F.size("items").alias("k"))
                 .filter(F.col("k") > 0))
    return per_group.groupBy(
        F.col("g.name").alias("groups_name"), F.col("g.type").alias("groups_type")
    ).agg(F.sum("k").cast("bigint").alias("n"))


def posts_per_group_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts_per_group(read_walls(spark, base_dir))


def posts_by_group_text(walls: DataFrame, post_id: int, name_part: str) -> DataFrame:
    """Pairs of one post id in groups whose name contains ``name_part``.

    Both arrays are filtered inside each row before the pairs are formed.
    """
    narrowed = walls.select(
        "file_key",
        F.filter("groups", lambda g: g["name"].contains(name_part)).alias("groups"),
        F.filter("items", lambda i: i["id"] == F.lit(post_id)).alias("items"),
    )
    return group_post_pairs(narrowed)


def posts_by_group_text_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of the most re-captured post, in groups sharing its group's first name word."""
    walls = read_walls(spark, base_dir)
    pick = (walls.filter(F.size("groups") > 0)
            .select(F.element_at("groups", 1)["name"].alias("g"), F.explode("items").alias("i"))
            .groupBy(F.col("i.id").alias("id")).agg(F.count(F.lit(1)).alias("n"), F.min("g").alias("g"))
            .orderBy(F.desc("n"), F.asc("id")).limit(1).collect())
    if not pick:
        return posts_by_group_text(walls, -1, "")
    word = (pick[0]["g"] or "").split(" ")[0]
    return posts_by_group_text(walls, pick[0]["id"], word)


# --------------------------------------------------------------------------- post reports

def top_posts(p: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` posts by each metric, ties by date, text and the other counters.

    Each post is emitted once per metric with that metric's sort keys, and one
    window partitioned by metric ranks them: a single pass over the posts,
    with a per-task group limit before the shuffle so at most ``n`` rows per
    metric and task move.
    """
    per_metric = []
    for metric in METRICS:
        o1, o2 = [m for m in METRICS if m != metric]
        per_metric.append(F.struct(F.lit(metric).alias("metric"), F.col(metric).alias("v"),
                                   F.col(o1).alias("o1"), F.col(o2).alias("o2")))
    stacked = p.select(*POST_COLUMNS, F.explode(F.array(*per_metric)).alias("m")).select(
        "m.metric", "m.v", "m.o1", "m.o2", *POST_COLUMNS)
    w = Window.partitionBy("metric").orderBy(
        F.desc_nulls_last("v"), F.asc_nulls_last("date"), F.asc_nulls_last("text"),
        F.desc_nulls_last("o1"), F.desc_nulls_last("o2"))
    return (stacked.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("metric", "rank", *POST_COLUMNS))


def top_posts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_posts(_posts(spark, base_dir))


def utc_weekday(ts: Column) -> Column:
    """Day of the week in UTC, Sunday = 1 … Saturday = 7, whatever the session
    time zone (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_seconds(ts) / 86400)
    return (F.pmod(days + 4, F.lit(7)) + 1).cast("int")


def engagement_by_weekday(p: DataFrame) -> DataFrame:
    return p.groupBy(utc_weekday(F.col("date")).alias("weekday")).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in METRICS])


def engagement_by_weekday_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement_by_weekday(_posts(spark, base_dir))


def _corr(a: str, b: str) -> Column:
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = (F.when(both, F.col(c)).cast("double") for c in (a, b))
    # Null without a variance on either side.
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def engagement_correlation(p: DataFrame) -> DataFrame:
    return p.agg(
        _corr("likes", "reposts").alias("corr_likes_reposts"),
        _corr("likes", "comments").alias("corr_likes_comments"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def engagement_correlation_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement_correlation(_posts(spark, base_dir))


def engagement_timeline(p: DataFrame) -> DataFrame:
    return p.select("date", "likes", "reposts").orderBy("date")


def engagement_timeline_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement_timeline(_posts(spark, base_dir))


def post_word_freq(p: DataFrame, low: int = 50, high: int = 1000, min_len: int = 4) -> DataFrame:
    """Words of at least ``min_len`` characters, split on single spaces, counted in a band."""
    words = p.filter(F.col("text").isNotNull()).select(F.explode(F.split("text", " ")).alias("word"))
    counts = words.filter(F.length("word") >= min_len).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n").between(low, high))


def post_word_freq_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return post_word_freq(_posts(spark, base_dir))


# --------------------------------------------------------------------------- SQL statements of the results

_SQL_PAIRS = """
SELECT w.file_key, g, i FROM wall_snapshots w,
     LATERAL (SELECT unnest(w.groups) AS g), LATERAL (SELECT unnest(w.items) AS i)
"""

POSTS_PER_GROUP_SQL = f"""
SELECT g.name AS groups_name, g.type AS groups_type, CAST(count(*) AS BIGINT) AS n
FROM ({_SQL_PAIRS}) GROUP BY g.name, g.type
"""

WALL_POSTS_SQL = f"""
SELECT DISTINCT make_timestamp(i.date * 1000000) AS date, i.text AS text,
       i.comments.count AS comments, i.likes.count AS likes, i.reposts.count AS reposts
FROM ({_SQL_PAIRS})
"""

ENGAGEMENT_BY_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek(date) + 1 AS INTEGER) AS weekday, CAST(sum(comments) AS BIGINT) AS comments,
       CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(reposts) AS BIGINT) AS reposts
FROM ({WALL_POSTS_SQL}) GROUP BY 1
"""

WALL_GROUP_POST_PAIRS_SQL = f"""
SELECT file_key, g.id AS groups_id, g.name AS groups_name, g.screen_name AS groups_screen_name,
       g.type AS groups_type, i.id AS items_id, i.owner_id AS items_owner_id,
       i.from_id AS items_from_id, i.date AS items_date, i.post_type AS items_post_type,
       i.text AS items_text, i.comments.count AS items_comments_count,
       i.likes.count AS items_likes_count, i.reposts.count AS items_reposts_count,
       i.views.count AS items_views_count
FROM ({_SQL_PAIRS})
"""

ENGAGEMENT_TIMELINE_SQL = f"SELECT date, likes, reposts FROM ({WALL_POSTS_SQL})"

ENGAGEMENT_CORRELATION_SQL = f"""
SELECT CASE WHEN count(*) FILTER (WHERE likes IS NOT NULL AND reposts IS NOT NULL) >= 2
             AND NOT isnan(corr(likes, reposts)) THEN corr(likes, reposts) END AS corr_likes_reposts,
       CASE WHEN count(*) FILTER (WHERE likes IS NOT NULL AND comments IS NOT NULL) >= 2
             AND NOT isnan(corr(likes, comments)) THEN corr(likes, comments) END AS corr_likes_comments,
       CAST(count(*) AS BIGINT) AS n_rows
FROM ({WALL_POSTS_SQL})
"""

POST_WORD_FREQ_SQL = f"""
SELECT w AS word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(string_split(text, ' ')) AS w FROM ({WALL_POSTS_SQL}) WHERE text IS NOT NULL)
WHERE length(w) > 3
GROUP BY w HAVING count(*) BETWEEN 50 AND 1000
"""


def _top_posts_sql(metric: str) -> str:
    o1, o2 = [m for m in METRICS if m != metric]
    return f"""
SELECT '{metric}' AS metric,
       CAST(row_number() OVER (ORDER BY {metric} DESC NULLS LAST, date ASC NULLS LAST,
                               text ASC NULLS LAST, {o1} DESC NULLS LAST, {o2} DESC NULLS LAST)
            AS INTEGER) AS rank,
       date, text, comments, likes, reposts
FROM ({WALL_POSTS_SQL}) QUALIFY rank <= 5
"""


TOP_POSTS_SQL = " UNION ALL ".join(f"({_top_posts_sql(m)})" for m in METRICS)

POSTS_BY_GROUP_TEXT_SQL = f"""
WITH fi AS (SELECT w.groups[1].name AS g, unnest(w.items) AS i FROM wall_snapshots w WHERE len(w.groups) > 0),
     pick AS (SELECT i.id AS id, min(g) AS g FROM fi GROUP BY i.id ORDER BY count(*) DESC, i.id LIMIT 1),
     pairs AS ({WALL_GROUP_POST_PAIRS_SQL})
SELECT * FROM pairs
WHERE items_id = (SELECT id FROM pick)
  AND contains(groups_name, split_part(coalesce((SELECT g FROM pick), ''), ' ', 1))
"""
