"""Document analytics over staff records, course links and timetable events.

Staff records are nested documents (``Id, FullName, Employments[]``). The
document-store operations become DataFrame operations: match → ``filter``,
text search → token arrays, unwind → ``explode``, lookup → grouped left join,
insert with unique ids → content hash plus anti join.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lakeloom.functions.text import split_ws
from lakeloom.operators.nested import expand_struct
from lakeloom.operators.relational import top_n
from lakeloom.session import shared_dir
from lakeloom.sinks.tables import overwrite_table
from lakeloom.sources.tables import read_table, table_path

EMPLOYMENT = T.StructType([
    T.StructField("Position", T.StringType()),
    T.StructField("Department", T.StringType()),
    T.StructField("Rate", T.DoubleType()),
])
STAFF_SCHEMA = T.StructType([
    T.StructField("Id", T.LongType()),
    T.StructField("FullName", T.StringType()),
    T.StructField("Employments", T.ArrayType(EMPLOYMENT)),
])
# Maximal runs of Unicode letters and decimal digits.
NAME_TOKEN_RE = r"[\p{L}\p{Nd}]+"


# --------------------------------------------------------------------------- loading

def read_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff documents under the declared nested schema."""
    return spark.read.schema(STAFF_SCHEMA).parquet(table_path(base_dir, "staff_records"))


def read_staff_json(spark: SparkSession, path: str) -> DataFrame:
    """Staff documents from JSON files holding one array (or one document per line)."""
    return spark.read.schema(STAFF_SCHEMA).json(path, multiLine=True)


def distinct_documents(docs: DataFrame) -> DataFrame:
    return docs.select("Id", "FullName", "Employments").distinct()


def with_content_id(docs: DataFrame) -> DataFrame:
    """Add ``_id``: a SHA-256 digest of the whole document.

    The JSON rendering keeps element order and tells a NULL array (field
    left out) from an empty one (``[]``), so only identical documents share an id.
    """
    body = F.to_json(F.struct("Id", "FullName", "Employments"))
    return docs.select(F.sha2(body, 256).alias("_id"), "Id", "FullName", "Employments")


def insert_documents(docs: DataFrame, collection_dir: str) -> tuple[DataFrame, DataFrame]:
    """Add documents not yet in the collection; return (collection, conflicts).

    Ids derive from content, so loading the same documents again adds nothing
    and reports each of them as a conflict. Identical repeats within one
    load collapse to one document.
    """
    spark = docs.sparkSession
    incoming = with_content_id(docs).dropDuplicates(["_id"])
    # Pin the files present before this load, so a recomputed task can never
    # see the rows this load appends.
    files = _existing_files(spark, collection_dir)
    existing = (spark.read.schema(with_content_id(docs).schema).parquet(*files).select("_id")
                if files else spark.createDataFrame([], "_id string"))
    fresh = incoming.join(existing, "_id", "left_anti")
    conflicts = incoming.join(existing, "_id", "left_semi")
    fresh.write.mode("append").parquet(collection_dir)
    return spark.read.parquet(collection_dir), conflicts


def _existing_files(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().toString() for st in fs.listStatus(hpath)
            if st.getPath().getName().endswith(".parquet")]


def staff_collection_load_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all staff documents into a new collection and return it."""
    target = shared_dir(spark, "collections", "staff-" + uuid.uuid4().hex[:12])
    collection, _ = insert_documents(read_staff(spark, base_dir), target)
    return collection


# --------------------------------------------------------------------------- queries

@functools.cache
def _folding() -> dict[str, str]:
    """What ``str.casefold`` makes of each letter that it changes."""
    return {c: c.casefold() for c in map(chr, range(0x110000)) if c.casefold() != c}


def _fold(token: Column) -> Column:
    """``token`` as ``str.casefold`` returns it."""
    one = {c: f for c, f in _folding().items() if len(f) == 1}
    more = {c: f for c, f in _folding().items() if len(f) > 1}
    spelt = F.create_map(*(F.lit(x) for pair in more.items() for x in pair))
    letters = F.transform(F.split(token, ""), lambda c: F.coalesce(spelt[c], c))
    return F.translate(F.when(token.rlike(f"[{''.join(more)}]"), F.array_join(letters, "")).otherwise(token),
                       "".join(one), "".join(one.values()))


def name_tokens(name: Column) -> Column:
    """Case-folded letter/digit runs of a name."""
    return F.transform(F.regexp_extract_all(name, F.lit(NAME_TOKEN_RE), 0), _fold)


def text_search(docs: DataFrame, terms: Sequence[str], prefix: bool = False) -> DataFrame:
    """Distinct documents whose name has a token equal to (or starting with) a term."""
    folded = sorted({t.casefold() for t in terms})
    tokens = name_tokens(F.col("FullName"))
    if prefix:
        hit = F.exists(tokens, lambda tok: F.exists(
            F.array(*map(F.lit, folded)), lambda term: tok.startswith(term)))
    else:
        hit = F.arrays_overlap(tokens, F.array(*map(F.lit, folded)))
    return distinct_documents(docs).filter(hit).select("Id", "FullName").distinct()


def common_name_tokens(docs: DataFrame, k: int = 2) -> list[str]:
    """The ``k`` most frequent name tokens (ties by token)."""
    counts = (distinct_documents(docs).select(F.explode(name_tokens(F.col("FullName"))).alias("t"))
              .groupBy("t").count())
    return [r["t"] for r in counts.orderBy(F.desc("count"), F.asc("t")).limit(k).collect()]


def staff_text_search_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents matching the two most common name words."""
    docs = read_staff(spark, base_dir)
    return text_search(docs, common_name_tokens(docs))


def position_counts(docs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most common positions over all employments of distinct documents."""
    jobs = distinct_documents(docs).select(F.explode("Employments").alias("e"))
    counts = jobs.groupBy(F.col("e.Position").alias("Position")).agg(F.count(F.lit(1)).alias("n"))
    return (top_n(counts, n, [F.desc("n"), F.asc_nulls_last("Position")])
            .orderBy("rank").select("Position", "n"))


def staff_position_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return position_counts(read_staff(spark, base_dir))


def duplicate_names(docs: DataFrame) -> DataFrame:
    """Full names shared by at least two distinct Ids."""
    return (docs.select("FullName", "Id").distinct()
            .groupBy("FullName").agg(F.count("Id").alias("n_ids"))
            .filter(F.col("n_ids") >= 2))


def duplicate_staff_names_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_names(read_staff(spark, base_dir))


def course_lookup(docs: DataFrame, courses: DataFrame, name: str | None = None) -> DataFrame:
    """Every distinct document with its course rows nested as ``related_courses``.

    Courses of the documents' Ids are grouped per Id first (one small array
    each), then left-joined with NULL-safe key equality; documents without
    courses get ``[]``.
    """
    d = distinct_documents(docs)
    if name is not None:
        d = d.filter(F.col("FullName") == F.lit(name))
    ids = d.select(F.col("Id").alias("known_id")).distinct()
    wanted = courses.join(ids, F.col("Id").eqNullSafe(F.col("known_id")), "left_semi")
    nested = wanted.groupBy(F.col("Id").alias("cid")).agg(
        F.array_sort(F.collect_list(F.struct("Course", "FullName"))).alias("related_courses"))
    joined = d.join(nested, d["Id"].eqNullSafe(nested["cid"]), "left")
    empty = F.array().cast("array<struct<Course:string,FullName:string>>")
    return joined.select("Id", "FullName", F.coalesce("related_courses", empty).alias("related_courses"))


def staff_course_lookup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return course_lookup(read_staff(spark, base_dir), read_table(spark, base_dir, "course_links"))


def comparable_name(name: Column) -> Column:
    """A name without regard to case and spacing."""
    return _fold(F.array_join(split_ws(name), " "))


def name_owners(docs: DataFrame) -> DataFrame:
    """Smallest and largest staff Id per comparable ``name``; they differ where several people share it."""
    return docs.where("Id IS NOT NULL AND FullName IS NOT NULL").groupBy(comparable_name(F.col("FullName")).alias("name")).agg(
        F.min("Id").alias("first_id"), F.max("Id").alias("last_id"))


def match_courses(docs: DataFrame, courses: DataFrame) -> DataFrame:
    """Every course link with the staff member it belongs to and how that was found.

    A link whose ``Id`` is a staff Id belongs to it (``id``). Otherwise its name
    decides, whatever its case and spacing: one staff Id of that name gets the
    link (``name``), several leave it ``ambiguous``, none ``unknown``.
    """
    ids = docs.where("Id IS NOT NULL").select(F.col("Id").alias("known_id")).distinct()
    single = F.col("first_id") == F.col("last_id")
    return (courses.withColumn("name", comparable_name(F.col("FullName"))).join(ids, F.col("Id") == F.col("known_id"), "left")
            .join(name_owners(docs), "name", "left")
            .select("Id", "FullName", "Course",
                    F.coalesce("known_id", F.when(single, F.col("first_id"))).alias("staff_id"),
                    F.when(F.col("known_id").isNotNull(), "id").when(single, "name")
                    .when(F.col("first_id").isNotNull(), "ambiguous").otherwise("unknown").alias("match")))


def course_staff_match_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_courses(read_staff(spark, base_dir), read_table(spark, base_dir, "course_links"))


def by_name(docs: DataFrame, name: str) -> DataFrame:
    return distinct_documents(docs).filter(F.col("FullName") == F.lit(name))


def staff_by_name_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of the most repeated full name (a real lookup on any data)."""
    docs = read_staff(spark, base_dir)
    top = (distinct_documents(docs).groupBy("FullName").count()
           .orderBy(F.desc("count"), F.asc("FullName")).limit(1).collect())
    return by_name(docs, top[0]["FullName"] if top else "")


# --------------------------------------------------------------------------- timetable

def read_timetable(spark, base_dir):
    return read_table(spark, base_dir, "timetable_slots")


TIMETABLE_SCHEMA = """Start string, End string, TimeIntervalString string, Subject string, AllDay boolean,
                      HasEducators boolean, EducatorsDisplayText string, LocationsDisplayText string"""


def read_timetable_json(spark: SparkSession, path: str) -> DataFrame:
    """Timetable events from JSON files that hold one array each."""
    return spark.read.schema(TIMETABLE_SCHEMA).json(path, multiLine=True)


def event_time(column: str) -> Column:
    """Local event time ``yyyy-MM-ddTHH:mm:ss`` as a timestamp; null if unreadable."""
    return F.when(F.col(column).rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"), F.col(column)).try_cast("timestamp_ntz")


def employments(docs: DataFrame) -> DataFrame:
    """One row per employment: ``Id`` and ``FullName`` of the person, ``Position``, ``Department`` and ``Rate``."""
    held = distinct_documents(docs).select("Id", "FullName", F.explode("Employments").alias("employment"))
    return expand_struct(held.where("employment IS NOT NULL"), "employment")


def department_teaching_load(jobs: DataFrame, docs: DataFrame, t: DataFrame) -> DataFrame:
    """Per department of ``jobs``: its staff, their summed rate, and the events and hours that they teach.

    An event belongs to the one person whose name it gives, whatever the case
    and spacing; names that several people share count for nobody. People with
    several departments count in each of them. All-day events and events
    without a readable duration are left out; identical rows are one event.
    """
    times = t.distinct().where("AllDay IS NOT TRUE").select(
        comparable_name(F.col("EducatorsDisplayText")).alias("name"), event_time("Start").alias("start"), event_time("End").alias("end"))
    taught = times.where(F.col("end") > F.col("start")).groupBy("name").agg(
        F.count("*").alias("events"), F.sum(F.expr("timestampdiff(SECOND, start, end)")).alias("seconds"))
    teachers = taught.join(name_owners(docs).where("first_id = last_id"), "name").select(F.col("first_id").alias("Id"), "events", "seconds")
    people = jobs.groupBy("Department", "Id").agg(F.sum(F.coalesce("Rate", F.lit(0.0))).alias("rate"))
    return people.join(teachers, "Id", "left").groupBy("Department").agg(
        F.count("Id").alias("n_staff"), F.sum("rate").alias("total_rate"), F.coalesce(F.sum("events"), F.lit(0)).alias("n_events"),
        (F.coalesce(F.sum("seconds"), F.lit(0)) / 3600).alias("hours"))


def department_teaching_load_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Teaching load of every department; the employments are stored as a flat table."""
    docs = read_staff(spark, base_dir)
    jobs = overwrite_table(employments(docs), shared_dir(spark, "tables", "employments"))
    return department_teaching_load(jobs, docs, read_timetable(spark, base_dir))


def room_peak_load(t: DataFrame) -> DataFrame:
    """Per location: the most events running at once, when that first happens, and how long events overlap.

    Identical rows are one event, which runs from its start to just before its
    end. Events without a location, with an unreadable time or an end not
    after the start are left out.

    Starts and ends are added up over time. A running total per day comes
    first, then one within each day, so no task needs all events of a room.
    """
    room, (start, end) = F.col("LocationsDisplayText"), map(event_time, ("Start", "End"))
    events = t.distinct().select(room, start.alias("start"), end.alias("end")).where(room.isNotNull() & F.expr("end > start"))
    changes = events.select(room, F.inline(F.array(*[
        F.struct(F.col(c).alias("time"), F.lit(n).alias("change")) for c, n in (("start", 1), ("end", -1))])))
    # Seconds from the fields: local times have no zone, so none may shift them.
    second = F.datediff("time", F.lit("1970-01-01")) * F.lit(86400).cast("bigint") + (
        F.hour("time") * 3600 + F.minute("time") * 60 + F.second("time"))
    moments = changes.groupBy(room, "time").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("starts")
    ).withColumns({"second": second, "day": F.to_date("time")})

    by_day = Window.partitionBy(room).orderBy("day")
    days = moments.groupBy(room, "day").agg(F.sum("change").alias("total"), F.min("second").alias("first")).select(
        room, "day", (F.sum("total").over(by_day) - F.col("total")).alias("before"),
        F.lead("first").over(by_day).alias("next_day"))
    within = Window.partitionBy(room, "day").orderBy("time")
    running = moments.join(days, ["LocationsDisplayText", "day"]).select(
        room, "time", "second", "starts", (F.col("before") + F.sum("change").over(within)).alias("running"),
        F.coalesce(F.lead("second").over(within), "next_day").alias("until"))
    shared = F.when(F.col("running") > 1, F.col("until") - F.col("second")).otherwise(0)
    return running.groupBy(room).agg(
        F.sum("starts").alias("n_events"), F.max("running").alias("peak"),
        F.max_by("time", F.struct("running", -F.col("second"))).alias("peak_start"),
        (F.sum(shared) / 60).alias("overlap_minutes"))


def timetable_flag_counts(t: DataFrame) -> DataFrame:
    return t.groupBy("AllDay", "HasEducators").agg(F.count(F.lit(1)).alias("n"))


def timetable_flag_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return timetable_flag_counts(read_timetable(spark, base_dir))


def busiest_slots(t: DataFrame, n: int = 5) -> DataFrame:
    counts = (t.filter(F.col("TimeIntervalString").isNotNull())
              .groupBy("TimeIntervalString").agg(F.count(F.lit(1)).alias("n")))
    return top_n(counts, n, [F.desc("n"), F.asc("TimeIntervalString")]).select(
        "rank", "TimeIntervalString", "n")


def busiest_timetable_slots_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return busiest_slots(read_timetable(spark, base_dir))


# --------------------------------------------------------------------------- SQL statements of the results

DEPARTMENT_TEACHING_LOAD_SQL = r"""
WITH docs AS (SELECT DISTINCT Id, FullName, Employments FROM staff_records),
     jobs AS (SELECT Id, e.Department AS Department, e.Rate AS Rate FROM (SELECT Id, unnest(Employments) AS e FROM docs) WHERE e IS NOT NULL),
     owners AS (SELECT lower(trim(regexp_replace(FullName, '\s+', ' ', 'g'))) AS name, min(Id) AS Id
                FROM docs GROUP BY 1 HAVING count(DISTINCT Id) = 1),
     events AS (SELECT lower(trim(regexp_replace(EducatorsDisplayText, '\s+', ' ', 'g'))) AS name,
                       date_diff('second', try_strptime("Start", '%Y-%m-%dT%H:%M:%S'), try_strptime("End", '%Y-%m-%dT%H:%M:%S')) AS seconds
                FROM (SELECT DISTINCT * FROM timetable_slots) WHERE AllDay IS NOT TRUE),
     taught AS (SELECT Id, count(*) AS n, sum(seconds) AS s FROM events JOIN owners USING (name) WHERE seconds > 0 GROUP BY Id),
     people AS (SELECT Department, Id, sum(coalesce(Rate, 0)) AS rate FROM jobs GROUP BY ALL)
SELECT Department, count(*) AS n_staff, sum(rate) AS total_rate, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_events,
       coalesce(sum(s), 0) / 3600 AS hours
FROM people LEFT JOIN taught USING (Id) GROUP BY Department
"""

TIMETABLE_FLAG_COUNTS_SQL = """
SELECT AllDay, HasEducators, CAST(count(*) AS BIGINT) AS n FROM timetable_slots GROUP BY AllDay, HasEducators
"""

BUSIEST_SLOTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, TimeIntervalString) AS INTEGER) AS rank, TimeIntervalString, n
FROM (SELECT TimeIntervalString, CAST(count(*) AS BIGINT) AS n FROM timetable_slots
      WHERE TimeIntervalString IS NOT NULL GROUP BY TimeIntervalString)
QUALIFY rank <= 5
"""

DUPLICATE_NAMES_SQL = """
SELECT FullName, CAST(count(DISTINCT Id) AS BIGINT) AS n_ids FROM staff_records
GROUP BY FullName HAVING count(DISTINCT Id) >= 2
"""

POSITION_COUNTS_SQL = """
WITH docs AS (SELECT DISTINCT Id, FullName, Employments FROM staff_records),
     jobs AS (SELECT unnest(Employments) AS e FROM docs)
SELECT e.Position AS Position, CAST(count(*) AS BIGINT) AS n FROM jobs
GROUP BY e.Position ORDER BY n DESC, Position NULLS LAST LIMIT 10
"""

COURSE_LOOKUP_SQL = """
WITH docs AS (SELECT DISTINCT Id, FullName, Employments FROM staff_records),
     nested AS (SELECT Id, list({'Course': Course, 'FullName': FullName} ORDER BY Course, FullName)
                       AS related_courses
                FROM course_links GROUP BY Id)
SELECT d.Id, d.FullName,
       coalesce(n.related_courses, CAST([] AS STRUCT(Course VARCHAR, FullName VARCHAR)[])) AS related_courses
FROM docs d LEFT JOIN nested n ON d.Id IS NOT DISTINCT FROM n.Id
"""

STAFF_BY_NAME_SQL = """
WITH docs AS (SELECT DISTINCT Id, FullName, Employments FROM staff_records),
     top AS (SELECT FullName FROM docs GROUP BY FullName ORDER BY count(*) DESC, FullName LIMIT 1)
SELECT Id, FullName, Employments FROM docs WHERE FullName = (SELECT FullName FROM top)
"""

STAFF_TEXT_SEARCH_SQL = """
WITH docs AS (SELECT DISTINCT Id, FullName, Employments FROM staff_records),
     toks AS (SELECT Id, FullName, regexp_extract_all(lower(FullName), '[\\p{L}\\p{Nd}]+') AS t FROM docs),
     terms AS (SELECT w FROM (SELECT unnest(t) AS w FROM toks) GROUP BY w ORDER BY count(*) DESC, w LIMIT 2)
SELECT DISTINCT Id, FullName FROM toks
WHERE len(list_intersect(t, (SELECT list(w) FROM terms))) > 0
"""
