"""Hub log warehouse: raw log records → activity facts → dimensions → reports.

The raw table ``hub_log_lines`` holds one record per delivered log line
(``date, kubernetes, log, stream, time``, all strings). The job keeps the
lines that describe a user activity and builds:

* ``logs``      – the fact table (time, hub deployment, event, activity, login);
* ``users``     – one row per login with a display name and an e-mail;
* ``instances`` – distinct hub deployments (hub, image, host);
* ``events``    – distinct (event code, event type, activity label).

Parsing and classification are narrow transformations (no shuffle); only the
dimensions and reports aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lakeloom.functions import activity, logs
from lakeloom.functions.text import SQL_WS_CLASS, UNICODE_WS_CHARS
from lakeloom.operators.relational import profile_text_columns, project_once, spread
from lakeloom.session import checkpointed, shared_dir
from lakeloom.sinks.tables import overwrite_table, write_clustered
from lakeloom.sources.tables import read_table, table_path

RAW_LOG_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("date", "kubernetes", "log", "stream", "time")]
)
FACT_COLUMNS = ("timestamp", "hub", "img", "host", "event_code", "event_type", "log", "login")
REPORTED_COLUMNS = ("timestamp", "hub", "event_code", "event_type", "log", "login")
DEFAULT_DOMAIN = "hub.example.org"

# Invented given names and family names for the display names of logins,
# sixteen each: one per hexadecimal digit.
FIRST_NAMES = (
    "Avery", "Blake", "Casey", "Devon", "Emery", "Finley", "Gray", "Harper",
    "Indigo", "Jules", "Kai", "Lane", "Morgan", "Noel", "Oakley", "Parker",
)
LAST_NAMES = (
    "Ashdown", "Brightwater", "Colebrook", "Dunmore", "Elmstead", "Fairhaven",
    "Greystone", "Hollins", "Ivers", "Juniper", "Kestrel", "Larkspur",
    "Marsh", "Northcott", "Oakes", "Pemberton",
)
HEX_DIGITS = "0123456789abcdef"


# --------------------------------------------------------------------------- input

def read_raw_logs(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """The raw log records under the declared all-string schema, dealt over ``partitions`` if given."""
    return spread(spark.read.schema(RAW_LOG_SCHEMA).parquet(table_path(base_dir, "hub_log_lines")), partitions)


# --------------------------------------------------------------------------- parsing

HEADER_COLUMNS = ("head", "ts", "service", "event_type", "event_code", "message")
POD_COLUMNS = ("img", "hub", "host")


def parse_log_lines(raw: DataFrame, columns: Sequence[str] = HEADER_COLUMNS + POD_COLUMNS,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Header fields, message and pod metadata of every raw record (repeats kept).

    Only ``columns`` are built; without pod columns the pod text is not read.
    The raw columns ``keep`` are passed on.
    """
    header = logs.header_fields(F.col("log"))
    pod = logs.pod_metadata(F.col("kubernetes"))
    return project_once(raw, [*[(pod if name in POD_COLUMNS else header)[name].alias(name) for name in columns],
                              *map(F.col, keep)])


def activity_facts(raw: DataFrame, include_shadowed: bool = False, observation: Observation | None = None,
                   columns: Sequence[str] = FACT_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """The logs fact table: one row per raw record that describes a user activity.

    Records are kept when their event code has an activity rule and the rule
    finds a non-empty login. With ``observation``, the counts of records
    rejected for each reason are collected while the facts are computed. Only
    ``columns`` are built and returned, after them the raw columns ``keep``.
    """
    parts = {"event_code", "message", *("ts" if c == "timestamp" else c for c in columns if c not in ("log", "login"))}
    parsed = parse_log_lines(raw, [c for c in HEADER_COLUMNS + POD_COLUMNS if c in parts], keep)
    rule = activity.classify(F.col("event_code"), F.col("message"), include_shadowed)
    # The login filter below stays above the classification instead of
    # receiving a copy of it.
    classified = project_once(parsed, [
        *[logs.header_timestamp(F.col("ts")).alias(c) if c == "timestamp" else F.col(c)
          for c in columns if c not in ("log", "login", "event_code")],
        F.col("event_code"),
        rule["log"].alias("log"),
        rule["login"].alias("login"),
        *map(F.col, keep),
    ])
    if observation is not None:
        known = F.col("event_code").isin(activity.known_codes(include_shadowed))
        classified = classified.observe(
            observation,
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("event_code") == "").alias("no_header"),
            F.count_if((F.col("event_code") != "") & ~known).alias("unknown_code"),
            F.count_if(known & F.col("login").isNull()).alias("too_few_tokens"),
            F.count_if(known & (F.col("login") == "")).alias("empty_login"),
        )
    return (
        classified.filter(F.col("login") != "")
        .withColumn("event_code", F.col("event_code").cast("int"))
        .select(*columns, *keep)
    )


def facts_from_tables(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The activity facts of the stored log lines: all columns, or those named."""
    return activity_facts(read_raw_logs(spark, base_dir), columns=columns or FACT_COLUMNS)


# --------------------------------------------------------------------------- dimensions

def display_name(login: Column) -> Column:
    """A deterministic invented display name for a login (stable across runs).

    The first two hexadecimal digits of the login's MD5 pick the given and the
    family name, so any engine with MD5 derives the same name.
    """
    digest = F.md5(login)
    first = F.element_at(F.array(*map(F.lit, FIRST_NAMES)),
                         F.instr(F.lit(HEX_DIGITS), F.substring(digest, 1, 1)))
    last = F.element_at(F.array(*map(F.lit, LAST_NAMES)),
                        F.instr(F.lit(HEX_DIGITS), F.substring(digest, 2, 1)))
    return F.when(login.isNotNull(), F.concat_ws(" ", first, last))


def email_of(login: Column, domain: str = DEFAULT_DOMAIN) -> Column:
    return F.concat(login, F.lit("@" + domain))


def dim_users(facts: DataFrame, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """One row per login: ``login, name, email``."""
    return (
        facts.select("login").filter(F.col("login").isNotNull()).distinct()
        .select("login", display_name(F.col("login")).alias("name"),
                email_of(F.col("login"), domain).alias("email"))
    )


def dim_instances(facts: DataFrame) -> DataFrame:
    """Distinct hub deployments: ``hub, img, host``."""
    return facts.select("hub", "img", "host").distinct()


def dim_events(facts: DataFrame) -> DataFrame:
    """Distinct ``(event_code, event_type, log)`` with ``n_types``.

    ``n_types`` is the number of distinct event types seen with the code over
    all facts, so codes that occur with several types stand out. The distinct
    rows are stored once; the types are then counted in two steps, distinct
    first, so a code with very many types is spread over several tasks.
    """
    events = checkpointed(facts.select("event_code", "event_type", "log").distinct())
    types = events.groupBy(F.col("event_code").alias("code")).agg(F.count_distinct("event_type").cast("int").alias("n_types"))
    return events.join(types, F.col("event_code").eqNullSafe(F.col("code"))).drop("code")


# --------------------------------------------------------------------------- full refresh

def index_stored(spark: SparkSession, path: str, idx_col: str = "idx") -> DataFrame:
    """Add a dense 0-based index to a table written by :func:`write_clustered`.

    Such a table is range-partitioned and sorted, and its file names follow
    the partition order, so the index of a row is the number of rows in the
    files before its own plus its position in the file. Only one count per
    file reaches the driver; the positions come from the Parquet reader's
    row index. Re-running a lost task re-reads the same files, so the index
    does not change.
    """
    rows = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("_file"),
                                            F.col("_metadata.row_index").alias("_pos"))
    counts = sorted((r["_file"], r["count"]) for r in rows.groupBy("_file").count().collect())
    offsets, total = [], 0
    for name, n in counts:
        offsets.append((name, total))
        total += n
    table = spark.createDataFrame(offsets, "_file string, _offset bigint")
    return (rows.join(F.broadcast(table), "_file")
            .withColumn(idx_col, F.col("_offset") + F.col("_pos"))
            .drop("_file", "_pos", "_offset"))


def run_log_warehouse(spark: SparkSession, raw: DataFrame, out_dir: str,
                      domain: str = DEFAULT_DOMAIN,
                      include_shadowed: bool = False,
                      with_index: bool = False, dedupe: bool = False) -> tuple[DataFrame, dict]:
    """Rebuild the four warehouse tables under ``out_dir``; a rerun replaces them.

    The fact table is written once; the dimensions are computed from the
    stored facts rather than re-parsing the raw records. With ``dedupe``
    repeated fact rows are stored once; with ``with_index`` the facts get a
    dense 0-based ``idx`` in time order. Returns the stored facts and the
    rejected-record counts, which the table ``rejects`` keeps by reason.
    """
    observation = Observation("log_rejects")
    facts = activity_facts(raw, include_shadowed, observation)
    if dedupe:
        facts = facts.distinct()
    if with_index:
        staging = f"{out_dir}/logs_sorted"
        write_clustered(facts, staging, [F.col(c).asc_nulls_first() for c in FACT_COLUMNS],
                        materialize_first=True)
        stored = overwrite_table(index_stored(spark, staging).select("idx", *FACT_COLUMNS),
                                 f"{out_dir}/logs")
    else:
        stored = overwrite_table(facts, f"{out_dir}/logs")
    rejects = observation.get
    overwrite_table(raw.sparkSession.createDataFrame([*rejects.items()], "reason string, lines bigint").coalesce(1), f"{out_dir}/rejects")
    overwrite_table(dim_users(stored, domain), f"{out_dir}/users")
    overwrite_table(dim_instances(stored), f"{out_dir}/instances")
    overwrite_table(dim_events(stored).drop("n_types"), f"{out_dir}/events")
    return stored, rejects


def log_warehouse_etl_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full refresh of the warehouse from ``hub_log_lines``; returns the logs facts."""
    stored, _ = run_log_warehouse(spark, read_raw_logs(spark, base_dir),
                                  shared_dir(spark, "warehouse"))
    return stored


def parse_log_lines_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_log_lines(read_raw_logs(spark, base_dir))


def event_code_counts(parsed: DataFrame) -> DataFrame:
    """Parsed lines per event code (text; ``''`` for lines without a valid
    header), most frequent first - every code seen, not only activity codes."""
    return (parsed.groupBy("event_code").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("event_code")))


def event_code_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_code_counts(parse_log_lines(read_raw_logs(spark, base_dir), ("event_code",)))


def messages_with_text(parsed: DataFrame, text: str) -> DataFrame:
    """Parsed lines whose message contains ``text`` (case-sensitive)."""
    return parsed.filter(F.col("message").contains(F.lit(text))).select(
        "ts", "event_type", "event_code", "message", "hub")


def messages_with_text_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that mention starting (servers, pods, spawns)."""
    return messages_with_text(parse_log_lines(
        read_raw_logs(spark, base_dir), ("ts", "event_type", "event_code", "message", "hub")), "start")


STREAM_LINE_COUNTS_SQL = """
SELECT stream, count(*) AS n_lines, count_if(log LIKE '[%') AS n_with_header
FROM {lines}
GROUP BY stream
"""


def stream_line_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines per output stream, and how many of them start with a header."""
    from lakeloom.operators.sql import sql_over_frames

    return sql_over_frames(spark, STREAM_LINE_COUNTS_SQL, lines=read_table(spark, base_dir, "hub_log_lines"))


def log_column_profile_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of every raw log column: count, distinct values, most frequent value."""
    raw = read_table(spark, base_dir, "hub_log_lines")
    return profile_text_columns(raw, [f.name for f in RAW_LOG_SCHEMA])


# --------------------------------------------------------------------------- reports

def with_user_fields(facts: DataFrame, users: DataFrame | None = None,
                     domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Add the user's ``name`` and ``email`` to each row (NULL when unknown).

    With a stored ``users`` table this is a left join on login. Without one,
    the dimension is the one :func:`dim_users` derives from these same facts:
    every login has exactly one user whose fields are functions of the login,
    so the join reduces to per-row expressions - no second pass over the
    facts and no shuffle.
    """
    if users is not None:
        return facts.join(users.select("login", "name", "email"), on="login", how="left")
    login = F.col("login")
    return facts.withColumns({
        "name": display_name(login),
        "email": F.when(login.isNotNull(), email_of(login, domain)),
    })


def logs_with_users(facts: DataFrame, users: DataFrame | None = None,
                    domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Each fact row with its user's name and e-mail (NULL when unknown)."""
    return with_user_fields(facts, users, domain).select(
        "timestamp", "hub", "event_code", "event_type", "log", "login", "name", "email")


def logs_with_users_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs_with_users(facts_from_tables(spark, base_dir, *REPORTED_COLUMNS))


def user_log_count(facts: DataFrame, email: str, users: DataFrame | None = None,
                   domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Number of fact rows of the user with ``email`` (0 when unknown)."""
    if users is not None:
        chosen = users.filter(F.col("email") == F.lit(email)).select("login")
        matching = facts.join(chosen, "login", "left_semi")
    else:
        matching = facts.filter(email_of(F.col("login"), domain) == F.lit(email))
    return matching.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(email).alias("email"), "n_rows")


def user_log_count_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of the most active user (by e-mail), a meaningful default lookup."""
    facts = facts_from_tables(spark, base_dir, "login")
    top = (facts.groupBy("login").count()
           .orderBy(F.desc("count"), F.asc("login")).limit(1)
           .select(email_of(F.col("login")).alias("email")).first())
    email = top["email"] if top else "nobody@" + DEFAULT_DOMAIN
    return user_log_count(facts, email)


def hub_and_user_counts(facts: DataFrame) -> DataFrame:
    return facts.agg(
        F.count_distinct("hub").alias("n_hubs"),
        F.count_distinct("login").alias("n_users"),
    )


def hub_and_user_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return hub_and_user_counts(facts_from_tables(spark, base_dir, "hub", "login"))


def event_frequency(facts: DataFrame) -> DataFrame:
    """Event types from most to least frequent."""
    return (facts.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_first("event_type")))


def event_frequency_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_frequency(facts_from_tables(spark, base_dir, "event_type"))


def user_activity_extremes(facts: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Most and least active logins (ties kept) with name and e-mail.

    The per-login counts are checkpointed once and read twice (for the two
    bounds, then for the matching logins), so the facts are computed once.
    Only the two bounds reach the driver.
    """
    counts = checkpointed(facts.filter(F.col("login").isNotNull()).groupBy("login").agg(
        F.count(F.lit(1)).alias("n_rows")))
    bounds = counts.agg(F.max("n_rows").alias("hi"), F.min("n_rows").alias("lo")).first()
    most = counts.filter(F.col("n_rows") == F.lit(bounds["hi"])).select(
        F.lit("most").alias("extreme"), "login", "n_rows")
    least = counts.filter(F.col("n_rows") == F.lit(bounds["lo"])).select(
        F.lit("least").alias("extreme"), "login", "n_rows")
    return (with_user_fields(most.unionByName(least), users)
            .select("extreme", "login", "name", "email", "n_rows"))


def user_activity_extremes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_activity_extremes(facts_from_tables(spark, base_dir, "login"))


START_CODES = ("904", "963")  # lines that report how long a user server took to start


def server_start_times(parsed: DataFrame) -> DataFrame:
    """Median, 95th percentile and maximum of the seconds that servers took to start, per hub image.

    Both percentiles are start times that occur, not interpolated. Lines
    without a start time are left out; a null image is a group of its own.
    """
    took = F.regexp_extract("message", r"took ([0-9]+(?:\.[0-9]+)?) seconds to start", 1)
    times = parsed.where(F.col("event_code").isin(*START_CODES)).select("img", took.alias("took")).where("took <> ''")
    return times.select("img", F.col("took").cast("double").alias("s")).groupBy("img").agg(
        F.count("*").alias("n"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY s)").alias("median_s"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY s)").alias("p95_s"), F.max("s").alias("max_s"))


def server_start_times_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return server_start_times(parse_log_lines(read_raw_logs(spark, base_dir), ("event_code", "message", "img")))


def user_retention(facts: DataFrame) -> DataFrame:
    """How many logins stay active in the months after their first one, by that first month.

    ``share`` is the part of the cohort active ``months_later`` months on.
    Facts without a time are ignored.
    """
    active = facts.where("timestamp IS NOT NULL AND login IS NOT NULL").select(
        "login", F.trunc("timestamp", "month").alias("month")).distinct()
    later = F.months_between("month", "cohort").cast("int")
    users = (active.withColumn("cohort", F.min("month").over(Window.partitionBy("login")))
             .groupBy("cohort", later.alias("months_later")).agg(F.count("*").alias("n_users")))
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("n_users"))).over(Window.partitionBy("cohort"))
    return users.withColumn("share", F.col("n_users") / everyone)


def user_retention_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_retention(facts_from_tables(spark, base_dir, "timestamp", "login"))


def samples_per_code(parsed: DataFrame, per_code: int = 2) -> DataFrame:
    """The first ``per_code`` messages of each event code, by header time then message."""
    w = Window.partitionBy("event_code").orderBy(F.asc("ts"), F.asc_nulls_first("message"))
    return (parsed.filter(F.col("event_code") != "")
            .select("event_code", "ts", "message")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= per_code)
            .select("event_code", "rank", "ts", "message"))


def samples_per_code_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return samples_per_code(parse_log_lines(read_raw_logs(spark, base_dir), ("ts", "event_code", "message")))


def event_dictionary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_events(facts_from_tables(spark, base_dir, "event_code", "event_type", "log"))


def activity_pulse(facts: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Timeline mart: ``timestamp, event_code, name`` per fact row."""
    return with_user_fields(facts, users).select(
        "timestamp", F.col("event_code").cast("int").alias("event_code"), "name")


def activity_pulse_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the pulse mart and store it clustered on time; returns the stored rows."""
    pulse = activity_pulse(facts_from_tables(spark, base_dir, "timestamp", "event_code", "login"))
    return write_clustered(pulse, shared_dir(spark, "marts", "activity_pulse"), ["timestamp"],
                           materialize_first=True)


def user_logs_by_pattern(spark: SparkSession, facts: DataFrame, pattern: str,
                         table: str = "logs", column: str = "login") -> DataFrame:
    """Fact rows whose ``column`` matches a SQL LIKE ``pattern`` (``%`` any run,
    ``_`` one character, no escape character), case-sensitively.

    The table name, the column and the pattern are bound as parameters
    (``IDENTIFIER`` and a named marker), never spliced into the query text.
    """
    facts.createOrReplaceTempView(table)
    return spark.sql(
        "SELECT timestamp, hub, event_code, event_type, log, login "
        # U+0001 as the escape character: backslashes in the pattern stay literal
        "FROM IDENTIFIER(:tbl) WHERE IDENTIFIER(:col) LIKE :pattern ESCAPE '\u0001'",
        args={"tbl": table, "col": column, "pattern": pattern},
    )


def user_logs_by_pattern_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity rows of logins that start with ``lrn`` and a digit."""
    return user_logs_by_pattern(spark, facts_from_tables(spark, base_dir, *REPORTED_COLUMNS), "lrn_%",
                                table="hub_logs_facts")


def checked_load(facts: DataFrame, path: str) -> DataFrame:
    """Load the facts under the warehouse constraints; write only when none is broken.

    All six constraints are checked in one aggregate pass; the report lists
    every constraint with its violation count. It is stored beside the table,
    in ``<path>_violations``, before the load and whatever its outcome, and
    returned. The table (``path``) is replaced only when every count is 0.
    """
    def too_long(c: str, n: int) -> Column:
        return F.count_if(F.length(c) > n)

    # The facts are computed once for the check and, when clean, the write.
    facts = facts.persist(StorageLevel.MEMORY_AND_DISK)
    checks = facts.agg(
        F.count_if(F.col("timestamp").isNull()).alias("timestamp_not_null"),
        too_long("hub", 20).alias("hub_length"),
        too_long("event_type", 32).alias("event_type_length"),
        too_long("log", 512).alias("log_length"),
        F.count_if(F.col("login").isNull()).alias("login_not_null"),
        too_long("login", 32).alias("login_length"),
    )
    row = checks.first()
    report = overwrite_table(facts.sparkSession.createDataFrame(
        [(n, int(row[n])) for n in checks.columns], "constraint string, violations bigint").coalesce(1),
        path.rstrip("/") + "_violations")
    if not any(row):
        overwrite_table(facts.select(*FACT_COLUMNS), path)
    facts.unpersist()
    return report


def checked_log_load_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return checked_load(facts_from_tables(spark, base_dir),
                        shared_dir(spark, "warehouse_checked", "logs"))


SERVER_STARTED = ("server is ready",)
SERVER_STOPPED = ("user server stopped with exit code 1", "server took time to stop")


def server_sessions(facts: DataFrame) -> DataFrame:
    """Every run of a user's server, from ready to stopped: ``login, started, ended, hours``.

    A session ends with the first stop after its start; starts in between
    belong to it. ``ended`` is null for a server that was never stopped. Facts
    without a time are ignored, and repeated ones count once.
    """
    starts = F.col("log").isin(*SERVER_STARTED)
    events = facts.where(F.col("timestamp").isNotNull() & F.col("log").isin(*SERVER_STARTED, *SERVER_STOPPED)).select(
        "login", F.col("timestamp").alias("started"), starts.alias("starts")).distinct()
    # At equal times stops come first, so a start never ends at its own moment.
    later = Window.partitionBy("login").orderBy("started", "starts").rowsBetween(1, Window.unboundedFollowing)
    ended = F.first(F.when(~F.col("starts"), F.col("started")), ignorenulls=True).over(later)
    return (events.withColumn("ended", ended).where("starts").groupBy("login", "ended").agg(F.min("started").alias("started"))
            .select("login", "started", "ended", (F.expr("timestampdiff(MICROSECOND, started, ended)") / 3.6e9).alias("hours")))


def server_sessions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return server_sessions(facts_from_tables(spark, base_dir, "timestamp", "log", "login"))


# --------------------------------------------------------------------------- SQL statements of the results
# The parse, classification and reports restated in plain SQL over the raw
# table; the tests evaluate them with DuckDB and compare with the jobs above.

def _sql_str(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_SQL_WS = SQL_WS_CLASS


def _rules_values() -> str:
    rows = []
    for rule in activity.rules():
        removes = list(rule.remove) + [""] * (3 - len(rule.remove))
        sep = "NULL" if rule.separator is None else _sql_str(rule.separator)
        for code in rule.codes:
            rows.append(f"({_sql_str(code)}, {sep}, {rule.index + 1 if rule.index >= 0 else rule.index}, "
                        f"{', '.join(_sql_str(r) for r in removes)}, {_sql_str(rule.label)})")
    return "VALUES " + ", ".join(rows)


def _sql_pod(key: str) -> str:
    pattern = key + "=[^']*'([^']*)"
    return (f"CASE WHEN regexp_matches(kubernetes, {_sql_str(pattern)}) "
            f"THEN regexp_extract(kubernetes, {_sql_str(pattern)}, 1) END")


PARSE_LOG_LINES_SQL = f"""
WITH h AS (
  SELECT log, kubernetes,
         CASE WHEN strpos(log, '[') > 0 THEN split_part(substr(log, strpos(log, '[') + 1), ']', 1) END AS header
  FROM hub_log_lines),
t AS (SELECT *, list_filter(regexp_split_to_array(header, '{_SQL_WS}+'), lambda x: x <> '') AS tok FROM h),
v AS (SELECT *, coalesce(header IS NOT NULL AND len(tok) >= 5 AND strpos(tok[5], ':') > 0, false) AS valid FROM t)
SELECT CASE WHEN valid THEN tok[1] ELSE '' END AS head,
       CASE WHEN valid THEN tok[2] || ' ' || tok[3] ELSE '' END AS ts,
       CASE WHEN valid THEN tok[4] ELSE '' END AS service,
       CASE WHEN valid THEN split_part(tok[5], ':', 1) ELSE '' END AS event_type,
       CASE WHEN valid THEN split_part(tok[5], ':', 2) ELSE '' END AS event_code,
       CASE WHEN valid THEN trim(substr(log, length(header) + 3), {_sql_str(UNICODE_WS_CHARS)}) ELSE log END AS message,
       {_sql_pod("container_image")} AS img, {_sql_pod("pod_name")} AS hub, {_sql_pod("host")} AS host
FROM v
"""

LOG_FACTS_SQL = f"""
WITH p AS ({PARSE_LOG_LINES_SQL}),
r(code, sep, idx, r1, r2, r3, label) AS ({_rules_values()}),
j AS (
  SELECT p.*, r.label, r.r1, r.r2, r.r3,
         (CASE WHEN r.sep IS NULL THEN list_filter(regexp_split_to_array(message, '{_SQL_WS}+'), lambda x: x <> '')
               ELSE string_split(message, r.sep) END)[r.idx] AS tok
  FROM p JOIN r ON p.event_code = r.code),
l1 AS (SELECT *, CASE WHEN r1 = '' THEN tok ELSE replace(tok, r1, '') END AS t1 FROM j),
l2 AS (SELECT *, CASE WHEN r2 = '' THEN t1 ELSE replace(t1, r2, '') END AS t2 FROM l1),
l AS (SELECT *, CASE WHEN r3 = '' THEN t2 ELSE replace(t2, r3, '') END AS login FROM l2)
SELECT CASE WHEN regexp_full_match(ts, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}')
            THEN TRY_CAST(ts AS TIMESTAMP) END AS timestamp,
       hub, img, host, CAST(event_code AS INTEGER) AS event_code, event_type, label AS log, login
FROM l WHERE login <> ''
"""

EVENT_FREQUENCY_SQL = f"""
SELECT event_type, CAST(count(*) AS BIGINT) AS n FROM ({LOG_FACTS_SQL}) GROUP BY event_type
ORDER BY n DESC, event_type
"""

HUB_AND_USER_COUNTS_SQL = f"""
SELECT CAST(count(DISTINCT hub) AS BIGINT) AS n_hubs, CAST(count(DISTINCT login) AS BIGINT) AS n_users
FROM ({LOG_FACTS_SQL})
"""

EVENT_DICTIONARY_SQL = f"""
WITH f AS ({LOG_FACTS_SQL}),
     t AS (SELECT event_code, CAST(count(DISTINCT event_type) AS INTEGER) AS n_types FROM f GROUP BY event_code)
SELECT DISTINCT f.event_code, f.event_type, f.log, t.n_types FROM f JOIN t USING (event_code)
"""

SAMPLES_PER_CODE_SQL = f"""
SELECT event_code, CAST(row_number() OVER (PARTITION BY event_code ORDER BY ts, message) AS INTEGER) AS rank,
       ts, message
FROM ({PARSE_LOG_LINES_SQL}) WHERE event_code <> '' QUALIFY rank <= 2
"""

EVENT_CODE_COUNTS_SQL = f"""
SELECT event_code, CAST(count(*) AS BIGINT) AS n FROM ({PARSE_LOG_LINES_SQL}) GROUP BY event_code
"""

MESSAGES_WITH_START_SQL = f"""
SELECT ts, event_type, event_code, message, hub FROM ({PARSE_LOG_LINES_SQL}) WHERE contains(message, 'start')
"""

USER_LOGS_BY_PATTERN_SQL = f"""
SELECT timestamp, hub, event_code, event_type, log, login FROM ({LOG_FACTS_SQL}) WHERE login LIKE 'lrn_%'
"""

CHECKED_LOG_LOAD_SQL = f"""
WITH f AS ({LOG_FACTS_SQL})
SELECT 'timestamp_not_null' AS "constraint", CAST(count(*) FILTER (WHERE timestamp IS NULL) AS BIGINT) AS violations FROM f
UNION ALL SELECT 'hub_length', CAST(count(*) FILTER (WHERE length(hub) > 20) AS BIGINT) FROM f
UNION ALL SELECT 'event_type_length', CAST(count(*) FILTER (WHERE length(event_type) > 32) AS BIGINT) FROM f
UNION ALL SELECT 'log_length', CAST(count(*) FILTER (WHERE length(log) > 512) AS BIGINT) FROM f
UNION ALL SELECT 'login_not_null', CAST(count(*) FILTER (WHERE login IS NULL) AS BIGINT) FROM f
UNION ALL SELECT 'login_length', CAST(count(*) FILTER (WHERE length(login) > 32) AS BIGINT) FROM f
"""

USER_LOG_COUNT_SQL = f"""
WITH f AS ({LOG_FACTS_SQL}),
     top AS (SELECT login FROM f GROUP BY login ORDER BY count(*) DESC, login LIMIT 1)
SELECT (SELECT login FROM top) || '@{DEFAULT_DOMAIN}' AS email,
       CAST(count(*) FILTER (WHERE login = (SELECT login FROM top)) AS BIGINT) AS n_rows
FROM f
"""

# The archive round trip returns the raw records unchanged.
RAW_LOG_ROWS_SQL = "SELECT date, kubernetes, log, stream, time FROM hub_log_lines"

LOG_COLUMN_PROFILE_SQL = """
WITH pairs AS (
  SELECT 'date' AS "column", date AS value FROM hub_log_lines
  UNION ALL SELECT 'kubernetes', kubernetes FROM hub_log_lines
  UNION ALL SELECT 'log', log FROM hub_log_lines
  UNION ALL SELECT 'stream', stream FROM hub_log_lines
  UNION ALL SELECT 'time', time FROM hub_log_lines),
counts AS (SELECT "column", value, count(*) AS freq FROM pairs GROUP BY "column", value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY freq DESC, value DESC) AS r
           FROM counts WHERE value IS NOT NULL)
SELECT c."column",
       CAST(coalesce(sum(freq) FILTER (WHERE value IS NOT NULL), 0) AS BIGINT) AS count,
       CAST(count(value) AS BIGINT) AS distinct,
       (SELECT value FROM ranked k WHERE k."column" = c."column" AND r = 1) AS top,
       (SELECT freq FROM ranked k WHERE k."column" = c."column" AND r = 1) AS top_freq
FROM counts c GROUP BY c."column"
"""

_SQL_NAME = (f"list_extract([{', '.join(_sql_str(n) for n in FIRST_NAMES)}], "
             f"strpos('{HEX_DIGITS}', substr(md5(login), 1, 1))) || ' ' || "
             f"list_extract([{', '.join(_sql_str(n) for n in LAST_NAMES)}], "
             f"strpos('{HEX_DIGITS}', substr(md5(login), 2, 1)))")

LOGS_WITH_USERS_SQL = f"""
SELECT timestamp, hub, event_code, event_type, log, login, {_SQL_NAME} AS name,
       login || '@{DEFAULT_DOMAIN}' AS email
FROM ({LOG_FACTS_SQL})
"""

ACTIVITY_PULSE_SQL = f"SELECT timestamp, event_code, {_SQL_NAME} AS name FROM ({LOG_FACTS_SQL})"

USER_ACTIVITY_EXTREMES_SQL = f"""
WITH c AS (SELECT login, CAST(count(*) AS BIGINT) AS n_rows FROM ({LOG_FACTS_SQL}) GROUP BY login),
     b AS (SELECT max(n_rows) AS hi, min(n_rows) AS lo FROM c),
     e AS (SELECT 'most' AS extreme, login, n_rows FROM c WHERE n_rows = (SELECT hi FROM b)
           UNION ALL SELECT 'least', login, n_rows FROM c WHERE n_rows = (SELECT lo FROM b))
SELECT extreme, login, {_SQL_NAME} AS name, login || '@{DEFAULT_DOMAIN}' AS email, n_rows FROM e
"""

SERVER_SESSIONS_SQL = f"""
WITH facts AS (SELECT DISTINCT login, timestamp AS t, log FROM ({LOG_FACTS_SQL})),
     stops AS (SELECT login, t FROM facts WHERE log IN ({", ".join(map(_sql_str, SERVER_STOPPED))})),
     runs AS (SELECT login, t, (SELECT min(s.t) FROM stops s WHERE s.login = f.login AND s.t > f.t) AS ended
              FROM facts f WHERE t IS NOT NULL AND log IN ({", ".join(map(_sql_str, SERVER_STARTED))}))
SELECT login, min(t) AS started, ended, date_diff('microsecond', min(t), ended) / 3.6e9 AS hours FROM runs GROUP BY login, ended
"""
