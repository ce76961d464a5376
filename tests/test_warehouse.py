import collections

import pytest
from pyspark.sql import functions as F

from lakeloom.plans import warehouse


def _bag(rows):
    return collections.Counter(tuple(r) for r in rows)


# One made-up message for each live rule, with the login and label it stands for.
ACTIVITIES = [
    (238, "Adding role user for User: ann", "ann", "adding role for user"),
    (257, "Adding user ann to proxy", "ann", "adding user to proxy"),
    (281, "Removing user ann from proxy", "ann", "removing user from proxy"),
    (361, "User ann requested new auth token", "ann", "user requested new auth token"),
    (380, "Previous spawn for ann failed", "ann", "previous spawn failed"),
    (402, "ann is pending spawn", "ann", "pending spawn"),
    (567, "Stream closed while handling /hub/api/users/ann/server", "ann", "stream closed while handling "),
    (626, "Server ann is already started", "ann", "server is already started"),
    (651, "Creating oauth-client jupyterhub-ann", "ann", "creating oauth client for user"),
    (664, "Server ann is ready", "ann", "server is ready"),
    (681, "ann's server failed to start", "ann", "server failed to start"),
    (689, "Unhandled error starting ann's server", "ann", "unhandled error starting with timeout"),
    (738, "ann's, server never showed up", "ann", "server never showed up and giving up"),
    (810, "User logged in: ann", "ann", "logged in"),
    (904, "User ann took 3 seconds to start", "ann", "server took time to start"),
    (1067, "User ann server stopped", "ann", "user server stopped with exit code 1"),
    (1110, "User ann took 3 seconds to stop", "ann", "server took time to stop"),
    (1143, "User ann: server is slow to stop", "ann", "server is slow to stop"),
    (1344, "Failing suspected API request to /hub/user/ann", "ann", "failing suspected api request to not-running server"),
    (1415, "Admin requesting spawn on behalf of ann", "ann", "admin requesting spawn on behalf"),
    (1437, "User ann requested server", "ann", "user requested server which user do not own"),
    (1840, "Attempting to create pod jupyter-ann, with timeout 3", "ann", "attempting to create pod with timeout"),
    (1857, "Found existing pod jupyter-ann, killing", "ann", "found existing pod and attempting to kill"),
    (1861, "Killed pod jupyter-ann, will try again", "ann", "killed pod and will try starting singleuser pod again"),
    (1875, "Attempting to create pvc claim-ann, with timeout 3", "ann", "attempt to create pvc with timeout"),
    (1887, "PVC claim-ann already exists", "ann", "pvc already exists"),
    (1961, "restarting jupyter-ann reflector", "ann", "restarting pod reflector"),
    (1997, "Deleting pod hub/jupyter-ann", "ann", "deleting pod"),
    (2069, "ann, does not appear to be running", "ann", "user does not appear to be running and shutting it down"),
    (2077, "ann still running", "ann", "still running"),
    (2085, "ann server appears to have stopped", "ann", "server appears to have stopped while the hub was down"),
    (2170, "Deleting oauth client jupyterhub-user-ann", "ann", "deleting oauth client"),
]


def test_each_rule_finds_its_login(spark):
    # log lines made up for the test
    lines = [(f"[I 2024-01-05 10:00:00.123 Hub base:{code}] {text}", None) for code, text, _, _ in ACTIVITIES]
    got = {r.event_code: (r.login, r.log) for r in warehouse.activity_facts(
        spark.createDataFrame(lines, "log string, kubernetes string")).collect()}
    assert got == {code: (login, label) for code, _, login, label in ACTIVITIES}


def test_fields_come_back_from_built_lines(spark):
    # log lines and pod records made up for the test
    fields = [(h, f"2024-0{m}-05 10:00:0{m}.123", s, t, str(c), text, f"img:{m}", f"hub-{m}", f"node-{m}")
              for m, (h, s, t, c, text) in enumerate([
                  ("I", "Hub", "log", 1, "plain"), ("W", "Proxy", "base", 810, "User logged in: ann"),
                  ("E", "Hub", "app", 77, "brackets [x] and: colons"), ("D", "S", "t", 9, "")], 1)]
    lines = [(f"[{h} {ts} {s} {t}:{c}] {text}", f"Row(container_image='{i}', host='{n}', pod_name='{p}')")
             for h, ts, s, t, c, text, i, p, n in fields]
    parsed = warehouse.parse_log_lines(spark.createDataFrame(lines, "log string, kubernetes string"))
    assert _bag(parsed.select("head", "ts", "service", "event_type", "event_code", "message", "img", "hub", "host")
                .collect()) == _bag(fields)


@pytest.mark.parametrize("query", ["event_frequency_query", "event_code_counts_query", "samples_per_code_query"])
def test_reports_read_the_log_text_alone(spark, sf_dir, query):
    plan = getattr(warehouse, query)(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<log:string>" in plan


def test_header_edge_cases(spark):
    # log lines made up for the test
    df = spark.createDataFrame(
        [("[I 2024-01-05 10:00:00.123 Hub base:810] User logged in: u7",),
         ("Traceback (most recent call last):",),
         ("xx[I 2024-01-05 10:00:00.123 Hub base:810] hi",),
         ("[I 2024-01-05 10:00:00.123 Hub base] no code",),
         (None,)],
        "log string").withColumn("kubernetes", F.lit(None).cast("string"))
    rows = warehouse.parse_log_lines(df).collect()
    assert tuple(rows[0])[:6] == ("I", "2024-01-05 10:00:00.123", "Hub", "base", "810", "User logged in: u7")
    assert tuple(rows[1])[:6] == ("", "", "", "", "", "Traceback (most recent call last):")
    assert rows[2]["message"] == "0] hi"
    assert rows[3]["event_code"] == "" and rows[3]["message"].startswith("[I")
    assert tuple(rows[4])[:6] == ("", "", "", "", "", None)


def test_pod_metadata(spark):
    # pod records made up for the test
    df = spark.createDataFrame(
        [("Row(container_image='hub:1.2', host='node-1', pod_name='hub-abc')",),
         ("Row(container_image='hub:1.2', host='node-1')",)], "kubernetes string"
    ).withColumn("log", F.lit("x"))
    rows = warehouse.parse_log_lines(df).collect()
    assert (rows[0]["img"], rows[0]["hub"], rows[0]["host"]) == ("hub:1.2", "hub-abc", "node-1")
    assert rows[1]["hub"] is None


# messages and logins made up for the test
@pytest.mark.parametrize("code,msg,login", [
    ("810", "User logged in: u7", "u7"),
    ("43", "User logged out: u7", None),
    ("1840", "Attempting to create pod jupyter-u7, with timeout 3", "u7"),
    ("1997", "Deleting pod jupyter-ab-cd", "cd"),
    ("380", "too short", None),
    ("738", "bob's, server never", "bob"),
])
def test_activity_rules(spark, code, msg, login):
    line = f"[I 2024-01-05 10:00:00.123 JupyterHub base:{code}] {msg}"
    df = spark.createDataFrame([(line, None)], "log string, kubernetes string")
    rows = warehouse.activity_facts(df).collect()
    assert [r["login"] for r in rows] == ([login] if login else [])


def test_shadowed_rules_optional(spark):
    df = spark.createDataFrame([("[I 2024-01-05 10:00:00.123 H base:43] User logged out: u7", None)],
                               "log string, kubernetes string")
    rows = warehouse.activity_facts(df, include_shadowed=True).collect()
    assert [(r["login"], r["log"]) for r in rows] == [("u7", "logged out")]


def test_etl_writes_tables_and_counts_rejects(spark, sf_dir, scratch):
    raw = warehouse.read_raw_logs(spark, sf_dir)
    stored, rejects = warehouse.run_log_warehouse(spark, raw, scratch)
    n = stored.count()
    assert n == warehouse.activity_facts(raw).count()
    assert rejects["lines"] == raw.count()
    users = spark.read.parquet(f"{scratch}/users")
    assert users.count() == stored.select("login").distinct().count()
    # facts reference existing dimension rows
    assert stored.join(users, "login", "left_anti").count() == 0
    # a rerun replaces the tables
    stored2, _ = warehouse.run_log_warehouse(spark, raw, scratch)
    assert stored2.count() == n


def test_event_frequency_sums_to_facts(spark, sf_dir):
    facts = warehouse.facts_from_tables(spark, sf_dir)
    freq = warehouse.event_frequency(facts).collect()
    assert sum(r["n"] for r in freq) == facts.count()
    assert [r["n"] for r in freq] == sorted([r["n"] for r in freq], reverse=True)


def test_checked_load_reports_all_constraints(spark, sf_dir, scratch):
    facts = warehouse.facts_from_tables(spark, sf_dir)
    rep = {r["constraint"]: r["violations"] for r in warehouse.checked_load(facts, f"{scratch}/t").collect()}
    assert set(rep) == {"timestamp_not_null", "hub_length", "event_type_length", "log_length",
                        "login_not_null", "login_length"}


def test_user_logs_by_pattern_binds_quotes(spark):
    # logins made up for the test
    df = spark.createDataFrame(
        [(None, "h", 1, "t", "l", "o'brien"), (None, "h", 1, "t", "l", "obrien")],
        "timestamp timestamp_ntz, hub string, event_code int, event_type string, log string, login string")
    rows = warehouse.user_logs_by_pattern(spark, df, "o'%").collect()
    assert [r["login"] for r in rows] == ["o'brien"]


def test_user_fields_without_join_equal_join(spark, odd_dir):
    facts = warehouse.facts_from_tables(spark, odd_dir)
    users = warehouse.dim_users(facts)
    inline = warehouse.logs_with_users(facts)
    joined = warehouse.logs_with_users(facts, users)
    assert _bag(inline.collect()) == _bag(joined.collect())
    assert inline.count() == facts.count()
    pulse = warehouse.activity_pulse(facts, users)
    assert _bag(pulse.collect()) == _bag(warehouse.activity_pulse(facts).collect())


def test_user_log_count_and_extremes(spark, sf_dir):
    facts = warehouse.facts_from_tables(spark, sf_dir)
    users = warehouse.dim_users(facts)
    counts = {r.login: r["count"] for r in facts.groupBy("login").count().collect()}
    login = max(counts, key=lambda k: (counts[k], k))
    email = f"{login}@{warehouse.DEFAULT_DOMAIN}"
    assert warehouse.user_log_count(facts, email).first().n_rows == counts[login]
    assert warehouse.user_log_count(facts, email, users).first().n_rows == counts[login]
    assert warehouse.user_log_count(facts, "nobody@nowhere").first().n_rows == 0
    ext = warehouse.user_activity_extremes(facts).collect()
    assert {r.login for r in ext if r.extreme == "most"} == {k for k, v in counts.items() if v == max(counts.values())}
    assert {r.login for r in ext if r.extreme == "least"} == {k for k, v in counts.items() if v == min(counts.values())}


def test_single_login_is_both_extremes(spark):
    # a log line made up for the test
    df = spark.createDataFrame([("[I 2024-01-05 10:00:00.123 H base:810] User logged in: solo", None)],
                               "log string, kubernetes string")
    rows = warehouse.user_activity_extremes(warehouse.activity_facts(df)).collect()
    assert sorted(r.extreme for r in rows) == ["least", "most"]


def test_samples_per_code_first_two(spark, odd_dir):
    parsed = warehouse.parse_log_lines(warehouse.read_raw_logs(spark, odd_dir))
    got = warehouse.samples_per_code(parsed).collect()
    rows = [r for r in parsed.collect() if r.event_code != ""]
    by_code = {}
    for r in rows:
        by_code.setdefault(r.event_code, []).append((r.ts, r.message))
    expected = {(c, i + 1, *v) for c, vs in by_code.items() for i, v in enumerate(sorted(vs)[:2])}
    assert {tuple(r) for r in got} == expected


def test_event_dictionary_flags_mixed_types(spark):
    # log lines made up for the test
    df = spark.createDataFrame(
        [("[I 2024-01-05 10:00:00.123 H base:810] User logged in: a", None),
         ("[I 2024-01-05 10:00:00.123 H app:810] User logged in: b", None),
         ("[I 2024-01-05 10:00:00.123 H base:361] Token for x", None)], "log string, kubernetes string")
    rows = {(r.event_code, r.event_type): r.n_types for r in warehouse.dim_events(warehouse.activity_facts(df)).collect()}
    assert rows == {(810, "base"): 2, (810, "app"): 2, (361, "base"): 1}


def test_dense_index_follows_time_order(spark, odd_dir, scratch):
    raw = warehouse.read_raw_logs(spark, odd_dir)
    stored, _ = warehouse.run_log_warehouse(spark, raw, scratch, with_index=True)
    rows = stored.orderBy("idx").collect()
    assert [r.idx for r in rows] == list(range(len(rows)))
    keys = [tuple((v is not None, v) for v in (r.timestamp, r.hub)) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == warehouse.facts_from_tables(spark, odd_dir).count()
    deduped, _ = warehouse.run_log_warehouse(spark, raw, f"{scratch}/d", dedupe=True)
    assert deduped.count() == warehouse.facts_from_tables(spark, odd_dir).distinct().count()


def test_event_code_counts_cover_all_lines(spark, odd_dir):
    parsed = warehouse.parse_log_lines(warehouse.read_raw_logs(spark, odd_dir))
    rows = warehouse.event_code_counts(parsed).collect()
    assert sum(r.n for r in rows) == parsed.count()
    assert {r.event_code: r.n for r in rows} == dict(collections.Counter(r.event_code for r in parsed.collect()))


def test_messages_with_text_is_case_sensitive(spark, odd_dir):
    parsed = warehouse.parse_log_lines(warehouse.read_raw_logs(spark, odd_dir))
    got = warehouse.messages_with_text(parsed, "start").count()
    assert got == sum("start" in r.message for r in parsed.collect() if r.message is not None)


def test_stream_line_counts_sql(spark, sf_dir):
    import duckdb

    got = {r.stream: (r.n_lines, r.n_with_header) for r in warehouse.stream_line_counts_query(spark, sf_dir).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW hub_log_lines AS SELECT * FROM read_parquet('{sf_dir}/hub_log_lines.parquet')")
    sql = warehouse.STREAM_LINE_COUNTS_SQL.replace("{lines}", "hub_log_lines")
    assert got == {s: (a, b) for s, a, b in con.execute(sql).fetchall()}


def test_event_dictionary_brute_force(spark, odd_dir):
    facts = warehouse.facts_from_tables(spark, odd_dir)
    rows = facts.select("event_code", "event_type", "log").collect()
    types = collections.defaultdict(set)
    for r in rows:
        if r.event_type is not None:
            types[r.event_code].add(r.event_type)
    expected = {(r.event_code, r.event_type, r.log, len(types[r.event_code])) for r in rows}
    got = warehouse.dim_events(facts).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
