"""Physical-plan properties that matter on large inputs."""

from lakeloom.plans import markets, social, warehouse


def _plan(df):
    df.count()  # let adaptive execution settle on its final plan
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_log_pipeline_runs_without_python(spark, sf_dir):
    plan = _plan(warehouse.facts_from_tables(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in plan


def test_fact_enrichment_has_no_hash_shuffle(spark, sf_dir):
    text = _formatted(warehouse.logs_with_users_query(spark, sf_dir))
    assert "hashpartitioning" not in text and "SortMergeJoin" not in text


def test_top_k_avoids_a_global_sort(spark, sf_dir):
    text = _formatted(markets.top_symbols_query(spark, sf_dir))
    assert "TakeOrderedAndProject" in text or "WindowGroupLimit" in text
    assert "rangepartitioning" not in text


def test_top_symbol_rows_are_filtered_at_the_scan(spark, sf_dir):
    text = _formatted(markets.top_symbol_quotes_query(spark, sf_dir))
    assert "In(base_symbol" in text and "Join" not in text


def test_scans_read_only_needed_columns(spark, sf_dir):
    text = _formatted(markets.industry_volume_query(spark, sf_dir))
    assert "ReadSchema: struct<base_symbol:string,volume:float>" in text
    assert "ReadSchema: struct<Ticker:string,Industry:string>" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, sf_dir):
    text = _formatted(warehouse.samples_per_code_query(spark, sf_dir))
    assert "WindowGroupLimit" in text and "Partial" in text
    posts = _formatted(social.top_posts_query(spark, sf_dir))
    assert "WindowGroupLimit" in posts
