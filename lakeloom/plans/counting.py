"""Counting jobs over text lines and CSV records: word counts, rating histogram,
coin screener top-k and bad-record counts, and multi-input line counts.

Each job is a scan, a narrow tokenise/parse step and one aggregation; Spark's
partial aggregation plays the role of a combiner, so frequent words are
pre-counted in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.text import ASCII_WS_CHARS, SQL_WS_CLASS, UNICODE_WS_CHARS, split_ws, strip_ws
from lakeloom.operators.relational import top_n, union_all
from lakeloom.sources.tables import read_table

REVIEW_HEADER = "Review,Rating"
# A number: optional sign, digits with an optional fraction (or a fraction
# alone) and an optional exponent.
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Never present in the data; keeps empty CSV fields as '' instead of NULL.
_NO_NULL_MARKER = "\u0000<null>\u0000"


# --------------------------------------------------------------------------- words

def word_count(lines: DataFrame, column: str = "value", lower: bool = True,
               ws_chars: str = UNICODE_WS_CHARS) -> DataFrame:
    """Occurrences of every word; punctuation stays part of the word."""
    text = F.lower(F.col(column)) if lower else F.col(column)
    return (lines.select(F.explode(split_ws(text, ws_chars)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_count_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased words split on Unicode white space."""
    return word_count(read_table(spark, base_dir, "text_lines"))


def word_count_cased_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words as written, split on ASCII white space only."""
    return word_count(read_table(spark, base_dir, "text_lines"), lower=False, ws_chars=ASCII_WS_CHARS)


# --------------------------------------------------------------------------- reviews

def parse_csv_lines(lines: DataFrame, ddl: str, column: str = "value") -> DataFrame:
    """Each line as one CSV record under ``ddl`` (comma separated, quotes doubled
    inside quoted fields), next to the original ``line``.

    Fields are kept as written (no trimming; an empty field is ``''``);
    missing trailing fields are NULL.
    """
    options = {"sep": ",", "quote": '"', "escape": '"', "nullValue": _NO_NULL_MARKER,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "mode": "PERMISSIVE"}
    rec = F.from_csv(F.col(column), ddl, options)
    return lines.select(F.col(column).alias("line"), rec.alias("r")).select("line", "r.*")


def parse_reviews(lines: DataFrame, column: str = "value") -> DataFrame:
    """Review lines as ``Review, Rating``; a line with fewer than two fields
    gets a NULL ``Rating``."""
    return parse_csv_lines(lines, "Review STRING, Rating STRING", column)


def field_histogram(parsed: DataFrame, field: str, header_line: str | None = None,
                    observation: Observation | None = None, name: str | None = None) -> DataFrame:
    """Lines per value of ``field`` (as text). Lines equal to ``header_line``
    are skipped; lines without the field have no value and, with
    ``observation``, are reported as ``n_bad``."""
    if header_line is not None:
        parsed = parsed.filter(F.col("line") != header_line)
    if observation is not None:
        parsed = parsed.observe(observation, F.count_if(F.col(field).isNull()).alias("n_bad"))
    return (parsed.filter(F.col(field).isNotNull())
            .groupBy(F.col(field).alias(name or field)).agg(F.count(F.lit(1)).alias("n")))


def rating_histogram(lines: DataFrame, header: bool = True,
                     observation: Observation | None = None) -> DataFrame:
    """Lines per rating text. Header lines are skipped unless ``header=False``.

    Lines with fewer than two fields have no rating; with ``observation``
    their number is reported as ``n_bad`` while the histogram is computed.
    """
    return field_histogram(parse_reviews(lines), "Rating", REVIEW_HEADER if header else None,
                           observation, name="rating")


def rating_histogram_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_histogram(read_table(spark, base_dir, "review_lines"),
                            observation=Observation("bad_review_lines"))


# --------------------------------------------------------------------------- coins

def parse_number(text: Column) -> Column:
    """A finite double when ``text`` (trimmed) is a plain number, else NULL.

    Spark's own cast would also accept forms such as ``1d``, ``NaN`` or
    ``Infinity``; the pattern check comes first.
    """
    t = strip_ws(text)
    v = F.when(t.rlike(NUMBER_RE), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def coin_bad_records(coins: DataFrame, column: str = "volume_24h") -> DataFrame:
    return coins.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(parse_number(F.col(column)).isNull()).alias("n_bad"),
    )


def coin_bad_records_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return coin_bad_records(read_table(spark, base_dir, "coin_quotes"))


def top_by_number(rows: DataFrame, value_col: str, name_col: str, n: int = 10,
                  value_name: str = "volume") -> DataFrame:
    """The ``n`` rows with the highest numeric ``value_col``, ties by ``name_col``
    (both descending); values that are not plain finite numbers are skipped."""
    valued = rows.select(name_col, parse_number(F.col(value_col)).alias(value_name)).filter(
        F.col(value_name).isNotNull())
    return top_n(valued, n, [F.desc(value_name), F.desc_nulls_last(name_col)]).select(
        "rank", name_col, value_name)


def top_coins(coins: DataFrame, n: int = 10, column: str = "volume_24h") -> DataFrame:
    """The ``n`` rows with the highest numeric volume, ties by coin (both descending)."""
    return top_by_number(coins, column, "coin", n)


def top_coins_by_volume_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_coins(read_table(spark, base_dir, "coin_quotes"))


# --------------------------------------------------------------------------- multi-input

def read_text_inputs(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Several inputs (folders, globs or files) as one bag of ``(path, value)`` lines.

    Each input is read on its own and the reads are unioned by name, so an
    input listed twice counts twice. Plain text inputs take the file path
    from the scan's metadata.
    """
    frames = []
    for p in paths:
        if fmt == "text":
            frames.append(spark.read.text(p).select(F.col("_metadata.file_path").alias("path"), "value"))
        else:
            frames.append(spark.read.format(fmt).load(p).select("path", "value"))
    return union_all(frames)


def lines_per_path(lines: DataFrame) -> DataFrame:
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.length("value")).cast("bigint").alias("n_chars"),
    )


def text_inputs_union_query(spark: SparkSession, base_dir: str) -> DataFrame:
    from lakeloom.sources.tables import table_path

    inputs = [table_path(base_dir, "text_lines"), table_path(base_dir, "review_lines")]
    return lines_per_path(read_text_inputs(spark, inputs))


# --------------------------------------------------------------------------- SQL statements of the results

_SQL_WS = SQL_WS_CLASS
_SQL_NUMBER = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"
_SQL_PARSED_VOLUME = f"""
SELECT *, CASE WHEN regexp_full_match(t, '{_SQL_NUMBER}') AND isfinite(TRY_CAST(t AS DOUBLE))
               THEN TRY_CAST(t AS DOUBLE) END AS v
FROM (SELECT *, regexp_replace(volume_24h, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') AS t FROM coin_quotes)
"""

WORD_COUNT_CASED_SQL = """
SELECT w AS word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) AS w FROM text_lines)
GROUP BY w
"""

COIN_BAD_RECORDS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS n_bad
FROM ({_SQL_PARSED_VOLUME})
"""

TOP_COINS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY v DESC, coin DESC) AS INTEGER) AS rank, coin, v AS volume
FROM ({_SQL_PARSED_VOLUME}) WHERE v IS NOT NULL QUALIFY rank <= 10
"""

LINES_PER_PATH_SQL = """
SELECT path, CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(length(value)) AS BIGINT) AS n_chars
FROM (SELECT path, value FROM text_lines UNION ALL SELECT path, value FROM review_lines)
GROUP BY path
"""

WORD_COUNT_SQL = f"""
SELECT w AS word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_split_to_array(lower(value), '{_SQL_WS}+')) AS w FROM text_lines)
WHERE w <> ''
GROUP BY w
"""
