"""Scanning texts for leaked credentials, with a random forest against false positives.

Candidates are long tokens with a digit, and whatever is assigned to a name such
as ``password``, of any length and with any characters. A forest judges them by their length,
their changes between character classes, how much of them a dictionary of
ordinary words covers, where the document came from, and the neighbouring
words. It is trained on labelled findings; where none are at hand, findings
whose form alone settles the matter serve as labels. All of it runs in the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import checkpointed
from lakeloom.sources.tables import read_table

# A stretch of 12 or more key characters; (?=...) asks for a digit in it.
CANDIDATE = r"(?<![\w+/=-])(?=[A-Za-z_+/=-]*+[0-9])[\w+/=-]{12,}+"
ASSIGNED = r"(?i)(pass(word|wd)?|secret|token|api_?key)\W*[=:]\W*$"
# A name and its assignment, up to and with the opening quote; VALUE starts at the mark put behind it.
NAMED = r"""(?i)(?:pass(?:word|wd)?|secret|token|api_?key)[^\w=:]*+[=:][=:>]*+\s*+(?:\\*+["'])?+(?=\S)"""
MARK, BLANK = "\x01", "\x02"  # BLANK stands for a blank in a quoted value
NEXT_NAME = r"""[&;,]["']?[\w.-]++["']?[=:]"""
VALUE = "|".join([
    r"""(?<=\\["']\x01)[^"'\\\x01]++""", r"""(?<="\x01)(?:[^"\\\x01]|\\.)++""", r"""(?<='\x01)(?:[^'\\\x01]|\\.)++""",
    # Without quotes: up to the next name, a closing quote, or the marks that close the sentence.
    rf"""(?<=\x01)(?<!["']\x01)(?!{NEXT_NAME})[^\x01](?:(?!{NEXT_NAME}|["'](?!\w)|[,;.)\]}}>]++$)[^\x01])*+"""])
NEAR = 100  # characters of the surroundings that are looked at
FIRST_WORD = r"^[^\p{L}\p{N}_]*([\p{L}\p{N}_]+)"
LAST_WORD = r"([\p{L}\p{N}_]+)[^\p{L}\p{N}_]*$"
# Forms that settle what a finding is.
SECRET_FORMS = (r"^(AKIA|ASIA)[0-9A-Z]{16}$", r"^gh[pousr]_[A-Za-z0-9]{36}$", r"^xox[abprs]-[0-9A-Za-z-]{10,}$",
                r"^sk_live_[0-9A-Za-z]{16,}$")
HARMLESS_FORMS = (r"^[0-9_+/=-]+$", r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", r"^[a-z]+(-[a-z]+)*-?[0-9]{1,4}$")
NUMBERS = ("length", "changes", "distinct", "digits", "covered", "assigned")
WORDS = ("before", "after", "path")


def candidates(docs: DataFrame) -> DataFrame:
    """Candidates of every text with their word number (from 0), neighbours and path.

    ``docs`` has ``doc_id``, ``text`` and ``path``; null texts have none.
    ``name=value`` tokens count as the value, with the name as part of the word
    before. A token without blanks, such as a line of JSON, may hold many
    candidates; their neighbours are then the words next to them inside it.
    """
    marked = F.regexp_replace(F.translate("text", MARK + BLANK, "  "), NAMED, "$0" + MARK)
    for quote in "\"'":  # a quoted value stays one word
        marked = F.regexp_replace(
            marked, rf"((?:{quote}\x01(?=[^{quote}\n]*+{quote})|\G(?!^))[^{quote}\s]*+) ", "$1" + BLANK)
    spaced = F.split(F.regexp_replace(marked, r"(?i)(pass(?:word|wd)?|secret|token|api_?key)([=:])", "$1$2 "), r"\s+")
    words = docs.where(F.col("text").rlike(CANDIDATE) | F.col("text").rlike(NAMED)).select(
        "doc_id", "path", spaced.alias("words"))
    near = F.transform("words", lambda w, i: F.struct(
        i.alias("word"), w.alias("token"), _end(F.when(i > 0, F.get("words", i - 1))).alias("before"),
        _end(F.when(i > 1, F.get("words", i - 2))).alias("earlier"), F.left(F.get("words", i + 1), F.lit(NEAR)).alias("after")))
    tokens = words.select("doc_id", "path", F.inline(F.filter(near, lambda s: s["token"].rlike(CANDIDATE) | s["token"].contains(MARK))))
    around = ["doc_id", "path", "word", "earlier", "before", "after"]
    parts = tokens.select(*around, *[column for name, pattern in (("keys", CANDIDATE), ("values", VALUE)) for column in (
        F.regexp_extract_all("token", F.lit(pattern), 0).alias(name), F.split("token", pattern, -1).alias(f"around_{name}"))])
    # A value that is a key as a whole is among the keys already.
    values = F.filter(_with_sides("values", "around_values"), lambda s: ~s["candidate"].rlike(f"^{CANDIDATE}$"))
    each = parts.select(*around, F.inline(F.concat(_with_sides("keys", "around_keys"), values)))
    inside = lambda side, pattern: F.nullif(F.regexp_extract(side, pattern, 1), F.lit(""))
    plain = lambda text: F.translate(text, BLANK + MARK, " ")
    return each.select("doc_id", "word", F.coalesce("path", F.lit("")).alias("path"), plain("candidate").alias("candidate"),
                       F.lower(plain(F.coalesce(inside("lead", LAST_WORD), "before", F.lit("")))).alias("before"),
                       F.lower(plain(F.coalesce(inside("trail", FIRST_WORD), "after", F.lit("")))).alias("after"),
                       F.rtrim(F.concat_ws(" ", "earlier", "before", "lead")).rlike(ASSIGNED).cast("double").alias("assigned"))


def _with_sides(found: str, between: str) -> Column:
    """Structs of each match and the text on both sides: what lies between two matches belongs to both, as does the other match."""
    return F.transform(found, lambda c, i: F.struct(
        c.alias("candidate"),
        _end(F.concat(F.coalesce(F.get(found, i - 1), F.lit("")), F.get(between, i))).alias("lead"),
        F.left(F.concat(F.get(between, i + 1), F.coalesce(F.get(found, i + 1), F.lit(""))), F.lit(NEAR)).alias("trail")))


def _end(text: Column) -> Column:
    return F.right(text, F.lit(NEAR))


def dictionary(docs: DataFrame, least: int = 20) -> DataFrame:
    """Words of three letters and more that occur at least ``least`` times in all texts."""
    return (docs.select(F.explode(F.split(F.lower("text"), r"[^a-z]+")).alias("piece"))
            .where(F.length("piece") >= 3).groupBy("piece").count().where(F.col("count") >= least).select("piece"))


def with_features(found: DataFrame, known: DataFrame) -> DataFrame:
    """Add the forest's numbers to candidates; ``known`` is the dictionary."""
    texts = found.select("candidate").distinct()
    pieces = texts.select("candidate", F.explode(F.split(F.lower("candidate"), "[^a-z]+")).alias("piece"))
    covered = pieces.where(F.length("piece") >= 3).join(known, "piece").groupBy("candidate").agg(
        F.sum(F.length("piece")).alias("letters"))
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.col("candidate"), "[a-z]+", "\u0001"), "[A-Z]+", "\u0002"),
                               "[0-9]+", "\u0003")
    length = F.length("candidate").cast("double")
    return found.join(covered, "candidate", "left").withColumns({
        "length": length, "changes": F.length(classes) / length,
        "distinct": F.size(F.array_distinct(F.split("candidate", ""))) / length,
        "digits": F.length(F.regexp_replace("candidate", "[^0-9]", "")) / length,
        "covered": F.coalesce("letters", F.lit(0)) / length}).drop("letters")


def label_by_form() -> Column:
    """1 for findings that can only be secrets, 0 for those that cannot be, else null.

    Of assigned values that are no long keys, only ordinary words are labelled.
    """
    is_any = lambda forms: reduce(or_, [F.col("candidate").rlike(f) for f in forms])
    named = (F.col("assigned") == 1) & F.col("candidate").rlike("[A-Za-z]") & (F.col("length") >= 16)
    long_key = F.col("candidate").rlike(f"^{CANDIDATE}$")
    return F.when(is_any(SECRET_FORMS) | named & long_key, 1.0).when(
        is_any(HARMLESS_FORMS) & long_key | (F.col("covered") == 1), 0.0)


def judge(findings: DataFrame, labelled: DataFrame, trees: int = 40, most_rows: int = 50_000) -> DataFrame:
    """``findings`` with ``secret_score``, the share of the forest's trees that call them secret.

    ``labelled`` holds findings with ``label`` (1 secret, 0 not). At most
    ``most_rows`` different ones train the forest, chosen by hash. Without
    labels of both kinds the score is that of the one kind, or null.
    """
    rows = checkpointed(labelled.where("label IS NOT NULL").select(*NUMBERS, *WORDS, "label", "candidate")
                        .dropDuplicates(["candidate", "label"]).orderBy(F.xxhash64("candidate"), "label").limit(most_rows))
    kinds = [r.label for r in rows.select("label").distinct().collect()]
    if len(kinds) < 2:
        return findings.withColumn("secret_score", F.lit(kinds[0] if kinds else None).cast("double"))
    hasher = FeatureHasher(inputCols=[*NUMBERS, *WORDS], outputCol="features", numFeatures=256)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=7).fit(hasher.transform(rows))
    scored = forest.transform(hasher.transform(findings))
    return scored.select(*findings.columns, vector_to_array("probability")[1].alias("secret_score"))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All candidates of ``docs`` (``doc_id``, ``text``, ``path``) with ``secret_score`` and ``is_secret``.

    Null and empty texts have no candidates; repeated rows report theirs again;
    other columns are ignored. ``labelled`` has the columns of
    :func:`with_features` and ``label``; by default labels follow from the form.
    """
    findings = checkpointed(with_features(candidates(docs), dictionary(docs)))
    scored = judge(findings, findings.withColumn("label", label_by_form()) if labelled is None else labelled)
    return scored.withColumn("is_secret", F.col("secret_score") >= 0.5)


def credentials_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate credential in the documents and the forest's verdict on it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", F.col("source").alias("path"))
    return find_secrets(docs).select("doc_id", "word", "candidate", "before", "after", *NUMBERS, "secret_score", "is_secret")
