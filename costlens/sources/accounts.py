"""The report's account list: a headerless CSV of account id and name.

The raw list arrives as one row per physical line (``line_no``, ``line``).
Parsing is done with Spark's CSV parser on each cleaned line, so quoting
(commas inside quotes, doubled quotes) follows RFC 4180.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.operators.ordering import with_position

# The CSV record layout: the first field is the account id, the second the
# display name; further fields are ignored.
ACCOUNT_FIELDS = "account_id STRING, account_name STRING"
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

BYTE_ORDER_MARK = "\ufeff"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Strip a leading byte-order mark and trailing white space (``\\r``
    included); adds ``had_bom``, ``clean`` and ``field_count``."""
    raw = F.col("line")
    no_bom = F.regexp_replace(raw, "^" + BYTE_ORDER_MARK, "")
    clean = F.regexp_replace(no_bom, r"(?U)\s+$", "")
    outside_quotes = F.regexp_replace(clean, r'"(?:[^"]|"")*"', "")
    field_count = F.length(outside_quotes) - F.length(F.replace(outside_quotes, F.lit(","), F.lit(""))) + 1
    return (lines
            .withColumn("had_bom", raw.startswith(BYTE_ORDER_MARK))
            .withColumn("clean", clean)
            .withColumn("field_count", F.when(clean != "", field_count).otherwise(F.lit(0))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: line_no, account_id, account_name,
    field_count, had_bom."""
    parsed = clean_lines(lines).filter(F.col("clean") != "")
    rec = F.from_csv(F.col("clean"), ACCOUNT_FIELDS, CSV_OPTIONS)
    return parsed.select(
        "line_no",
        F.coalesce(rec["account_id"], F.lit("")).alias("account_id"),
        F.coalesce(rec["account_name"], F.lit("")).alias("account_name"),
        "field_count", "had_bom")


def load_accounts(lines: DataFrame) -> DataFrame:
    """Listed accounts: one row per distinct id, with the name of its last
    line and ``account_ordinal`` 1, 2, ... by its first line."""
    rows = parse_lines(lines)
    per_id = rows.groupBy("account_id").agg(
        F.min("line_no").alias("first_line"),
        F.max_by("account_name", "line_no").alias("account_name"))
    return (with_position(per_id, [F.col("first_line").asc()], "account_ordinal")
            .select("account_id", "account_name", "account_ordinal"))


def account_list_issues(lines: DataFrame) -> DataFrame:
    """Lines skipped or overridden when the list is parsed, with the first
    reason that applies: blank, missing_name, repeated_id, extra_fields,
    had_bom.  The parsed list itself is not changed."""
    cleaned = clean_lines(lines)
    rec = F.from_csv(F.col("clean"), ACCOUNT_FIELDS, CSV_OPTIONS)
    with_id = cleaned.withColumn(
        "account_id", F.when(F.col("clean") != "", F.coalesce(rec["account_id"], F.lit(""))))
    first_seen = (with_id.filter(F.col("account_id").isNotNull())
                  .groupBy("account_id").agg(F.min("line_no").alias("first_line")))
    joined = with_id.join(first_seen, "account_id", "left")
    reason = (F.when(F.col("clean") == "", "blank")
              .when(F.col("field_count") < 2, "missing_name")
              .when(F.col("line_no") > F.col("first_line"), "repeated_id")
              .when(F.col("field_count") > 2, "extra_fields")
              .when(F.col("had_bom"), "had_bom"))
    return (joined.select("line_no", "account_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def read_account_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw account-list CSV file as (line_no, line) rows.

    The list is one small UTF-8 file, read whole and split into lines so
    the file order is kept as ``line_no``.
    """
    text = spark.read.text(path, wholetext=True)
    return text.select(F.posexplode(F.split(F.col("value"), "\n")).alias("line_no", "line")).select(
        F.col("line_no").cast("bigint"), "line")
