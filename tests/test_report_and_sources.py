"""Report publishing, CSV round trips, SQL over billing and raw account files."""

# Account ids, names, deliveries and API documents in this file are made up for the tests.

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from costlens import jobs
from costlens.plans.report import read_table, report_location
from costlens.plans.sheets import SHEET_NAMES, report_layout
from costlens.sources.accounts import load_accounts, read_account_file
from tests.builders import billing


def test_report_writes_eight_tables_readable_with_types_and_replaces(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    first = {r.sheet: r.row_count for r in jobs.commitment_report(spark, sf001, report_root=root).collect()}
    assert sorted(first) == sorted(SHEET_NAMES)
    inputs = jobs.Inputs(spark, sf001)
    tables = jobs.report_tables(spark, sf001, inputs=inputs)
    location = report_location(root, dt.date(2024, 4, 26), dt.date(2024, 6, 25))
    assert os.path.basename(location) == "commitment-report_2024-04-26_2024-06-25"
    for name, df in tables.items():
        back = read_table(spark, f"{location}/{name}", df)
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
        assert back.count() == df.count() == first[name]
    again = {r.sheet: r.row_count for r in jobs.commitment_report(spark, sf001, report_root=root).collect()}
    assert again == first
    purchased = read_table(spark, f"{location}/sp-purchased", tables["sp-purchased"])
    assert purchased.filter(F.col("end_time").isNull()).count() == 0


def test_display_layout_uses_report_headers(spark, sf001):
    sheet = jobs.sheet_rds_coverage(spark, sf001)
    shown = report_layout(sheet, "ri-rds-coverage")
    assert shown.columns == ["#", "Account ID", "Account Name", "Product Region",
                             "reservation_covered_hours", "On Demand Hours", "Coverage (%)",
                             "On Demand Cost ($)"]


def test_raw_account_file_keeps_line_order(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "accounts.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\ufeff000111,first\r\n\r\n000222,\"second, team\"\r\n000111,renamed\r\n")
    got = sorted(map(tuple, load_accounts(read_account_file(spark, path)).collect()), key=lambda r: r[2])
    assert got == [("000111", "renamed", 1), ("000222", "second, team", 2)]


def test_every_report_table_has_a_display_layout(spark, sf001):
    tables = jobs.report_tables(spark, sf001)
    for name, df in tables.items():
        shown = report_layout(df, name)
        assert shown.columns[0] == "#"
        assert len(shown.columns) == len(df.columns)
        assert shown.count() == df.count()
