"""Click-log parsing and bucketing on hand-built lines, malformed ones included."""

from __future__ import annotations

import datetime
import os

from lumenflow.operators import clicks as ops
from lumenflow.plans import clicks as jobs

SCHEMA = "path string, line_no bigint, value string"

# Made-up click-log lines for the test: (line, bucket or None for malformed, or "header")
LINES = [
    ("Datetime,User ID", "header"),
    ("2024-01-01 05:59:59,7", "0-6"),
    ("2024-01-02 06:00:00,7", "6-12"),
    ("2024-01-02 12:00:00,8", "12-18"),
    ("2024-01-02 18:00:00,8", "18-24"),
    ("2024-01-02 23:59:59,", "18-24"),
    ("someday 7:99:99,", "6-12"),
    ("2024-01-01 -1:00:00,7", "0-6"),
    ("2024-01-01 +07:00:00,7", "6-12"),
    ("2024-01-01 0000000000000000000013:00:00,7", "12-18"),
    ("2024-01-01 -99999999999999:00:00,7", "0-6"),
    ("2024-01-01 24:00:00,7", None),
    ("2024-01-01 10:00:00.5,7", None),
    ("2024-01-01 10:00,7", None),
    ("2024-01-01 10:00:00,7,8", None),
    ("", None),
    ("2024-01-01  10:00:00,7", None),
    (" 2024-01-01 10:00:00,7", None),
    ("2024-01-01T10:00:00,7", None),
    ("Datetime, User ID", None),
    ("datetime,user id", None),
    ("2024-01-01 1０:00:00,7", None),
    ("2024-01-01 10:00:00,7\n", "6-12"),
]


def _lines(spark):
    rows = [("clicks/a.csv", i, v) for i, (v, _) in enumerate(LINES)]
    rows.append(("clicks/b.csv", 0, "Datetime,User ID"))
    return spark.createDataFrame(rows, SCHEMA)


def test_buckets_quarantine_and_headers(spark):
    lines = _lines(spark)
    buckets = {r["line_no"]: r["bucket"] for r in ops.click_time_buckets(lines).where("path = 'clicks/a.csv'").collect()}
    quarantined = {r["line_no"] for r in ops.click_log_quarantine(lines).collect()}
    kept = {r["line_no"] for r in ops.drop_header_lines(lines).where("path = 'clicks/a.csv'").collect()}
    for i, (value, expected) in enumerate(LINES):
        if expected == "header":
            assert i not in kept and i not in quarantined and i not in buckets
        elif expected is None:
            assert i in quarantined and i not in buckets, value
        else:
            assert buckets.get(i) == expected, value
    assert ops.drop_header_lines(lines).where("path = 'clicks/b.csv'").count() == 0


def test_parsed_fields(spark):
    parsed = {r["line_no"]: r for r in ops.parse_click_log(_lines(spark)).collect()}
    row = parsed[6]
    assert (row["date"], row["hour"], row["minute"], row["second"], row["user_id"]) == ("someday", 7, 99, 99, "")
    assert parsed[8]["hour"] == 7 and parsed[9]["hour"] == 13
    assert parsed[10]["hour"] is None  # a valid negative hour too large for 32 bits


def test_histogram_law_and_output_files(spark, scratch, sf001):
    lines = jobs.click_lines(spark, sf001)
    hist = {r["bucket"]: r["clicks"] for r in ops.click_histogram(lines).collect()}
    by_user = ops.clicks_by_user_and_bucket(lines).groupBy("bucket").sum("clicks").collect()
    assert {r["bucket"]: r["sum(clicks)"] for r in by_user} == hist
    out = os.path.join(scratch, "job")
    result = jobs.click_histogram(spark, sf001, out)
    assert {r["bucket"]: r["clicks"] for r in result.collect()} == hist
    text_lines = {r["value"] for r in spark.read.text(f"{out}/histogram").collect()}
    assert text_lines == {f"('{b}', {n})" for b, n in hist.items()}
    assert spark.read.parquet(f"{out}/quarantine").count() == ops.click_log_quarantine(lines).count()


def test_dates_are_read_in_both_spellings(spark):
    dates = ["2024-02-29", "29/02/2024", "2023-02-29", "2024-2-29", "31/04/2024", "", "someday", "２024-02-29"]
    lines = spark.createDataFrame([("clicks/a.csv", i, f"{date} 7:00:00,7") for i, date in enumerate(dates)], SCHEMA)
    found = {(r.date, r.bucket): r.clicks for r in ops.clicks_by_date_and_bucket(lines).collect()}
    assert found == {(datetime.date(2024, 2, 29), "6-12"): 2, (None, "6-12"): 6}


def test_events_histogram(spark, sf001):
    got = {r["bucket"]: r["clicks"] for r in jobs.clicks_by_time_of_day_events(spark, sf001).collect()}
    assert got == {"0-6": 55, "6-12": 51, "12-18": 43, "18-24": 61}


def test_scan_reads_one_column_with_pushed_filter(spark, sf001):
    plan = ops.click_histogram(jobs.click_lines(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan
    assert "PushedFilters: [IsNotNull(value), Not(EqualTo(value,Datetime,User ID))]" in plan


def test_quarantine_summary_names_the_first_broken_rule(spark):
    lines = _lines(spark)
    summary = {(r["path"], r["problem"]): r["n_lines"] for r in ops.click_quarantine_summary(lines).collect()}
    assert sum(summary.values()) == ops.click_log_quarantine(lines).count()
    assert summary[("clicks/a.csv", "hour_range")] == 1
    assert summary[("clicks/a.csv", "comma_count")] == 2  # an extra field, an empty line
    # two spaces, a leading space, a T separator and two header variants without a space before the comma
    assert summary[("clicks/a.csv", "space_count")] == 5
    assert summary[("clicks/a.csv", "clock_fields")] == 1
    assert summary[("clicks/a.csv", "clock_digits")] == 2  # fractional seconds, a non-ASCII digit


def test_strict_parsing_stops_on_a_malformed_line(spark):
    import pytest as _pytest

    good = spark.createDataFrame([("p", 0, "Datetime,User ID"), ("p", 1, "d 1:2:3,u")], SCHEMA)
    assert ops.parse_click_log(good, on_error="fail").count() == 1
    with _pytest.raises(Exception, match="malformed click line p:2"):
        ops.parse_click_log(spark.createDataFrame([("p", 2, "d 25:2:3,u")], SCHEMA), on_error="fail").collect()


def _python_bucket(line: str):
    """The click-line rule written directly in Python: a bucket, None when malformed, or 'header'."""
    import re

    if line == "Datetime,User ID":
        return "header"
    if line.count(",") != 1:
        return None
    head, _user = line.split(",")
    if head.count(" ") != 1:
        return None
    fields = head.split(" ")[1].split(":")
    if len(fields) != 3 or not all(re.fullmatch(r"[+-]?[0-9]+", f) for f in fields):
        return None
    hour = int(fields[0])
    if hour >= 24:
        return None
    return "0-6" if hour < 6 else "6-12" if hour < 12 else "12-18" if hour < 18 else "18-24"


def test_random_lines_follow_the_rule(spark):
    import random

    rng = random.Random(5)
    pieces = ["2026-03-01", "7", "07", "23", "24", "-3", "+5", "1.5", ":", ":", ",", ",", " ", " ", "T", "x", "",
              "00", "9999999999", "١"]
    lines = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    lines += [f"d {rng.randint(-30, 40)}:{rng.randint(0, 99)}:{rng.randint(0, 99)},{rng.randint(0, 9)}"
              for _ in range(1000)]
    df = spark.createDataFrame([("p", i, v) for i, v in enumerate(lines)], SCHEMA)
    buckets = {r["line_no"]: r["bucket"] for r in ops.click_time_buckets(df).collect()}
    bad = {r["line_no"] for r in ops.click_log_quarantine(df).collect()}
    for i, line in enumerate(lines):
        want = _python_bucket(line)
        if want == "header":
            assert i not in buckets and i not in bad
        elif want is None:
            assert i in bad and i not in buckets, line
        else:
            assert buckets.get(i) == want, line
