"""Click-log line rules.

A click line reads ``<date> <H>:<M>:<S>,<user>``. The header line is dropped
wherever it stands. Any other line is valid when it has exactly one comma, exactly
one space before the comma, and three clock fields after that space, each an
optional sign then ASCII digits, with the hour below 24. Date, minute, second and
user are not checked; the user may be empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# The header line of a click-log file.
HEADER = "Datetime,User ID"


# One clock field: an optional sign then ASCII digits.
CLOCK_FIELD_PATTERN = r"\A[+-]?[0-9]+\z"


def is_header(value: Column) -> Column:
    return value == F.lit(HEADER)


def hour_below_24(hour_text: Column) -> Column:
    """True when a signed digit string is below 24, however many digits it has."""
    negative = hour_text.startswith("-")
    magnitude = F.regexp_replace(hour_text, r"^[+-]?0*", "")
    small = (F.length(magnitude) <= 2) & (F.concat(F.lit("0"), magnitude).try_cast("int") < 24)
    return negative | small


def parse_click_lines(lines: DataFrame, keep: list[str], value: str = "value",
                      metrics: str = "click_lines") -> DataFrame:
    """Columns ``keep``, ``valid``, ``problem`` and the typed fields of each line.

    ``problem`` names the first rule a malformed line breaks (``comma_count``,
    ``space_count``, ``clock_fields``, ``clock_digits``, ``hour_range``) and is null
    for a valid line; the typed fields are meaningful when the line is valid.

    Splitting on the single-character separators is cheaper than a regular expression
    over the whole line; the stages are separate projections so each split runs once.
    The result is observed under ``metrics``; the observation keeps a later filter on
    ``valid`` above the parse instead of re-inlining it below.
    """
    parts = lines.select(*keep, F.split(F.col(value), ",", -1).alias("_c"))
    head = parts.select(*keep, F.size("_c").alias("_nc"), F.get("_c", 1).alias("user_id"),
                        F.split(F.get("_c", 0), " ", -1).alias("_s"))
    clock = head.select(*keep, "_nc", "user_id", F.size("_s").alias("_ns"), F.get("_s", 0).alias("date"),
                        F.split(F.get("_s", 1), ":", -1).alias("_t"))
    fields = clock.select(*keep, "_nc", "_ns", "user_id", "date", F.size("_t").alias("_nt"),
                          *(F.get("_t", i).alias(f"_f{i}") for i in range(3)))
    shaped = ((F.col("_nc") == 2) & (F.col("_ns") == 2) & (F.col("_nt") == 3)
              & F.col("_f0").rlike(CLOCK_FIELD_PATTERN) & F.col("_f1").rlike(CLOCK_FIELD_PATTERN)
              & F.col("_f2").rlike(CLOCK_FIELD_PATTERN))
    problem = (F.when(F.col("_nc") != 2, F.lit("comma_count"))
               .when(F.col("_ns") != 2, F.lit("space_count"))
               .when(F.col("_nt") != 3, F.lit("clock_fields"))
               .when(~(F.col("_f0").rlike(CLOCK_FIELD_PATTERN) & F.col("_f1").rlike(CLOCK_FIELD_PATTERN)
                       & F.col("_f2").rlike(CLOCK_FIELD_PATTERN)), F.lit("clock_digits"))
               .when(~hour_below_24(F.col("_f0")), F.lit("hour_range")))
    typed = fields.select(
        *keep, F.coalesce(shaped & hour_below_24(F.col("_f0")), F.lit(False)).alias("valid"),
        problem.alias("problem"),
        "date", F.col("_f0").try_cast("int").alias("hour"), F.col("_f1").try_cast("int").alias("minute"),
        F.col("_f2").try_cast("int").alias("second"), "user_id",
        F.coalesce(F.col("_f0").startswith("-"), F.lit(False)).alias("negative_hour"))
    return typed.observe(metrics, F.count(F.lit(1)).alias("lines"), F.count(F.when(~F.col("valid"), 1)).alias("bad"))


def click_date(text: Column) -> Column:
    """The day written as ``yyyy-MM-dd`` or ``dd/MM/yyyy``; null for other forms and for days that do not exist."""
    year_first = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text)
    day_first = F.when(text.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
                       F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)))
    return F.coalesce(year_first, day_first).try_cast("date")


def timed_clicks(lines: DataFrame, keep: list[str], metrics: str = "timed_clicks") -> DataFrame:
    """Columns ``keep``, ``user_id`` and ``seconds`` of the lines with a real day and time; other lines are left out.

    ``seconds`` counts from the start of 1970 by the clock as written, without a time zone. Beyond the rules of a
    valid line, the day must exist, and hour, minute and second must lie in their ranges.
    """
    parsed = parse_click_lines(lines, keep, metrics=metrics).where("valid")
    clock = F.unix_date(click_date(F.col("date"))) * F.lit(86400).cast("long") + F.col("hour") * 3600 + F.col("minute") * 60 + F.col("second")
    in_range = F.col("hour").between(0, 23) & F.col("minute").between(0, 59) & F.col("second").between(0, 59)
    return parsed.select(*keep, "user_id", F.when(in_range, clock).alias("seconds")).where(F.col("seconds").isNotNull())


def clock_time(seconds: Column) -> Column:
    """The time that many seconds after the start of 1970, without a time zone."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def day_of(seconds: Column) -> Column:
    """The day of a time given in seconds since the start of 1970."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def time_of_day_bucket(hour: Column, negative: Column | None = None) -> Column:
    """Label an hour with its six-hour part of the day; the upper end is excluded.

    Negative hours fall in ``0-6``. Hours of 24 and above are not valid clicks and get
    ``18-24`` only if a caller lets them through.
    """
    low = hour < 6
    if negative is not None:
        low = negative | low
    return (F.when(low, "0-6")
            .when(hour < 12, "6-12")
            .when(hour < 18, "12-18")
            .otherwise("18-24"))
