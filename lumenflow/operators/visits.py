"""What clicks tell about users and log producers over time: late lines, visits, users online, loyalty.

All of it starts from click-log lines with a readable day and time. A file or a user may have a large part
of all lines, so no step gathers one of them: long files are cut by line number and long histories by time,
and what crosses a cut is settled among a few rows for each piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lumenflow.functions.clicks import clock_time, day_of, timed_clicks

# Line numbers of one file that one task reads in order.
LINES_PER_PART = 100_000
# Seconds of one user's clicks that one task reads in order, and that one task follows users online.
SECONDS_PER_SLOT = 6 * 3600


def file_parts(lines: DataFrame, lines_per_part: int = LINES_PER_PART) -> DataFrame:
    """``path, part, timed_lines, latest``: how many timed lines each piece of a file has, and the latest time on them."""
    timed = timed_clicks(lines, ["path", "line_no"], metrics="file_parts")
    return (timed.groupBy("path", F.floor(F.col("line_no") / lines_per_part).alias("part"))
            .agg(F.count(F.lit(1)).alias("timed_lines"), F.max("seconds").alias("latest")))


def late_click_lines(lines: DataFrame, parts: DataFrame, min_seconds: int = 3600,
                     lines_per_part: int = LINES_PER_PART) -> DataFrame:
    """``path, line_no, click_time, seconds_behind`` of lines far behind the latest time on earlier lines of their file.

    ``parts`` comes from :func:`file_parts`, cut alike. The latest time of all earlier pieces is
    carried into each piece; within a piece only smaller line numbers count, so copies of a line are never
    behind each other.
    """
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("path", "part", F.max("latest").over(before).alias("carried"))
    timed = timed_clicks(lines, ["path", "line_no"]).withColumn("part", F.floor(F.col("line_no") / lines_per_part))
    earlier = Window.partitionBy("path", "part").orderBy("line_no").rangeBetween(Window.unboundedPreceding, -1)
    judged = timed.withColumn("inside", F.max("seconds").over(earlier)).join(carried, ["path", "part"])
    behind = F.greatest("inside", "carried") - F.col("seconds")
    return (judged.select("path", "line_no", "seconds", behind.alias("seconds_behind"))
            .where(F.col("seconds_behind") >= min_seconds)
            .select("path", "line_no", clock_time(F.col("seconds")).alias("click_time"), "seconds_behind"))


def late_line_summary(parts: DataFrame, late: DataFrame) -> DataFrame:
    """``path, timed_lines, late_lines, longest_delay`` (seconds; 0 without late lines) of every file with timed lines."""
    counted = late.groupBy("path").agg(F.count(F.lit(1)).alias("late_lines"), F.max("seconds_behind").alias("longest_delay"))
    files = parts.groupBy("path").agg(F.sum("timed_lines").alias("timed_lines"))
    return files.join(counted, "path", "left").na.fill(0, ["late_lines", "longest_delay"])


def _runs(rows: DataFrame, by: list[str], gap: int) -> DataFrame:
    """Join rows of ``first``, ``last`` and ``clicks`` to runs without a pause longer than ``gap``."""
    ordered = Window.partitionBy(*by).orderBy("first", "last")
    starts = F.coalesce((F.col("first") - F.lag("last").over(ordered) > gap).cast("long"), F.lit(1))
    numbered = rows.withColumn("starts", starts).withColumn("run", F.sum("starts").over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*by, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("clicks").alias("clicks"))


def session_times(lines: DataFrame, gap: int = 1800, slot: int = SECONDS_PER_SLOT) -> DataFrame:
    """``user_id, first, last`` (seconds) and ``clicks`` of every visit; see :func:`click_sessions`.

    Clicks are joined to runs within slots of time. A run can go on in the next slot only if it lies within
    ``gap`` of the border, so of each slot at most two runs of a user meet the user's other slots.
    """
    clicks = timed_clicks(lines, []).select("user_id", F.floor(F.col("seconds") / slot).alias("slot"),
                                            F.col("seconds").alias("first"), F.col("seconds").alias("last"), F.lit(1).cast("long").alias("clicks"))
    runs = _runs(clicks, ["user_id", "slot"], gap)
    open_ended = (F.col("first") - F.col("slot") * slot <= gap) | ((F.col("slot") + 1) * slot - F.col("last") <= gap)
    return _runs(runs.withColumn("slot", F.when(~open_ended, F.col("slot"))), ["user_id", "slot"], gap).drop("slot", "run")


def click_sessions(lines: DataFrame, gap: int = 1800) -> DataFrame:
    """``user_id, session_start, session_end, clicks``: clicks of a user with at most ``gap`` seconds from one to the next.

    Files and line order don't matter, and repeated lines count as clicks. The empty user is one, too.
    """
    return session_times(lines, gap).select("user_id", clock_time(F.col("first")).alias("session_start"),
                                            clock_time(F.col("last")).alias("session_end"), "clicks")


def peak_concurrent_users(lines: DataFrame, gap: int = 1800, slot: int = SECONDS_PER_SLOT) -> DataFrame:
    """``date, peak, peak_at``: the most users online in one second of each day, and the first such second.

    A user is online from the first to the last second of each visit. A visit counts 1 up where it starts
    and 1 down after it ends. It is cut at the borders of slots, so each slot is added up on its own.
    """
    visits = session_times(lines, gap, slot)
    slots = F.sequence(F.floor(F.col("first") / slot), F.floor(F.col("last") / slot))
    cut = visits.select("first", "last", F.explode(slots).alias("slot"))
    start, end = F.greatest("first", F.col("slot") * slot), F.least("last", (F.col("slot") + 1) * slot - 1)
    steps = cut.select("slot", F.inline(F.array(F.struct(start.alias("second"), F.lit(1).alias("step")),
                                                F.struct((end + 1).alias("second"), F.lit(-1).alias("step")))))
    changes = steps.groupBy("slot", "second").agg(F.sum("step").alias("step"))
    online = changes.select("slot", "second", F.sum("step").over(
        Window.partitionBy("slot").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("online"))
    best = F.struct("online", -F.col("second")).alias("best")
    peaks = online.where("online > 0").groupBy(day_of(F.col("slot") * slot).alias("date")).agg(F.max(best).alias("best"))
    return peaks.select("date", F.col("best.online").alias("peak"), clock_time(-F.col("best.col2")).alias("peak_at"))


def user_retention(lines: DataFrame) -> DataFrame:
    """``cohort_week, weeks_later, n_users, retention``: users of the week they were first seen in who click again later.

    Each task first reduces a user to the distinct weeks with a click, so users are shuffled once, and a very active one
    is a row like any other. Weeks start on Monday.
    """
    day = day_of(F.col("seconds"))
    weeks = timed_clicks(lines, []).select("user_id", F.date_sub(day, F.weekday(day)).alias("week"))
    users = weeks.groupBy("user_id").agg(F.collect_set("week").alias("weeks"))
    seen = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = F.expr("datediff(week, cohort_week) div 7").cast("int")
    counted = seen.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("n_users"))
    # Everybody of a cohort is in its first week.
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("n_users"))).over(Window.partitionBy("cohort_week"))
    return counted.select("cohort_week", "weeks_later", "n_users", (F.col("n_users") / cohort).alias("retention"))


def active_users(lines: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """``date`` and ``users_<n>d``: distinct users on each day with clicks, and in the ``n`` days that end with it.

    A user counts on a day for every span that reaches back to the user's last active day. So from each active day
    up to the next one, or as far as the span reaches, the user adds one; days are then added up as changes.
    """
    days = timed_clicks(lines, []).groupBy("user_id", F.floor(F.col("seconds") / 86400).alias("day")).agg(F.count(F.lit(1)).alias("clicks"))
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    stays = days.select("day", following.alias("following"))
    ends = [F.least(F.col("day") + span, "following") for span in spans]
    up = F.struct(F.col("day").alias("day"), F.lit(1).alias("active"), *(F.lit(1).alias(f"c{span}") for span in spans))
    downs = [F.struct(end.alias("day"), F.lit(0).alias("active"), *(F.lit(-1 if other == span else 0).alias(f"c{other}") for other in spans))
             for span, end in zip(spans, ends)]
    changes = stays.select(F.inline(F.array(up, *downs))).groupBy("day").agg(F.sum("active").alias("active"),
                                                                            *(F.sum(f"c{span}").alias(f"c{span}") for span in spans))
    # One row for each calendar day is left here.
    until = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select("day", "active", *(F.sum(f"c{span}").over(until).alias(f"users_{span}d") for span in spans))
    return totals.where("active > 0").select(F.date_from_unix_date(F.col("day").cast("int")).alias("date"), *(f"users_{span}d" for span in spans))
