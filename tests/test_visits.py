"""Late lines and visits where files and histories are cut into small pieces, against plain loops."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lumenflow.operators import visits

START = datetime(2026, 3, 1)


def click_lines(spark, clicks):
    """Lines of (path, line_no, minutes after START, user), some made malformed."""
    rows = [(path, no, f"{(START + timedelta(minutes=at)):%Y-%m-%d %H:%M:%S},{user}") for path, no, at, user in clicks]
    rows += [("a", 10_000 + i, value) for i, value in enumerate(
        ["Datetime,User ID", "2026-02-30 01:00:00,u", "2026-03-01 24:00:00,u", "2026-03-01 -1:00:00,u", "2026-03-01 01:60:00,u", "", "x"])]
    return spark.createDataFrame(rows, "path string, line_no long, value string")


def random_clicks(n=600):
    draw = random.Random(5)
    return [(draw.choice("ab"), i // 2, i * 5 + draw.choice([0, 0, 0, -30, -59, -60, -400, 700]), draw.choice(["hot", "hot", "u", ""])) for i in range(n)]


def test_late_lines_across_parts(spark):
    clicks = random_clicks()
    lines = click_lines(spark, clicks)
    want = []
    for path, no, at, _ in clicks:
        earlier = [other for p, n, other, _ in clicks if p == path and n < no]
        if earlier and max(earlier) - at >= 60:
            want.append((path, no, START + timedelta(minutes=at), (max(earlier) - at) * 60))
    for size in (7, 100_000):
        parts = visits.file_parts(lines, size)
        late = visits.late_click_lines(lines, parts, lines_per_part=size)
        assert sorted(map(tuple, late.collect())) == sorted(want)
    summary = {r.path: (r.timed_lines, r.late_lines, r.longest_delay) for r in visits.late_line_summary(parts, late).collect()}
    for path in "ab":
        delays = [row[3] for row in want if row[0] == path]
        assert summary[path] == (sum(c[0] == path for c in clicks), len(delays), max(delays))


def test_visits_across_slots(spark):
    clicks = random_clicks()
    # Exactly 30 minutes apart is one visit, also over many borders; a minute more is not.
    clicks += [("a", 1000 + i, 5000 + 30 * i, "steady") for i in range(50)] + [("a", 2000 + i, 5000 + 31 * i, "slow") for i in range(50)]
    by_user, want = defaultdict(list), []
    for _, _, at, user in clicks:
        by_user[user].append(at)
    for user, times in by_user.items():
        run = []
        for at in sorted(times):
            if run and at - run[-1] > 30:
                want.append((user, run[0], run[-1], len(run)))
                run = []
            run.append(at)
        want.append((user, run[0], run[-1], len(run)))
    lines = click_lines(spark, clicks)
    epoch = int((START - datetime(1970, 1, 1)).total_seconds())
    for slot in (3600, 5000, 86400 * 400):
        found = visits.session_times(lines, slot=slot)
        assert sorted((r.user_id, (r["first"] - epoch) // 60, (r["last"] - epoch) // 60, r.clicks) for r in found.collect()) == sorted(want)
    peaks = visits.peak_concurrent_users(lines, slot=3600).orderBy("date").collect()
    assert peaks == visits.peak_concurrent_users(lines, slot=86400).orderBy("date").collect()


def test_no_lines(spark):
    none = click_lines(spark, []).where(F.lit(False))
    for job in (visits.click_sessions, visits.peak_concurrent_users, visits.user_retention, visits.active_users):
        assert job(none).collect() == []
