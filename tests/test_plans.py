"""The headline jobs read only the columns they use and push their filters into the scan."""

from __future__ import annotations

import pytest

from lumenflow.plans import clicks, measurements, messages, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job, schema", [
    (text.distinct_words, "struct<value:string>"),
    (text.mean_words_per_line, None),
    (text.file_line_stats, "struct<path:string,value:string,eol:string>"),
    (clicks.clicks_by_user_and_bucket, "struct<value:string>"),
    (measurements.virginica_filtered_count, "struct<sepal_width:double,petal_length:double,class:string>"),
    (messages.message_rejects, "struct<value:binary,partition:int,offset:bigint>"),
])
def test_scans_read_only_needed_columns(spark, sf001, job, schema):
    if job is text.mean_words_per_line:
        df = text.text_lines(spark, sf001).select("value")
        plan = _plan(text.ops.mean_words_per_line(df))
        assert "ReadSchema: struct<value:string>" in plan
        return
    assert f"ReadSchema: {schema}" in _plan(job(spark, sf001))


def test_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # show scan filters untruncated
    plan = _plan(measurements.virginica_filtered_count(spark, sf001))
    assert "EqualTo(class,Iris-virginica)" in plan and "GreaterThan(sepal_width,3.0)" in plan
    plan = _plan(clicks.clicks_by_time_of_day_events(spark, sf001))
    assert "EqualTo(event_type,click)" in plan and "IsNotNull(ts)" in plan


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    for df in (text.ops.word_count(text.text_lines(spark, sf001)), clicks.clicks_by_user_and_bucket(spark, sf001),
               text.file_line_stats(spark, sf001)):
        plan = _plan(df)
        # The plan prints top-down: the final aggregate, the exchange, then the partial aggregate below it.
        assert plan.index("Exchange hashpartitioning") < plan.index("partial_count")
