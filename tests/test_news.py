"""Themes of the top names and sources that break the news. All records are made up."""

from __future__ import annotations

import pytest

from lines import lines_frame
from reference import duckdb_over, duckdb_rows, spark_rows

from topicpulse.operators import news
from topicpulse.plans import news as jobs


def _line(time: str, source: str, names: str, themes: str = "") -> bytes:
    fields = [""] * 27
    fields[0], fields[1], fields[3], fields[7], fields[23] = "id", time, source, themes, names
    return "\t".join(fields).encode()


def _lines(spark, rows):
    return lines_frame(spark, [("f", i, _line(*row)) for i, row in enumerate(rows)])


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.top_topic_themes_job, jobs.TOP_TOPIC_THEMES_SQL),
        (jobs.news_breaking_sources_job, jobs.NEWS_BREAKING_SOURCES_SQL),
        (jobs.same_story_records_job, jobs.SAME_STORY_RECORDS_SQL),
    ],
)
def test_job_matches_reference_sql(spark, sf_small, job, sql):
    got = spark_rows(job(spark, sf_small))
    assert got and got == duckdb_rows(duckdb_over(sf_small), sql)


def test_a_story_goes_on_over_midnight_and_ends_after_a_day_without_mention(spark):
    rows = [
        ("20150219230000", "a.com", "Ann,1"),
        ("20150220230000", "b.com", "Ann,1;,7"),  # exactly a day later: still the same story
        ("20150220230000", "b.com", "Ann,1;,7"),  # a repeated line
        ("20150221230001", "a.com", "Ann,1"),  # a second too late: a new story
        ("20150221230001", "c.com", "Ann,1"),
        ("20150221230001", "", "Ann,1"),  # no source
        ("20150219230000", "c.com", "Bob,1"),  # one source only
    ]
    got = {r.source: tuple(r)[1:] for r in news.breaking_sources(news.source_times(_lines(spark, rows))).collect()}
    assert got == {"a.com": (2, 2, 0.0), "b.com": (1, 0, 86400.0), "c.com": (1, 1, 0.0)}


def test_themes_are_those_more_common_than_in_all_records(spark):
    rows = [
        ("20150219000000", "s", "Ann,1", "TAX;TAX;NEWS"),
        ("20150219000000", "s", "Ann,1;Bob,9", "TAX;NEWS;"),
        ("20150219000000", "s", "Bob,1", "NEWS"),
        ("20150219000000", "s", ";", "NEWS;SPORT"),  # no name, but one of the day's records
    ]
    got = {(r.topic, r.theme): (r.records, r.excess, r["rank"]) for r in news.top_topic_themes(_lines(spark, rows)).collect()}
    assert got == {("Ann", "TAX"): (2, 0.5, 1)}


def test_no_lines_give_no_rows(spark):
    empty = lines_frame(spark, [])
    assert news.top_topic_themes(empty).count() == 0
    assert news.breaking_sources(news.source_times(empty)).count() == 0
