"""Host reputation and URL rules on small made-up pages."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from topicpulse.llm.hosts import RULES, host_reputation, judge_pages, suffix_and_domain


def brute(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fitting = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fitting)[1:] if fitting else (None, None)


def test_rules_and_parts(spark):
    urls = [
        None, "", "no scheme", "http://", "http://WWW.Example.com/en/x?q#f", "https://a.example.com/en/", "https://b.com", "http://com/a",
        "ftp://x.net/es/1", "http://x.net/fr", "http://net/fr/?/es/", "http://xnet/es/", "http://a.org?://b.com/", "http://É.com/É#x", "http://a.b\n.net/fr/",
    ]
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls + urls)], "page_id bigint, url string, html string, host string")
    found = {r.page_id: r for r in judge_pages(pages.drop("host")).collect()}
    assert len(found) == 2 * len(urls)
    for i, url in enumerate(urls + urls):
        host, path, (rule, verdict) = brute(url)
        r = found[i]
        assert (r.host, r.path, r.rule) == (host, path, rule), url
        assert r.verdict == (verdict or "allow")
    assert judge_pages(pages.drop("host").limit(0)).count() == 0


def test_few_pages_are_shrunk_and_many_bad_ones_block(spark):
    # Made-up hosts: one mostly bad with many pages, one bad with a single page, the rest good.
    rows = [("bad.a.org", True)] * 95 + [("bad.a.org", False)] * 5 + [("new.b.org", True)]
    rows += [(f"h{i}.b.org", i % 25 == 0 and k == 0) for i in range(100) for k in range(10)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert found["bad.a.org"].surely > 0.5 > found["new.b.org"].surely
    assert found["new.b.org"].share < 0.95 and found["h1.b.org"].share < 0.2

    shout = "<p>" + "BUY!! NOW!! " * 20 + "</p>"
    pages = [(i, "http://spam.x.org/", shout) for i in range(40)] + [(100 + i, f"http://h{i}.y.org/", "<p>plain words</p>") for i in range(40)]
    verdicts = {r.host: r.verdict for r in judge_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert verdicts.pop("spam.x.org") == "block" and set(verdicts.values()) == {"allow"}


def test_outcomes_of_their_own_reach_new_hosts_through_the_domain(spark):
    # Made-up reports: every host of farm.co.uk is bad, its neighbours under co.uk are good.
    reports = [(f"http://h{i}.farm.co.uk/{k}", True) for i in range(20) for k in range(20)]
    reports += [(f"http://www.shop{i}.co.uk/{k}", False) for i in range(40) for k in range(20)] + [("http://a.org/", None)]
    urls = ["http://new.farm.co.uk/", "http://new.shop1.co.uk/", "http://www.other.co.uk/", "http://a.org/", None]
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], "page_id bigint, url string, html string")
    judged = judge_pages(pages, outcomes=spark.createDataFrame(reports, "url string, bad boolean"))
    assert [r.verdict for r in judged.orderBy("page_id").collect()] == ["block", "allow", "allow", "allow", "allow"]


def test_suffix_and_domain(spark):
    hosts = {"a.b.co.uk": ("co.uk", "b.co.uk"), "a.b.com": ("com", "b.com"), "co.uk": ("uk", "co.uk"), "x.uk": ("uk", "x.uk"), "": ("", "")}
    suffix, domain = suffix_and_domain(F.col("host"))
    found = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", suffix, domain).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == hosts
