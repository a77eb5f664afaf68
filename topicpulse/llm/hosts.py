"""Host reputation: rules first, then shrunken shares of bad pages.

Pages have an outcome, good or bad. A host with few pages says little, so
its share of bad pages is shrunk towards that of its registered domain, which
is shrunk towards that of its suffix, and this towards the share of all pages.
How strongly follows from the data: the more the shares of a level differ
beyond chance, the less they are shrunk (the strength of a beta-binomial prior
by its moments). A host is blocked when even the lower bound of its
posterior share of bad pages is above a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.texts import small_or_shuffled
from topicpulse.session import staged

#: (host, path, verdict): a rule fits its host and all subdomains, for paths that start with its path.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: A page is bad when more than this share of its text is made of these signs or capitals.
SIGNS, MOST_SIGNS = r"[!|*%$&#A-Z]", 0.2
#: Posterior share of bad pages that a blocked host surely exceeds, and how many deviations "surely" means.
MOST_BAD, DEVIATIONS = 0.5, 1.64
LEVELS = ("suffix", "domain", "host")
#: Before a country's two letters, these labels belong to the suffix: ``co.uk``, ``com.au``.
SHARED_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "gv", "ltd", "mil", "ne", "net", "or", "org", "plc", "sch")


def host_of(url: Column) -> Column:
    """Between the first ``://`` and ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """(rule, verdict) of the longest rule that fits; null without one."""
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for on, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == on) | host.endswith("." + on)) & path.startswith(prefix)
        fitting = F.when(fits, F.struct(F.lit(on + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def bad_page(html: Column) -> Column:
    """Whether the page's text, without its markup, is mostly signs or capitals; false for null or empty pages."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", "")
    return F.length(F.regexp_replace(text, SIGNS, "")) < (1 - MOST_SIGNS) * F.length(text)


def _strength(groups: DataFrame) -> float:
    """Pages that the prior of these groups is worth: n, bad and the parent's share ``prior``."""
    chance = F.col("prior") * (1 - F.col("prior"))
    found = groups.agg(
        F.sum((F.col("bad") - F.col("n") * F.col("prior")) ** 2 - F.col("n") * chance).alias("beyond"),
        F.sum(F.col("n") * (F.col("n") - 1) * chance).alias("scale"),
    ).first()
    alike = min(0.99, max(0.001, (found.beyond or 0.0) / found.scale)) if found.scale else 0.001
    return 1 / alike - 1


def suffix_and_domain(host: Column) -> tuple[Column, Column]:
    """The public suffix and the registered domain, which has one label more."""
    shared = host.rlike(rf"\.({'|'.join(SHARED_LABELS)})\.[a-z]{{2}}$")
    return tuple(F.when(shared, F.substring_index(host, ".", -n - 1)).otherwise(F.substring_index(host, ".", -n)) for n in (1, 2))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages per host, from rows of (host, bad).

    Returns host, n, bad, share (the posterior mean) and surely (its lower
    bound). A row whose ``bad`` is null has no outcome; a host that only has
    such rows gets the reputation of its domain. Every level is a sum over the
    one below, so the pages are grouped once, by host and before any shuffle.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("bad"))
    suffix, domain = suffix_and_domain(F.col("host"))
    hosts = hosts.select("*", suffix.alias("suffix"), domain.alias("domain"))
    hosts = staged(outcomes.sparkSession, hosts, "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    above = None
    for level in LEVELS:
        keys = LEVELS[: LEVELS.index(level) + 1]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if above is None:
            groups = groups.withColumn("prior", F.lit(((total.bad or 0) + 0.5) / ((total.n or 0) + 1)))
        else:
            groups = groups.join(above, list(keys[:-1]))
        worth = _strength(groups)
        a, b = worth * F.col("prior") + F.col("bad"), worth * (1 - F.col("prior")) + F.col("n") - F.col("bad")
        shrunk = groups.select(*keys, "n", "bad", (a / (a + b)).alias("share"), F.sqrt(a * b / ((a + b) ** 2 * (a + b + 1))).alias("deviation"))
        above = shrunk.select(*keys, F.col("share").alias("prior"))
    return shrunk.select("host", "n", "bad", "share", (F.col("share") - DEVIATIONS * F.col("deviation")).alias("surely"))


def judge_pages(pages: DataFrame, rules=RULES, most_bad: float = MOST_BAD, outcomes: DataFrame | None = None) -> DataFrame:
    """Allow or block every page by its URL.

    The longest fitting rule decides; without one, the reputation of the
    page's host does. It is learned from ``outcomes``, rows of (url, bad) such as
    reports of readers or reviewed pages; without them, from signs and
    capitals in the html of all ``pages``. Returns
    page_id, host, path, rule (or null), verdict and bad_share, one row per
    row of ``pages``. A null URL, or one without ``://``, has an empty host and
    path, and these pages share one reputation.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    if outcomes is None:
        known = pages.select(host.alias("host"), bad_page(F.col("html")).alias("bad"))
    else:
        asked = pages.select(host.alias("host"), F.lit(None).cast("boolean").alias("bad"))
        known = outcomes.select(host.alias("host"), F.col("bad").cast("boolean").alias("bad")).union(asked)
    hosts = host_reputation(known)
    hosts = small_or_shuffled(staged(pages.sparkSession, hosts.select("host", "share", "surely"), "host-reputation"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).join(hosts, "host", "left")
    rule = rule_for(F.col("host"), F.col("path"), rules)
    method = F.when(F.col("surely") > most_bad, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule["rule"].alias("rule"), F.coalesce(rule["verdict"], method).alias("verdict"), F.col("share").alias("bad_share"))
