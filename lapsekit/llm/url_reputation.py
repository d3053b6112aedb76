"""Filtering page URLs by site rules and by the reputation of their hosts.

A host with few labelled pages says little by itself. Its rate of bad pages
is therefore shrunk towards that of its registered domain, the domain's
towards that of its suffix, and the suffix's towards the overall rate. How
strongly each level holds its members is estimated from how much they differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.tables import written

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Second-level names that registries sell under, as in example.co.uk.
SHARED_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def _after_scheme(url: str) -> Column:
    at = F.locate("://", F.col(url))
    return F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")


def url_host(url: str) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; '' without a scheme."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``; '' without a scheme."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: dict[str, str], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """(rule, verdict) of the longest fitting rule, nulls if none fits.

    ``rules`` maps a host and the beginning of a path, as in
    ``example.org/en/``, to a verdict. A rule also fits all subdomains of its
    host. Meant for lists that fit an expression, some hundred rules.
    """

    def fits(rule: str) -> Column:
        rule_host, _, rule_path = rule.partition("/")
        of_host = (F.col(host) == rule_host) | F.col(host).endswith(f".{rule_host}")
        return of_host & F.col(path).startswith(f"/{rule_path}")

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    rule = F.coalesce(*[F.when(fits(r), F.lit(r)) for r in ordered], F.lit(None).cast("string"))
    verdict = reduce(lambda so_far, r: F.when(rule == r, F.lit(rules[r])).otherwise(so_far), ordered, F.lit(None).cast("string"))
    return rule, verdict


def _with_levels(hosts: DataFrame) -> DataFrame:
    """Add the suffix and the registered domain of ``host``."""
    names = F.split("host", r"\.")
    two = (F.size(names) > 2) & (F.length(F.element_at(names, -1)) == 2) & F.element_at(names, -2).isin(*SHARED_SECOND_LEVELS)
    suffix = F.when(two, F.substring_index("host", ".", -2)).otherwise(F.substring_index("host", ".", -1))
    domain = F.when(two, F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2))
    return hosts.withColumns({"suffix": suffix, "domain": domain})


def _strength(groups: DataFrame) -> float:
    """How many pages the prior weighs, from ``groups`` with pages, bad and the prior rate.

    Method of moments for the beta-binomial: groups that scatter no more than
    chance explains get a strong prior, scattered ones a weak one.
    """
    n, spread = F.col("pages"), F.col("prior") * (1 - F.col("prior"))
    excess, pairs = groups.where("pages > 0").agg(
        F.sum((F.col("bad") - n * F.col("prior")) ** 2 - n * spread), F.sum(n * (n - 1) * spread)).first()
    correlation = min(max((excess or 0.0) / pairs, 0.001), 0.9) if pairs else 0.001
    return 1 / correlation - 1


def host_reputation(outcomes: DataFrame, certainty: float = 1.645) -> DataFrame:
    """(host, pages, bad, rate, surely): posterior rate of bad pages and its lower bound.

    ``outcomes`` has a row per page: ``host`` and ``bad`` (1, 0, or null if the
    page is not labelled). The bound lies ``certainty`` standard deviations
    of the posterior below its mean. Every host gets a row; one without
    labelled pages has the posterior of its domain as its own prior.
    """
    counted = outcomes.groupBy("host").agg(F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = written(_with_levels(counted), "hosts")
    bad, pages = hosts.agg(F.sum("bad"), F.sum("pages")).first()
    prior: DataFrame | None = None
    above = None
    for level in ("suffix", "domain", "host"):
        key = [c for c in ("suffix", "domain", "host") if c in (level, above)]
        groups = hosts.groupBy(*key).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        if prior is None:
            groups = groups.withColumn("prior", F.lit(((bad or 0) + 0.5) / ((pages or 0) + 1)))
        else:
            groups = groups.join(prior, above)
        weight = _strength(groups)
        rate = (F.col("bad") + weight * F.col("prior")) / (F.col("pages") + weight)
        groups = groups.withColumns({"rate": rate, "weight": F.lit(weight)})
        prior, above = groups.select(level, F.col("rate").alias("prior")), level
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("pages") + F.col("weight") + 1))
    return groups.select("host", "pages", "bad", "rate", (F.col("rate") - certainty * deviation).alias("surely"))


def judge_urls(pages: DataFrame, rules: dict[str, str], worst_rate: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``pages`` has page_id, url and ``bad`` (1, 0 or null). The longest
    fitting rule decides; without one, a page is blocked if the rate of bad pages
    on its host surely exceeds ``worst_rate``, and else allowed. A url that is
    null or has no scheme has an empty host, which is judged like any other.
    Repeated rows and rows with a null id each get a verdict and count as
    pages of their own; an empty table gives none.
    """
    parsed = pages.select("page_id", "bad", url_host("url").alias("host"), url_path("url").alias("path"))
    blocked = host_reputation(parsed.select("host", "bad")).where(F.col("surely") > worst_rate).select("host", F.lit(True).alias("blocked"))
    rule, verdict = longest_rule(rules)
    by_host = F.when(F.col("blocked"), "block").otherwise("allow")
    return parsed.join(blocked, "host", "left").select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"))
