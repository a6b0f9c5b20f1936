"""URL filter: fixed path rules first, then the reputation of the host.

Reputation comes from labelled pages. A host with few labelled pages says little by itself, so
its rate of good pages is shrunk towards the rate of its registered domain, that towards the
rate of its suffix, and that towards the rate of all labelled pages. Each level is a
beta-binomial model whose prior strength is estimated from how much the groups below it differ.
A host without labelled pages is expected to be like the other hosts of its domain, or, where
that has none either, like the other domains of its suffix; where they differ much, the bounds are
wide. A page is blocked only where even the upper bound of its host's rate is too low, so hosts
without evidence at any level stay allowed.

A url that is null or has no ``://`` has an empty host and path; it is judged like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.operators.ordering import checkpoint_frame

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Labels under which countries register names, as in co.uk; other suffixes have one label.
SECOND_LEVELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "ne", "net", "or", "org")
ADDRESS = r"^([0-9]+(\.[0-9]+){3}|\[.*)$"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path (up to ``?``, ``#`` or the end) of a url."""
    found = F.instr(url, "://") > 0
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return (F.when(found, F.translate(host, UPPER, LOWER)).otherwise(""),
            F.when(found, path).otherwise(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest ``(domain/path, verdict)`` rule that fits, as a struct, or null.

    A rule fits its domain and all subdomains if the path starts with the rule's path.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def without_port(host: Column) -> Column:
    return F.regexp_replace(host, ":[0-9]*$", "")


def _suffix_labels(host: Column) -> Column:
    return F.when(host.rlike(rf"(^|\.)({'|'.join(SECOND_LEVELS)})\.[a-z]{{2}}$"), 2).otherwise(1)


def registered_domain(host: Column) -> Column:
    """The suffix and the one label before it; an IP address is a domain of its own."""
    name = F.when(_suffix_labels(host) == 2, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))
    return F.when(host.rlike(ADDRESS), host).otherwise(name)


def suffix(host: Column) -> Column:
    """What names are registered under; an IP address stands alone."""
    labels = F.when(_suffix_labels(host) == 2, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))
    return F.when(host.rlike(ADDRESS), host).otherwise(labels)


def _strength(groups: DataFrame, by: list[str]) -> DataFrame:
    """Prior strength below each parent by the method of moments, between 2 and 200 pages.

    The spread of the groups' rates beyond binomial noise tells how alike the groups are;
    groups that are alike get a strong prior.
    """
    sums = groups.groupBy(*by).agg(
        F.sum("n").alias("all"), F.sum("good").alias("all_good"), F.count("*").alias("k"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("good") * F.col("good") / F.col("n")).alias("rate_squares"))
    mean = F.col("all_good") / F.col("all")
    between = F.col("rate_squares") - F.col("all") * mean * mean
    noise = mean * (1 - mean)
    spare = F.col("all") - F.col("squares") / F.col("all")
    rho = (between - (F.col("k") - 1) * noise) / F.nullif(noise * (spare - F.col("k") + 1), F.lit(0.0))
    strength = F.coalesce(F.when(rho > 0, 1 / rho - 1), F.lit(200.0))
    return sums.select(*by, "all", "all_good",
                       F.greatest(F.lit(2.0), F.least(F.lit(200.0), strength)).alias("strength"))


def host_reputation(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """Reputation of hosts, domains and suffixes from ``outcomes`` (``host``, boolean ``good``; null outcomes are ignored).
    Ports of one host are not told apart.

    Returns ``level`` (``host``, ``domain`` or ``suffix``), its name in ``host``, ``n_labelled``, ``rate``
    (posterior mean of the share of good pages) and its bounds ``rate_low`` and ``rate_high``, ``z`` posterior
    deviations away. The row of a domain or suffix is what to expect of a host below it without labelled pages.
    """
    hosts = checkpoint_frame(
        outcomes.where(F.col("good").isNotNull() & (F.col("host") != ""))
        .groupBy(without_port(F.col("host")).alias("host")).agg(F.count("*").alias("n"), F.sum(F.col("good").cast("int")).alias("good"))
        .withColumns({"domain": registered_domain(F.col("host")), "suffix": suffix(F.col("host"))}))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))

    def shrunk(good: Column, n: Column, prior: Column, strength: Column) -> Column:
        return (good + prior * strength) / (n + strength)

    top = _strength(suffixes, []).select(
        (F.col("all_good") / F.col("all")).alias("prior"), F.col("strength").alias("prior_strength"))
    under = _strength(domains, ["suffix"]).crossJoin(F.broadcast(top)).select(
        "suffix", F.col("all").alias("n_suffix"), F.col("strength").alias("suffix_strength"),
        shrunk(F.col("all_good"), F.col("all"), F.col("prior"), F.col("prior_strength")).alias("suffix_rate"))
    below = _strength(hosts, ["suffix", "domain"]).join(under, "suffix").select(
        "domain", F.col("all").alias("n_domain"), F.col("strength").alias("domain_strength"),
        shrunk(F.col("all_good"), F.col("all"), F.col("suffix_rate"), F.col("suffix_strength")).alias("domain_rate"))

    def level(name: str, groups: DataFrame, group: str, n: str, rate: Column, total: Column) -> DataFrame:
        margin = z * F.sqrt(rate * (1 - rate) / (total + 1))
        return groups.select(
            F.lit(name).alias("level"), F.col(group).alias("host"), F.col(n).alias("n_labelled"), rate.alias("rate"),
            F.greatest(F.lit(0.0), rate - margin).alias("rate_low"), F.least(F.lit(1.0), rate + margin).alias("rate_high"))

    total = F.col("n") + F.col("domain_strength")
    rate = shrunk(F.col("good"), F.col("n"), F.col("domain_rate"), F.col("domain_strength"))
    return (level("host", hosts.join(below, "domain"), "host", "n", rate, total)
            .union(level("domain", below, "domain", "n_domain", F.col("domain_rate"), F.col("domain_strength")))
            .union(level("suffix", under, "suffix", "n_suffix", F.col("suffix_rate"), F.col("suffix_strength"))))


def filter_urls(pages: DataFrame, reputation: DataFrame, rules: Sequence[tuple[str, str]],
                min_rate: float = 0.5) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null where none fits), ``verdict``
    (``allow`` or ``block``) and the ``rate`` and ``rate_high`` of the host or, where it has no labelled
    pages, of its domain or else its suffix (null where none has any).
    """
    host, path = url_parts(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    judged = judged.withColumn("site", without_port(F.col("host")))
    # Each site is judged once, however many pages it has.
    sites, reputation = judged.select("site").distinct(), checkpoint_frame(reputation)
    names = {"host": F.col("site"), "domain": registered_domain(F.col("site")), "suffix": suffix(F.col("site"))}
    for level, name in names.items():
        known = reputation.where(F.col("level") == level).select(F.col("host").alias("_name"), F.struct("rate", "rate_high").alias(f"_{level}"))
        sites = sites.join(known, name == F.col("_name"), "left").drop("_name")
    judged = judged.join(sites.select("site", F.coalesce(*(f"_{level}" for level in names)).alias("nearest")), "site", "left")
    verdict = F.when(F.col("nearest.rate_high") < min_rate, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), verdict).alias("verdict"), "nearest.rate", "nearest.rate_high")
