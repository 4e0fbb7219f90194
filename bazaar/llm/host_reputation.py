"""URL filter by rules and host reputation, with DataFrame operations only.

Labelled pages give every host a number of good and bad outcomes. Few labels say little, so
the bad share of a host is shrunk towards that of its registered domain, the domain's
towards its public suffix and the suffix's towards the whole crawl: each level is the mean of
a beta prior for the next. The strength of a prior is estimated from how much the shares
below it really differ (method of moments). A host is blocked if the lower bound of its
posterior bad share lies above a limit; explicit rules go before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.storage import stored, table

# (verdict, host, path): a rule covers its host with all subdomains and paths that start with its path.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/"))
# Second-level labels under which country domains are registered (example.co.uk).
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
MOST_BAD = 0.2
# One-sided 99% bound of a normal distribution; a single label never reaches it.
BOUND = 2.326
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Text between the first :// and the next /, ? or #, with A-Z lower-cased; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def domain_of(host: Column) -> Column:
    """Registered domain: two labels, or three under a country's second level."""
    parts = F.split(host, r"\.")
    country = (F.length(F.element_at(parts, -1)) == 2) & F.try_element_at(parts, F.lit(-2)).isin(*SECOND_LEVEL)
    return F.when(country, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None)
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _strength(children: DataFrame) -> DataFrame:
    """How many labels a parent's bad share is worth for its children (columns n, bad, and share of the parent).

    The children's shares vary by chance, p(1-p)/n, and by real differences; the less of the
    latter, the more the parent says (method of moments).
    """
    chance = F.col("share") * (1 - F.col("share"))
    fit = children.where("n > 0").agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("share"), 2)).alias("spread"),
        F.sum(chance).alias("chance"), F.sum(F.col("n") * chance).alias("scale"))
    real = F.greatest(F.try_divide(F.col("spread") - F.col("chance"), F.col("scale")), F.lit(1e-3))
    return fit.select(F.greatest(F.coalesce(1 / real - 1, F.lit(1.0)), F.lit(0.0)).alias("strength"))


def host_reputation(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """host, n, bad, mean, low for every host of ``hosts``.

    ``outcomes`` has columns host and bad (0 or 1, null: no label). ``mean`` and ``low`` are
    mean and lower bound of the posterior bad share. From an even prior worth two labels, it
    takes in the labels of other suffixes, then those of the suffix outside the domain, of the
    domain outside the host, and of the host, so no label counts twice. At each step what came
    before is worth its estimated strength, but never more than the labels behind it.
    """
    counts = outcomes.where("bad IS NOT NULL").groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    level = (hosts.select("host").distinct().join(counts, "host", "left").fillna(0, ["n", "bad"])
             .withColumn("domain", domain_of(F.col("host")))
             .withColumn("suffix", F.expr("substr(domain, instr(domain, '.') + 1)")))
    level = stored(level, "host-outcomes")

    def summed(*keys: str, name: str) -> DataFrame:
        return level.groupBy(*keys).agg(F.sum("n").alias(f"n_{name}"), F.sum("bad").alias(f"bad_{name}"))

    crawl, suffixes = F.broadcast(summed(name="crawl")), summed("suffix", name="suffix")
    domains = summed("domain", "suffix", name="domain")
    wide = level.join(domains, ["domain", "suffix"]).join(suffixes, "suffix").crossJoin(crawl)
    steps = [("crawl", "suffix", suffixes.crossJoin(crawl)), ("suffix", "domain", domains.join(suffixes, "suffix")), ("domain", "host", wide)]
    mean, weight = F.lit(0.5), F.lit(2.0)
    for parent, child, rows in steps:
        n, bad = ("n", "bad") if child == "host" else (f"n_{child}", f"bad_{child}")
        share = (F.col(f"bad_{parent}") + 1) / (F.col(f"n_{parent}") + 2)
        strength = _strength(rows.select(F.col(n).alias("n"), F.col(bad).alias("bad"), share.alias("share")))
        wide = wide.crossJoin(F.broadcast(strength.withColumnRenamed("strength", f"strength_{child}")))
        # Labels of the parent outside the child.
        more, more_bad = F.col(f"n_{parent}") - F.col(n), F.col(f"bad_{parent}") - F.col(bad)
        wide = wide.withColumns({f"mean_{child}": (more_bad + mean * weight) / (more + weight), f"weight_{child}": more + weight})
        mean, weight = F.col(f"mean_{child}"), F.least(F.col(f"weight_{child}"), F.col(f"strength_{child}"))
    known = wide.select("host", "n", "bad", ((F.col("bad") + mean * weight) / (F.col("n") + weight)).alias("mean"),
                        (F.col("n") + weight).alias("weight"))
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return known.select("host", "n", "bad", "mean", F.greatest(F.col("mean") - BOUND * spread, F.lit(0.0)).alias("low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, most_bad: float = MOST_BAD, rules: tuple = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, bad_share (the posterior mean).

    ``verdict`` is that of the longest fitting rule, else block if the host's bad share is
    above ``most_bad`` with 99% certainty, else allow. Null urls and urls without :// have
    an empty host, which is judged like any other. All pages return, repeated rows too.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = stored(host_reputation(outcomes, parts), "host-reputation").select("host", "mean", "low")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    method = F.when(F.col("low") > most_bad, "block").otherwise("allow")
    return (parts.join(known, "host").withColumn("fit", rule)
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", method).alias("verdict"), F.col("mean").alias("bad_share")))


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """host and bad for pages whose last path segment ends with the number of a labelled document.

    A closing slash does not count as a segment of its own.
    """
    number = F.expr("try_cast(regexp_extract(path, '([0-9]+)[^0-9/]*/?$', 1) AS bigint)")
    named = (pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
             .select("host", number.alias("doc_id")).where("doc_id IS NOT NULL"))
    judged = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return named.join(judged, "doc_id").select("host", (1 - F.col("quality")).alias("bad"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all pages of a data folder; labelled documents are the outcomes of their pages."""
    pages = table(spark, data_dir, "pages")
    return judge_urls(pages, page_outcomes(pages, table(spark, data_dir, "labels")))
