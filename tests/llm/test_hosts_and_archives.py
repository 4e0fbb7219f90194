import math
import tempfile

import pytest

from bazaar.llm.host_reputation import BOUND, host_reputation, judge_urls
from bazaar.llm.warc import archive_pages, register


def strength(children):
    """Worth of a parent's share for (n, bad, parent n, parent bad) of its children."""
    spread = chance = scale = 0.0
    for n, bad, parent_n, parent_bad in children:
        if n:
            p = (parent_bad + 1) / (parent_n + 2)
            spread, chance, scale = spread + n * (bad / n - p) ** 2, chance + p * (1 - p), scale + n * p * (1 - p)
    return max(1 / max((spread - chance) / scale, 1e-3) - 1, 0) if scale else 1.0


def plain_posteriors(hosts):
    """host -> (mean, low) from {host: (n, bad)}, for hosts under two-label domains."""
    def total(keep):
        kept = [c for h, c in hosts.items() if keep(h)]
        return sum(n for n, _ in kept), sum(b for _, b in kept)

    def domain(h):
        return ".".join(h.split(".")[-2:])

    def suffix(h):
        return h.split(".")[-1]

    crawl = total(lambda h: True)
    by_suffix = {s: total(lambda h: suffix(h) == s) for s in map(suffix, hosts)}
    by_domain = {d: total(lambda h: domain(h) == d) for d in map(domain, hosts)}
    worth = (strength((*c, *crawl) for c in by_suffix.values()),
             strength((*c, *by_suffix[suffix(d)]) for d, c in by_domain.items()),
             strength((*c, *by_domain[domain(h)]) for h, c in hosts.items()))
    out = {}
    for h, own in hosts.items():
        mean, weight = 0.5, 2.0
        chain = (crawl, by_suffix[suffix(h)], by_domain[domain(h)], own)
        for parent, child, limit in zip(chain, chain[1:], worth):
            n, bad = parent[0] - child[0], parent[1] - child[1]
            mean, weight = (bad + mean * weight) / (n + weight), n + weight
            weight = min(weight, limit)
        mean, weight = (own[1] + mean * weight) / (own[0] + weight), own[0] + weight
        out[h] = (mean, max(mean - BOUND * math.sqrt(mean * (1 - mean) / (weight + 1)), 0))
    return out


def test_posterior_equals_plain_version(spark):
    hosts = {"a.x.com": (40, 2), "b.x.com": (10, 9), "c.x.com": (0, 0), "y.com": (3, 3), "w.y.com": (25, 1),
             "z.org": (60, 50), "q.z.org": (5, 5), "new.org": (0, 0), "n.net": (0, 0)}
    outcomes = [(h, int(i < bad)) for h, (n, bad) in hosts.items() for i in range(n)]
    got = host_reputation(spark.createDataFrame(outcomes, "host string, bad int"),
                          spark.createDataFrame([(h,) for h in hosts], "host string")).collect()
    want = plain_posteriors(hosts)
    assert len(got) == len(hosts)
    for r in got:
        assert (r.mean, r.low) == pytest.approx(want[r.host]), r.host


@pytest.mark.parametrize("bad,blocked", [({}, set()), ({"h7": 1}, set()), ({"h7": 30}, {"h7"})])
def test_only_hosts_with_evidence_are_blocked(spark, bad, blocked):
    hosts = [f"h{i}" for i in range(200)]
    pages = spark.createDataFrame([(i, f"http://{h}.example.edu/p") for i, h in enumerate(hosts)], "page_id int, url string")
    good = [(f"{h}.example.edu", 0) for h in hosts[20:60] for _ in range(5)] if bad.get("h7", 0) > 1 else []
    outcomes = spark.createDataFrame([(f"{h}.example.edu", 1) for h, n in bad.items() for _ in range(n)] + good, "host string, bad int")
    got = judge_urls(pages, outcomes).where("verdict = 'block'").collect()
    assert {r.host.split(".")[0] for r in got} == blocked


def test_no_pages_and_no_archives(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert judge_urls(pages, spark.createDataFrame([], "host string, bad int")).collect() == []
    register(spark)
    path = tempfile.mkdtemp(prefix="bazaar-warc-") + "/empty"
    archive_pages(pages, path)
    assert spark.read.format("warc").option("path", path).load().collect() == []
