"""The URL filter against a plain version; all hosts here are made up for the tests."""

import math
import re
from collections import defaultdict

import pytest

from gestar.llm import url_filter

URLS = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG", "http://a.example.org/es/x?y#z", "http://example.org/en/12", "http://example.org/en/2",
        "https://b.com/fr/1", "https://b.com/de/1", "https://b.com/en/1", "https://notexample.org/es/1", "http://u@x.co.uk:80/a", "http://10.0.0.1/a", "http://a?b://c/",
        "http://[::1]:8080/x", "x\ny://h\nost/p\nq#r", "http://ÄB.net/É"]


def plain_verdict(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if c.isascii() else c for c in m[1]), m[2]) if m else ("", "")
    best = max(((len(h + p), h + p, v) for h, p, v in url_filter.RULES if f".{host}".endswith(f".{h}") and path.startswith(p)), default=(0, None, None))
    return host, path, best[1], best[2]


def test_rules_and_parts_equal_a_plain_version(spark):
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(URLS * 2)], "page_id int, url string, bad boolean, host string").repartition(3)
    got = url_filter.judge_urls(pages).collect()
    assert len(got) == 2 * len(URLS)
    for r in got:
        host, path, rule, verdict = plain_verdict(r.row.url)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or "allow")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


@pytest.mark.parametrize("host, domain, suffix", [("a.b.com", "b.com", "com"), ("b.com", "b.com", "com"), ("a.b.co.uk", "b.co.uk", "co.uk"), ("x.de", "x.de", "de"),
                                                  ("localhost", "localhost", "localhost"), ("10.0.0.1", "10.0.0.1", ""), ("", "", ""), ("a.", "a.", "")])
def test_registered_domains(spark, host, domain, suffix):
    from pyspark.sql import functions as F
    assert tuple(spark.range(1).select(*url_filter.registered_domain(F.lit(host))).first()) == (domain, suffix)


def plain_reputations(rows, z=1.645):
    """The same shrinking over dictionaries; ``rows`` are (host, domain, suffix, bad or None)."""
    def table(key):
        out = defaultdict(lambda: [0, 0])
        for row in rows:
            out[key(row)][0] += row[3] is not None
            out[key(row)][1] += bool(row[3])
        return out

    def strength(members, prior):
        over = sum((bad - n * prior[k]) ** 2 - n * prior[k] * (1 - prior[k]) for k, (n, bad) in members.items())
        room = sum(n * (n - 1) * prior[k] * (1 - prior[k]) for k, (n, bad) in members.items())
        return 1000.0 if not room or over <= 0 else min(max(room / over - 1, 1.0), 1000.0)

    n, bad = sum(r[3] is not None for r in rows), sum(bool(r[3]) for r in rows)
    suffixes, domains, hosts = table(lambda r: r[2]), table(lambda r: r[1]), table(lambda r: r[0])
    of_host, of_domain = {r[0]: r[1] for r in rows}, {r[1]: r[2] for r in rows}

    def rest(members, groups, group_of, prior, m):
        return {k: (groups[group_of[k]][1] - b + m * prior[group_of[k]]) / (groups[group_of[k]][0] - t + m) for k, (t, b) in members.items()}

    prior = dict.fromkeys(suffixes, (bad + 0.5) / (n + 1))
    prior = rest(domains, suffixes, of_domain, prior, strength(suffixes, prior))
    prior = rest(hosts, domains, of_host, prior, strength(domains, prior))
    m = strength(hosts, prior)
    share = {k: (b + m * prior[k]) / (t + m) for k, (t, b) in hosts.items()}
    return {k: (s, max(0.0, s - z * math.sqrt(s * (1 - s) / (hosts[k][0] + m + 1)))) for k, s in share.items()}


def test_reputation_equals_a_plain_version_and_blocks_the_bad_host(spark):
    rows = []
    for domain in range(12):
        for host in ("www", "m"):
            rows += [(f"{host}.d{domain}.net", f"d{domain}.net", "net", (i + domain) % 5 == 0 if i % 3 else None) for i in range(10)]
    rows += [("m.junk.net", "junk.net", "net", True)] * 40 + [("new.junk.net", "junk.net", "net", None), ("once.io", "once.io", "io", True)]
    pages = spark.createDataFrame([(f"http://{h}/p", bad) for h, _, _, bad in rows], "url string, bad boolean").repartition(5)
    expected = plain_reputations(rows)
    got = {r.host: r for r in url_filter.host_reputations(pages).collect()}
    assert got.keys() == expected.keys()
    for host, r in got.items():
        assert (r.bad_share, r.least_bad_share) == pytest.approx(expected[host])
    blocked = {r.host for r in url_filter.judge_urls(pages).where("verdict = 'block'").collect()}
    assert "m.junk.net" in blocked and "once.io" not in blocked and not any(h.endswith(f"d{i}.net") for i in range(12) for h in blocked)


def test_registered_query_judges_every_page(spark, small_dir):
    got = url_filter.page_verdicts(spark, small_dir).collect()
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    assert {r.page_id for r in got} == pages.keys() and len(got) == len(pages)
    for r in got:
        host, path, rule, verdict = plain_verdict(pages[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)
