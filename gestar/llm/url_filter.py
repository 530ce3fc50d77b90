"""URL filter: hand-made rules first, then each host's reputation by empirical Bayes.

Some pages are labelled good or bad. A host with few of them says little about
itself, so its share of bad pages is shrunk towards that of the rest of its
registered domain, which is shrunk towards its suffix (com, co.uk), and that
towards the whole table. How strongly each level holds its members together is estimated
from the labels themselves (beta-binomial moments). A host is blocked only where
even the lower bound of its bad share is too high, so doubt lets pages pass.

Only DataFrame functions run here. Pages are counted by host before anything
else, so a host with very many pages is one row at every later step.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gestar.sources.storage import WorkTables

#: (host, path, verdict). A rule holds for its host and all subdomains where the path starts with the rule's.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: Second-level names under which countries register domains, as in co.uk.
SHARED_NAMES = "ac|co|com|edu|gob|gov|net|org"
SUFFIX = rf"(?:^|\.)((?:(?:{SHARED_NAMES})\.)?[a-z]{{2}}|[^.]*)$"
ADDRESS = r"^\[.*\]$|^[0-9]+(\.[0-9]+){3}$"
#: Least and greatest number of pages that a level's prior may count for.
STRENGTHS = (1.0, 1000.0)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; '' where there is none."""
    host = F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits (of equally long ones, that with the longer host), else NULL."""
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in sorted(rules, key=lambda r: (-len(r[0] + r[1]), -len(r[0])))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def registered_domain(site: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host without a port; an address is its own domain and has suffix ''."""
    suffix = F.regexp_extract(site, SUFFIX, 1)
    domain = F.regexp_extract(F.substr(site, F.lit(1), F.char_length(site) - F.char_length(suffix)), r"([^.]*\.?)$", 1)
    is_address = site.rlike(ADDRESS)
    return F.when(is_address, site).otherwise(F.concat(domain, suffix)), F.when(is_address, "").otherwise(suffix)


def _strength(members: DataFrame) -> float:
    """How many pages a prior counts for, from how far its members' shares lie apart beyond chance.

    ``members`` has each member's ``bad`` of ``n`` labelled pages and the share ``prior`` of what it belongs to."""
    p, n = F.col("prior"), F.col("n")
    chance = p * (1 - p)
    over, room = members.agg(F.sum((F.col("bad") - n * p) ** 2 - n * chance), F.sum(n * (n - 1) * chance)).first()
    least, most = STRENGTHS
    return most if not room or over <= 0 else min(max(room / over - 1, least), most)


def host_reputations(pages: DataFrame, url_col: str = "url", bad_col: str = "bad", z: float = 1.645) -> DataFrame:
    """One row for each host: ``host``, ``pages``, ``labelled``, ``bad_share`` (posterior mean) and ``least_bad_share``
    (lower bound: ``z`` standard deviations below it, at least 0).

    ``bad_col`` is true, false or NULL (no label). A port doesn't belong to the
    domain, but hosts that differ in it are counted apart. Without any label
    every share is 0.5 with a bound near 0. No pages give no rows.
    """
    work = WorkTables(pages.sparkSession, "hosts")
    site = F.regexp_replace(F.regexp_replace("host", "^.*@", ""), ":[0-9]*$", "")
    domain, suffix = registered_domain(site)
    hosts = work.keep(pages.groupBy(host_of(F.col(url_col)).alias("host")).agg(
        F.count("*").alias("pages"), F.count(bad_col).alias("n"), F.count_if(bad_col).alias("bad"),
    ).select("host", "pages", "n", "bad", domain.alias("domain"), suffix.alias("suffix")), "hosts")
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*counts)
    suffixes = domains.groupBy("suffix").agg(*counts)
    bad, n = suffixes.agg(F.sum("bad"), F.sum("n")).first()

    def with_prior(members: DataFrame, groups: DataFrame, key: str) -> DataFrame:
        """Each member's prior: the share of the rest of its group, itself drawn towards the group's prior."""
        m = _strength(groups)
        group = groups.select(key, F.col("n").alias("of_n"), F.col("bad").alias("of_bad"), F.col("prior").alias("above"))
        share = (F.col("of_bad") - F.col("bad") + m * F.col("above")) / (F.col("of_n") - F.col("n") + m)
        return members.join(group, key).withColumn("prior", share).drop("of_n", "of_bad", "above")

    suffixes = work.keep(suffixes.withColumn("prior", F.lit((bad + 0.5) / (n + 1) if n else 0.5)), "suffixes")
    domains = work.keep(with_prior(domains, suffixes, "suffix"), "domains")
    members = work.keep(with_prior(hosts, domains.drop("suffix"), "domain"), "members")
    m = _strength(members)
    mean, total = (F.col("bad") + m * F.col("prior")) / (F.col("n") + m), F.col("n") + m
    bound = F.greatest(F.lit(0.0), mean - z * F.sqrt(mean * (1 - mean) / (total + 1)))
    return members.select("host", "pages", F.col("n").alias("labelled"), mean.alias("bad_share"), bound.alias("least_bad_share"))


def judge_urls(pages: DataFrame, url_col: str = "url", bad_col: str = "bad", rules: Sequence[tuple[str, str, str]] = RULES,
               most_bad: float = 0.5, z: float = 1.645) -> DataFrame:
    """``row`` (the columns of ``pages``, as a struct), ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``least_bad_share``.

    The verdict is the rule's, where one fits. Else a host is blocked if the
    lower bound of its bad share exceeds ``most_bad``. A NULL url has host and
    path '', which is a host like any other. Each row is judged, repeated ones too.
    """
    hosts = host_reputations(pages, url_col, bad_col, z).select(F.col("host").alias("name"), "bad_share", "least_bad_share")
    url = F.col(f"row.`{url_col}`")
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row")).select("row", host_of(url).alias("host"), path_of(url).alias("path"))
    found = rows.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)).join(hosts, F.col("host") == F.col("name"))
    reputation = F.when(F.col("least_bad_share") > most_bad, "block").otherwise("allow")
    return found.select("row", "host", "path", "fit.rule", F.coalesce("fit.verdict", reputation).alias("verdict"), "bad_share", "least_bad_share")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked. A page is bad if its text is labelled toxic or of poor quality."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy(F.col("doc_id").alias("page_id")).agg(
        F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").join(labels, "page_id", "left")
    return judge_urls(pages).select("row.page_id", "host", "path", "rule", "verdict", "bad_share", "least_bad_share")
