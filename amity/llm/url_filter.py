"""Allowing and blocking web pages by rules and by the link graph of hosts.

Rules decide the pages they fit.  For all others the page's host is judged:
trust flows from hosts with allowed pages along links (personalised
PageRank), distrust flows from hosts with blocked pages against them, to
those that link there.  A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.text import lower_ascii
from amity.session import materialize

# (verdict, host, path): fits the host and its subdomains where the path begins so.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Share of a host's standing that its links pass on.
DAMPING = 0.85
# The flow ends once a pass adds no more than this share to any host's standing.
# No later pass can then add a larger share to any host either.
SETTLED = 0.001
# Distrust a host may have for each unit of trust.
TOLERANCE = 1.0

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/"'?#\s>]+)"""


def _rule(host: Column, path: Column, rules: tuple, value: int | None) -> Column:
    """The longest rule that fits: its text, or its part ``value``; null if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule[1]) | host.endswith("." + rule[1])) & path.startswith(rule[2])
        out = F.when(fits, F.lit(rule[1] + rule[2] if value is None else rule[value])).otherwise(out)
    return out


def flow(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host, standing``: the seeds' weight, spread along ``links`` (``host, to, weight``).

    ``seeds`` has ``host, seed``.  Weight that reaches a host without links ends there.
    A host is reached however far from the seeds it is, as long as its standing
    is a number above 0 in double precision.
    """
    total = links.groupBy("host").agg(F.sum("weight").alias("_all"))
    shares = materialize(links.join(materialize(total), "host").select("host", "to", (F.col("weight") / F.col("_all")).alias("share")))
    own = F.col("seed") * (1 - DAMPING)
    reached = materialize(seeds.select("host", own.alias("added"), own.alias("standing")))
    # What the last pass added flows on in the next one.  All that a newly
    # reached host has was just added, so it keeps the flow going.
    while not reached.where(F.col("added") > SETTLED * F.col("standing")).isEmpty():
        passed = shares.join(reached.where("added > 0").select("host", "added"), "host").groupBy(F.col("to").alias("host"))
        added = passed.agg((F.sum(F.col("share") * F.col("added")) * DAMPING).alias("added"))
        both = reached.select("host", F.lit(0.0).alias("added"), "standing").unionByName(added.withColumn("standing", F.col("added")))
        reached = materialize(both.groupBy("host").agg(F.sum("added").alias("added"), F.sum("standing").alias("standing")))
    return reached.select("host", "standing")


def judge_pages(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every page.

    ``host`` is what follows the first ``://``, in lower case; without one,
    host and path are empty.  ``rule`` is the longest that fits, or null.
    Pages without a rule get their host's verdict; hosts that neither trust nor
    distrust reaches are allowed.  Null html has no links; repeated rows each
    get a row and count each.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    parsed = pages.select(
        "page_id",
        lower_ascii(F.regexp_extract(url, _URL, 1)).alias("host"),
        F.regexp_extract(url, _URL, 2).alias("path"),
        F.transform(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK), F.lit(1)), lower_ascii).alias("_links"),
    )
    host, path = F.col("host"), F.col("path")
    ruled = materialize(
        parsed.select("*", _rule(host, path, rules, None).alias("rule"), _rule(host, path, rules, 0).alias("_verdict"))
    )
    links = ruled.select("host", F.explode("_links").alias("to")).where("host != to and host != ''")
    links = materialize(links.groupBy("host", "to").agg(F.count(F.lit(1)).alias("weight")))
    seeds = materialize(
        ruled.where("host != ''")
        .groupBy("host")
        .agg(F.count_if(F.col("_verdict") == "allow").alias("allowed"), F.count_if(F.col("_verdict") == "block").alias("blocked"))
    )
    trust = flow(links, seeds.where("allowed > 0").select("host", F.col("allowed").alias("seed")))
    back = links.select(F.col("to").alias("host"), F.col("host").alias("to"), "weight")
    distrust = flow(back, seeds.where("blocked > 0").select("host", F.col("blocked").alias("seed")))
    standing = seeds.select("host").join(trust.withColumnRenamed("standing", "trust"), "host", "left")
    standing = materialize(standing.join(distrust.withColumnRenamed("standing", "distrust"), "host", "left").na.fill(0.0))
    judged = ruled.drop("_links").join(standing, "host", "left").na.fill(0.0, ["trust", "distrust"])
    own = F.when(F.col("distrust") > TOLERANCE * F.col("trust"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("_verdict", own).alias("verdict"), "trust", "distrust")
