"""Judge URLs by rules, and by path templates learned from the URLs that rules decide.

The paths of each host form a tree of segments. Numbers become wildcards, and
branches whose share of blocked URLs is like that of their siblings are merged, so a few templates
describe a host. A template is rejected if most of its judged URLs are blocked,
smoothed by what the same kind of path is worth on all hosts together.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ANY_HOST = "*"


class Rule(NamedTuple):
    """Allow or block a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a URL; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def matching_rule(rules: list[Rule], host: Column, path: Column, value: str) -> Column:
    """``rule`` or ``verdict`` of the longest rule that fits, else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, rule.host + rule.path if value == "rule" else rule.verdict).otherwise(found)
    return found


def path_shape(path: Column) -> Column:
    """The path's segments, with {h} for long hexadecimal ids and {n} for numbers."""
    plain = F.regexp_replace(F.regexp_replace(path, r"[0-9a-fA-F-]{16,}", "{h}"), "[0-9]+", "{n}")
    return F.filter(F.split(plain, "/"), lambda segment: segment != "")


def generalise(tree: DataFrame, level: int, min_judged: int, min_score: float) -> DataFrame:
    """Fix the template of one more level: a segment stays as it is only if it has enough examples and is its own kind.

    ``ended`` tells which templates are complete: those of paths without more segments, and those
    below which no branch can differ, as all examples agree or are too few.
    """
    tree = tree.withColumn("segment", F.coalesce(F.get("shape", F.lit(level)), F.lit("")))
    sums = [F.sum(c).alias(f"branch_{c}") for c in ("judged", "blocked")]
    branches = tree.groupBy("scope", "template", "segment").agg(*sums)
    parents = branches.groupBy("scope", "template").agg(*(F.sum(f"branch_{c}").alias(f"all_{c}") for c in ("judged", "blocked")))
    rest, pooled = F.col("all_judged") - F.col("branch_judged"), F.col("all_blocked") / F.col("all_judged")
    apart = F.abs(F.col("branch_blocked") / F.col("branch_judged") - (F.col("all_blocked") - F.col("branch_blocked")) / rest)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("branch_judged") + 1 / rest))
    mixed = (F.col("all_judged") > min_judged) & (F.col("all_blocked") > 0) & (F.col("all_blocked") < F.col("all_judged"))
    differs = mixed & (F.col("branch_judged") >= min_judged) & (rest > 0)
    own = F.when(differs, apart > min_score * error).otherwise(False)
    kept = F.when(F.col("segment") == "", "").when(own, F.concat(F.lit("/"), "segment")).otherwise("/*")
    chosen = branches.join(parents, ["scope", "template"]).select("scope", "template", "segment", kept.alias("kept"), mixed.alias("mixed"))
    below = F.when(F.col("mixed"), "").otherwise(F.repeat(F.lit("/*"), F.greatest(F.size("shape") - level - 1, F.lit(0))))
    return (tree.join(chosen, ["scope", "template", "segment"])
            .withColumn("template", F.concat("template", "kept", below))
            .withColumn("ended", ~F.col("mixed") | (F.col("segment") == "")).drop("segment", "kept", "mixed"))


def judge_urls(pages: DataFrame, rules: list[Rule], min_judged: int = 10, min_score: float = 3.0,
               smoothing: float = 10.0, max_blocked: float = 0.5, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, template, blocked_share) of every URL.

    A rule decides if one fits, the longest first. The URLs that rules decide are the judged
    examples for the rest: a URL without a rule is blocked if its template's smoothed share of
    blocked examples is over ``max_blocked``. With no examples at all, it is allowed. A segment
    has a template of its own, at any depth, if it has ``min_judged`` examples and their share of blocked
    ones is ``min_score`` standard errors from that of its siblings. NULL URLs and those without ``://`` have
    an empty host and path and are judged like others. Repeated rows stay.
    """
    checkpoint_dir(pages.sparkSession)
    host, path = F.col("host"), F.col("path")
    urls = (pages.select(F.col(id_column), F.translate(url_part(F.col(url_column), 1), UPPER, LOWER).alias("host"),
                         url_part(F.col(url_column), 2).alias("path"))
            .select(id_column, "host", "path", matching_rule(rules, host, path, "rule").alias("rule"),
                    matching_rule(rules, host, path, "verdict").alias("ruled"), path_shape(path).alias("shape")))
    shapes = urls.groupBy("host", "shape").agg(
        F.count("ruled").alias("judged"), F.count_if(F.col("ruled") == "block").alias("blocked")).checkpoint()
    everywhere = shapes.groupBy("shape").agg(*(F.sum(c).alias(c) for c in ("judged", "blocked"))).select(F.lit(ANY_HOST).alias("host"), "*")
    tree = shapes.unionByName(everywhere).withColumnRenamed("host", "scope").withColumn("template", F.lit(""))
    ended, level = [], 0
    while not ended or not tree.isEmpty():
        placed = generalise(tree, level, min_judged, min_score).checkpoint()
        ended.append(placed.where("ended"))
        tree, level = placed.where("NOT ended").drop("ended"), level + 1
    tree = functools.reduce(DataFrame.unionByName, ended)
    templates = tree.groupBy("scope", "template").agg(F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked"))
    total = shapes.agg(F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked")).first()
    overall = total.blocked / total.judged if total.judged else 0.0
    placed = tree.select("scope", "shape", "template").join(templates, ["scope", "template"])
    general = (placed.where(F.col("scope") == ANY_HOST)
               .select("shape", ((F.col("blocked") + smoothing * overall) / (F.col("judged") + smoothing)).alias("usual")))
    purity = (placed.where(F.col("scope") != ANY_HOST).join(general, "shape")
              .select(F.col("scope").alias("host"), "shape", "template",
                      ((F.col("blocked") + smoothing * F.col("usual")) / (F.col("judged") + smoothing)).alias("blocked_share")))
    verdict = F.coalesce("ruled", F.when(F.col("blocked_share") > max_blocked, "block").otherwise("allow"))
    return (urls.join(purity, ["host", "shape"])
            .select(id_column, "host", "path", "rule", verdict.alias("verdict"), "template", "blocked_share"))
