"""URL filtering by fixed rules and, where none fits, by the labelled purity of path templates."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anchorage.session import saved

TREE_LEVELS = 8


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The text from the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` (host, path, verdict) that fits, as text, and its verdict; null without one.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, rule_verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, rule_verdict).otherwise(verdict)
    return name, verdict


def path_tree(paths: DataFrame, few_values: int) -> DataFrame:
    """``paths`` with ``line``: the branches from the root to the template of each path.

    ``paths`` holds ``host, segments, pages`` and whatever else is to be kept.
    Level by level, the values below one branch of one host are counted.  Where
    there are more than ``few_values``, those on fewer pages than the square
    root of the branch's become ``*``: titles and ids do, large sections do not.
    """
    tree = saved(paths.withColumn("line", F.array(F.lit("/"))), "url-tree")
    for level in range(tree.agg(F.max(F.size("segments"))).first()[0] or 0):
        placed = tree.withColumns({"above": F.element_at("line", -1), "value": F.get("segments", F.lit(level))})
        values = (placed.where(F.col("value").isNotNull()).groupBy("host", "above", "value")
                  .agg(F.sum("pages").alias("found")))
        wide = (values.groupBy("host", "above").agg(F.count("*").alias("n_values"), F.sum("found").alias("n_pages"))
                .where(F.col("n_values") > few_values))
        variable = (values.join(wide, ["host", "above"]).where(F.sqrt("n_pages") > F.col("found"))
                    .select("host", "above", "value", F.lit("*").alias("star")))
        branch = F.concat(F.rtrim("above", F.lit("/")), F.lit("/"), F.coalesce("star", "value"))
        tree = saved(placed.join(variable, ["host", "above", "value"], "left")
                     .withColumn("line", F.when(F.col("value").isNull(), F.col("line"))
                                 .otherwise(F.concat("line", F.array(branch))))
                     .select(tree.columns), "url-tree")
    return tree


def _template_shares(branches: DataFrame, prior_weight: float) -> DataFrame:
    """``template, prior``: the blocked share over all hosts, each branch smoothed towards the one above it."""
    labelled = branches.where("labelled > 0")
    overall = labelled.agg(F.coalesce(F.sum("blocked") / F.sum("labelled"), F.lit(0.0)).alias("overall"))
    below_root = F.slice("line", F.lit(2), F.size("line"))
    nodes = (labelled.select(F.explode(below_root).alias("node"), "labelled", "blocked")
             .groupBy("node").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b")))
    evidence = (branches.select("template", "line").distinct()
                .select("template", F.posexplode_outer(below_root).alias("level", "node")).join(nodes, "node", "left")
                .groupBy("template").agg(F.sort_array(F.collect_list(F.struct(
                    "level", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("b", F.lit(0)).alias("b")))).alias("steps")))
    return evidence.join(F.broadcast(overall)).select("template", F.aggregate(
        "steps", F.col("overall"),
        lambda share, step: (step["b"] + prior_weight * share) / (step["n"] + prior_weight)).alias("prior"))


def _side(n: Column, b: Column, other_n: Column, other_b: Column, similar_z: float) -> Column:
    """1 if ``b`` of ``n`` is a higher share than ``other_b`` of ``other_n``, -1 if a lower one, else 0.

    A two-proportion z-test tells; without others the answer is 0.
    """
    some = F.nullif(other_n, F.lit(0))
    pooled = (b + other_b) / (n + other_n)
    apart = b / n - other_b / some
    return F.when(F.abs(apart) > similar_z * F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / some)),
                  F.signum(apart)).otherwise(F.lit(0.0))


def _merged_siblings(branches: DataFrame, similar_z: float) -> DataFrame:
    """``host, template, n, b``: labelled and blocked pages of each labelled branch and the siblings merged with it.

    Siblings are parted into those blocked more often, less often and about as
    often as the others.  Within such a kind, branches are merged with the one
    that has most labelled pages, unless they differ from it: those stand alone.
    """
    n, b = F.col("labelled"), F.col("blocked")
    labelled = (branches.where(n > 0)
                .withColumn("above", F.coalesce(F.get("line", F.size("line") - 2), F.lit(""))))
    families = labelled.groupBy("host", "above").agg(F.sum(n).alias("all_n"), F.sum(b).alias("all_b"))
    kinds = (labelled.join(families, ["host", "above"])
             .withColumn("kind", _side(n, b, F.col("all_n") - n, F.col("all_b") - b, similar_z)))
    largest = kinds.groupBy("host", "above", "kind").agg(F.max(F.struct("labelled", "blocked")).alias("largest"))
    group = ["host", "above", "kind", "alone"]
    differs = _side(n, b, F.col("largest.labelled"), F.col("largest.blocked"), similar_z) != 0
    grouped = (kinds.join(largest, ["host", "above", "kind"])
               .withColumn("alone", F.when(differs, F.col("template")).otherwise("")))
    merged = grouped.groupBy(group).agg(F.sum(n).alias("n"), F.sum(b).alias("b"))
    return grouped.join(merged, group).select("host", "template", "n", "b")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], *, prior_weight: float = 10.0,
                similar_z: float = 1.96, few_values: int = 10) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, block_share`` for every row of ``pages``.

    The pages that a rule decides are the labelled examples.  Each host's paths
    form a tree of templates, in which runs of digits and segments that take
    many values read ``*``; from level ``TREE_LEVELS`` on, the rest of a path is
    one segment.  Sibling branches with similar labelled shares of blocked pages
    are merged.  Their share is smoothed towards that of the same template on
    all hosts, and that one towards the branches above it, up to the overall
    share; a branch without labelled pages takes its template's.  A page without
    a rule is blocked when its branch's share is at least one half.  Null urls
    and urls without ``://`` have an empty host and path and are judged as such.
    """
    judged = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")))
    rule, known = matching_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({
        "rule": rule, "known": known,
        "shape": F.regexp_replace(F.btrim("path", F.lit("/")), r"[0-9]+", "*")})
    segments = F.filter(F.split("shape", "/+", TREE_LEVELS), lambda s: s != "")
    paths = (judged.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("known").alias("labelled"),
        F.count_if(F.col("known") == "block").alias("blocked")).withColumn("segments", segments))
    tree = path_tree(paths, few_values).withColumn("template", F.element_at("line", -1))
    branches = saved(tree.groupBy("host", "template", "line").agg(
        F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")), "url-branches")

    n, b = (F.coalesce(c, F.lit(0)) for c in "nb")
    shares = (branches.select("host", "template")
              .join(_merged_siblings(branches, similar_z), ["host", "template"], "left")
              .join(_template_shares(branches, prior_weight), "template")
              .select("host", "template", ((b + prior_weight * F.col("prior")) / (n + prior_weight)).alias("block_share")))
    found = tree.select("host", "shape", "template").join(shares, ["host", "template"])
    learned = F.when(F.col("block_share") >= 0.5, "block").otherwise("allow")
    return (judged.join(found, ["host", "shape"])
            .select("page_id", "host", "path", "rule", F.coalesce("known", learned).alias("verdict"),
                    "template", "block_share"))
