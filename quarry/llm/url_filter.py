"""URL filters: written rules first, then a learned tree of path templates.

Pages that a rule judges are labelled examples, and more can be given. Every
host's paths form a tree; variable segments and labelled branches that do not
differ from their labelled siblings become wildcards, and a template is rejected
when enough of its labelled pages were blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import new_run_dir, persist_parquet

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

ANY = "*"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``? #`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (verdict, ``host/path``) that fits, as a struct, or null.

    A rule fits its host and all subdomains where the path starts with the
    rule's. Of two rules of one length the later listed wins.
    """
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def path_shape(path: Column) -> Column:
    """The segments of a path, with every run of digits as ``0``."""
    return F.filter(F.split(F.regexp_replace(path, r"[0-9]+", "0"), "/"), lambda s: s != "")


def path_templates(paths: DataFrame, depth: int = 4, variable_share: float = 0.3, min_branches: int = 8, z: float = 2.0) -> DataFrame:
    """Give each path shape of a host its template.

    ``paths`` has one row per ``host`` and ``shape`` with ``pages``, ``labelled``
    and ``blocked`` counts. Level by level, children of a template merge into a
    wildcard. One with labelled pages does so only if other children have some,
    too, and its blocked share is within ``z`` standard errors of theirs; the only
    labelled child keeps its name and its labels to itself. Children without labels
    join if the children are variable: at least ``min_branches`` distinct values,
    and ``variable_share`` as many values as pages. Segments below ``depth`` are
    part of the last template.
    """
    spark = paths.sparkSession
    tree = persist_parquet(paths.withColumn("template", F.lit("")), new_run_dir(spark, "path_templates"))
    for level in range(depth):
        tree = tree.withColumn("segment", F.coalesce(F.get("shape", F.lit(level)), F.lit("")))
        counts = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
        child = tree.groupBy("host", "template", "segment").agg(*counts)
        parent = child.groupBy("host", "template").agg(
            F.count(F.lit(1)).alias("branches"), *[F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "blocked")])
        both = child.join(parent, ["host", "template"])
        others = F.col("all_labelled") - F.col("labelled")
        pooled = (F.col("all_blocked") + 1) / (F.col("all_labelled") + 2)
        error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / others))
        gap = F.abs(F.col("blocked") / F.col("labelled") - (F.col("all_blocked") - F.col("blocked")) / others)
        similar = F.when(others > 0, gap <= z * error).otherwise(False)
        variable = (F.col("branches") >= min_branches) & (F.col("branches") >= variable_share * F.col("all_pages"))
        merges = F.when(F.col("labelled") > 0, similar).otherwise(variable)
        named = F.when(F.col("segment") == "", "").when(merges, F.lit(ANY)).otherwise(F.col("segment"))
        names = both.select("host", "template", "segment", named.alias("name"))
        tree = tree.join(names, ["host", "template", "segment"]).withColumn(
            "template", F.when(F.col("name") == "", F.col("template")).otherwise(F.concat_ws("/", "template", "name"))).drop("segment", "name")
        tree = persist_parquet(tree, new_run_dir(spark, "path_templates"))
    return tree


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               examples: DataFrame | None = None, reject_above: float = 0.8, smoothing: float = 1.0) -> DataFrame:
    """Allow or block every page by its URL.

    Returns ``page_id, host, path, rule, verdict, template, purity``. Where a
    rule fits, the longest decides. Other pages are blocked if their template's
    purity, (blocked + smoothing) / (labelled + 2 smoothing), is above
    ``reject_above``; a template without labelled pages has purity 0.5. Labelled
    are the pages that a rule judges and the rows of ``examples``, which has
    columns ``url_col`` and ``blocked``; rows without a label are left out.

    Null URLs and those without ``://`` have an empty host and path, fit no rule
    and are judged by the empty host's template. Rows with the same id are judged
    one by one. Other columns are ignored.
    """
    url = F.col(url_col)
    parsed = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    ruled = parsed.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("shape", path_shape(F.col("path")))
    labelled = F.col("match").isNotNull().cast("long")
    blocked = F.coalesce(F.col("match.verdict") == "block", F.lit(False)).cast("long")
    paths = ruled.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("pages"), F.sum(labelled).alias("labelled"), F.sum(blocked).alias("blocked"))
    if examples is not None:
        seen = examples.where(F.col("blocked").isNotNull()).select(
            url_host(url).alias("host"), path_shape(url_path(url)).alias("shape"), F.col("blocked").cast("boolean").cast("long").alias("blocked"))
        taught = seen.groupBy("host", "shape").agg(F.count(F.lit(1)).alias("pages"), F.count(F.lit(1)).alias("labelled"), F.sum("blocked").alias("blocked"))
        paths = paths.union(taught).groupBy("host", "shape").agg(*[F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")])
    tree = path_templates(paths)
    purity = tree.groupBy("host", "template").agg(
        ((F.sum("blocked") + smoothing) / (F.sum("labelled") + 2 * smoothing)).alias("purity"))
    judged = tree.join(purity, ["host", "template"]).select("host", "shape", "template", "purity")
    learned = F.when(F.col("purity") > reject_above, "block").otherwise("allow")
    return ruled.join(judged, ["host", "shape"]).select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", learned).alias("verdict"),
        "template", "purity")
