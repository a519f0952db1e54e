"""Web address filter with a tree of path templates per host.

Listed rules decide the addresses they fit. They also label those addresses, and the labels carry over to
addresses of the same make: each host's paths are folded, level by level, into templates. Digits become one
sign, and sibling branches whose pages are labelled alike are merged. Of segments with very many values, those
labelled unlike the average one stay branches of their own, and the others become a wildcard. A template is
rejected if at least half of its pages are labelled and nearly all of these are blocked, smoothed by the share
of blocked pages in the whole table. Other templates are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared import cut_lineage

#: (host, start of the path, verdict). A rule also fits all subdomains; the longest rule wins.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Levels of the tree; deeper segments form one last segment.
MAX_DEPTH = 4
#: A level with more values than this under one parent is variable.
MAX_BRANCHES = 32
#: Branches are alike if their shares of blocked and of allowed pages differ by less than this, and by no more
#: than chance explains at their sizes.
MAX_DIFFERENCE = 0.2
_CHANCE = 1.36
#: Chance that any branch of a variable level stays apart although it is labelled like the average one.
_FALSE_BRANCH = 0.05
#: Strength of the smoothing in pages, and share of blocked pages from which a template is rejected.
PRIOR_PAGES = 5
MIN_BLOCKED = 0.8
#: Share of a template's pages that must be labelled before it can be rejected. Rules pick pages by their path,
#: so a labelled minority says little about the other pages.
MIN_LABELLED = 0.5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path, of an address; both empty for NULL or without ``://``."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Struct ``rule, verdict`` of the longest rule that fits, else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, start, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shape(path: Column) -> Column:
    """The path with each number replaced by one sign."""
    return F.regexp_replace(path, "[0-9]+", "0")


def _merge_alike(branches: Column) -> Column:
    """Groups of sibling branches, joined while the next branch is labelled like the group so far."""
    def unlike(a: Column, b: Column) -> Column:
        chance = _CHANCE * (1 / F.sqrt(a["pages"]) + 1 / F.sqrt(b["pages"]))
        limit = F.least(F.lit(MAX_DIFFERENCE), chance)
        return ((F.abs(a["blocked"] / a["pages"] - b["blocked"] / b["pages"]) > limit)
                | (F.abs(a["allowed"] / a["pages"] - b["allowed"] / b["pages"]) > limit))

    def group(names: Column, *counts: Column) -> Column:
        return F.struct(names.alias("names"), *[c.alias(n) for c, n in zip(counts, ("pages", "blocked", "allowed"))])

    def add(groups: Column, branch: Column) -> Column:
        last, alone = F.get(groups, F.size(groups) - 1), group(F.array(branch["name"]), branch["pages"], branch["blocked"], branch["allowed"])
        joined = group(F.array_append(last["names"], branch["name"]), *[last[n] + branch[n] for n in ("pages", "blocked", "allowed")])
        return F.when((F.size(groups) == 0) | unlike(last, branch), F.array_append(groups, alone)).otherwise(
            F.array_append(F.slice(groups, F.lit(1), F.size(groups) - 1), joined))

    none = F.array().cast("array<struct<names:array<string>,pages:bigint,blocked:bigint,allowed:bigint>>")
    return F.aggregate(F.array_sort(branches), none, add)


def _stands_out() -> Column:
    """Whether a branch of a variable level is labelled unlike the average branch, beyond chance at its size.

    The average counts every branch once, so a few large branches do not set it.
    """
    chance = F.sqrt(F.log(2 * F.col("width") / _FALSE_BRANCH) / 2) * (1 / F.sqrt("pages") + 1 / F.sqrt("width"))
    return ((F.abs(F.col("blocked") / F.col("pages") - F.col("mean_blocked")) > chance)
            | (F.abs(F.col("allowed") / F.col("pages") - F.col("mean_allowed")) > chance))


def path_templates(pages: DataFrame) -> DataFrame:
    """The template of every path shape: ``host, shape, template, purity, labelled``.

    ``pages`` has ``host, path`` and ``label`` (``block``, ``allow`` or NULL). ``purity`` is the smoothed share of
    blocked pages among the labelled pages of the template, NULL without labelled pages. ``labelled`` is the share
    of labelled pages among all its pages.
    """
    rest = F.split(F.regexp_replace("shape", "^/", ""), "/", MAX_DEPTH)
    shapes = cut_lineage(pages.groupBy("host", _shape(F.col("path")).alias("shape")).agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("label") == "block").alias("blocked"),
        F.count_if(F.col("label") == "allow").alias("allowed")).withColumn("parts", rest).withColumn("template", F.lit("")))
    counts = [F.sum(c).alias(c) for c in ("pages", "blocked", "allowed")]
    for level in range(MAX_DEPTH):
        at = shapes.withColumn("name", F.get("parts", F.lit(level)))
        names = at.where("name is not null").groupBy("host", "template", "name").agg(*counts)
        wide = names.groupBy("host", "template").agg(
            F.count(F.lit(1)).alias("width"), F.avg(F.col("blocked") / F.col("pages")).alias("mean_blocked"),
            F.avg(F.col("allowed") / F.col("pages")).alias("mean_allowed"))
        # Branches are gathered only under parents that have at most MAX_BRANCHES of them.
        share = F.struct((F.col("blocked") / F.col("pages")).alias("share"), (F.col("allowed") / F.col("pages")).alias("other"),
                         "name", "pages", "blocked", "allowed")
        narrow = names.join(wide.where(F.col("width") <= MAX_BRANCHES), ["host", "template"])
        groups = (narrow.groupBy("host", "template").agg(F.explode(_merge_alike(F.collect_list(share))).alias("g"))
                  .select("host", "template", F.explode("g.names").alias("name"), F.array_join(F.array_sort("g.names"), "|").alias("branch")))
        # A segment that is itself a star is written encoded, to differ from the wildcard.
        apart = (names.join(wide.where(F.col("width") > MAX_BRANCHES), ["host", "template"]).where(_stands_out())
                 .select("host", "template", "name", F.replace("name", F.lit("*"), F.lit("%2A")).alias("branch")))
        branch = F.when(F.col("name").isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("branch", F.lit("*"))))
        shapes = cut_lineage(at.join(groups.unionByName(apart), ["host", "template", "name"], "left")
                             .withColumn("template", F.concat("template", branch)).drop("name", "branch"))
    blocked, labelled = F.sum("blocked"), F.sum(F.col("blocked") + F.col("allowed"))
    prior = shapes.agg(F.coalesce(blocked / labelled, F.lit(0.0))).first()[0]
    purity = shapes.groupBy("host", "template").agg(
        F.when(labelled > 0, (blocked + PRIOR_PAGES * prior) / (labelled + PRIOR_PAGES)).alias("purity"),
        (labelled / F.sum("pages")).alias("labelled"))
    return shapes.join(purity, ["host", "template"]).select("host", "shape", "template", "purity", "labelled")


def judge_urls(pages: DataFrame, key_col: str = "page_id", url_col: str = "url", rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Verdict for every address: key, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The verdict is that of the longest fitting rule, else ``block`` for rejected templates and ``allow`` for others.
    Addresses that are NULL or have no ``://`` have an empty host and path and share one template. Repeated rows
    stay repeated.
    """
    host, path = url_parts(F.col(url_col))
    parsed = pages.select(F.col(key_col), host.alias("host"), path.alias("path")).withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    templates = path_templates(parsed.select("host", "path", F.col("_rule.verdict").alias("label")))
    judged = parsed.withColumn("shape", _shape(F.col("path"))).join(templates, ["host", "shape"], "left")
    own = F.when((F.col("purity") >= MIN_BLOCKED) & (F.col("labelled") >= MIN_LABELLED), "block").otherwise("allow")
    return judged.select(key_col, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", own).alias("verdict"),
                         "template", "purity")


def url_filter_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict for every address of the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"))
