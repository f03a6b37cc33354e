"""Judging URLs by listed rules, and by what labelled URLs say about their host's path templates.

The paths of a host form a tree of segments. Variable segments become wildcards, sibling branches whose labels
cannot be told apart are merged, and a template is rejected if its smoothed share of bad labels is high. The tree
is built from counts per distinct path shape, so a large host is never gathered in one place. All of it is SQL.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.frames import materialized
from martwright.llm.documents import unpack_row, pack_row
from martwright.operators.joins import salted_join

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Wildcards start with "#", which no path can hold. These two are recognised by their form, in this order.
WILDCARD_PATTERNS = {
    "#id": r"(?<![^/])(?=[0-9-]*+[a-fA-F])[0-9a-fA-F-]{16,}+",
    "#number": r"[0-9]+",
}
# These stand for rare segments, and for merged branches whose labels are like their parent's, worse or better.
RARE, ALIKE, WORSE, BETTER = "#any", "#alike", "#worse", "#better"

_COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """Fits a host and all its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        on_host = (F.col("host") == self.host) | F.col("host").endswith(f".{self.host}")
        return on_host & F.col("path").startswith(self.path)


@dataclass(frozen=True)
class TemplateTree:
    """How paths are generalised and judged.

    Attributes:
        min_support: A segment is rare if fewer URLs of its host have it at that depth.
        min_variants: Rare segments become a wildcard where there are at least this many of them.
        max_z: Siblings merge if their shares of bad labels are within so many standard errors of their pooled one.
        prior, prior_weight: Every template starts with ``prior_weight`` imagined labels, this share of them bad.
        reject_at: The smoothed share of bad labels from which a template is rejected.
    """

    min_support: int = 3
    min_variants: int = 5
    max_z: float = 2.0
    prior: float = 0.5
    prior_weight: float = 4.0
    reject_at: float = 0.8

    def learn(self, urls: DataFrame) -> DataFrame:
        """From rows of ``host``, ``shape`` and ``is_bad``, give each host and shape a ``template`` and ``purity``."""
        counts = (
            F.count("*").alias("urls"),
            F.count("is_bad").alias("labelled"),
            F.count_if("is_bad").alias("bad"),
        )
        shapes = (
            urls.groupBy("host", "shape")
            .agg(*counts)
            .withColumn("segments", F.split("shape", "/"))
        )
        shapes = materialized(self._merge_siblings(self._generalise(shapes)))
        shapes = shapes.withColumn("template", F.array_join("segments", "/"))
        smoothed = (F.sum("bad") + self.prior * self.prior_weight) / (
            F.sum("labelled") + self.prior_weight
        )
        templates = materialized(
            shapes.groupBy("host", "template").agg(smoothed.alias("purity"))
        )
        judged = salted_join(shapes, templates, ["host", "template"], spread_by="shape")
        return judged.select("host", "shape", "template", "purity")

    def _generalise(self, shapes: DataFrame) -> DataFrame:
        steps = materialized(_steps(shapes).drop("segments"))
        level = ["host", "depth"]
        rare = _totals(steps, [*level, "segment"]).where(
            F.col("urls") < self.min_support
        )
        return _apply_wildcards(
            steps,
            _filter_by_min_variants(
                rare.withColumn("wildcard", F.lit(RARE)), level, self.min_variants
            ),
        )

    def _merge_siblings(self, shapes: DataFrame) -> DataFrame:
        """Sort labelled branches by how they compare with their parent, and merge those typical of their kind."""
        parent = F.xxhash64(F.slice("segments", 1, F.col("depth")))
        steps = materialized(
            _steps(shapes).withColumn("parent", parent).drop("segments")
        )
        family = ["host", "parent"]
        branches = self._compared(
            _totals(steps, [*family, "segment"]).where("labelled > 0"),
            family,
            "wildcard",
        )
        typical = self._compared(branches, [*family, "wildcard"], "among_kind").where(
            F.col("among_kind") == ALIKE
        )
        return _apply_wildcards(steps, _filter_by_min_variants(typical, family, 2))

    def _compared(
        self, branches: DataFrame, group: list[str], outcome: str
    ) -> DataFrame:
        """Add the outcome of a binomial score test of each branch against the pooled labels of its group."""
        branches = materialized(branches)
        pooled = materialized(
            branches.groupBy(*group).agg(F.expr("sum(bad) / sum(labelled) AS rate"))
        )
        excess = F.expr("bad - labelled * rate")
        allowed = self.max_z * F.expr("sqrt(labelled * rate * (1 - rate))")
        side = (
            F.when(excess > allowed, WORSE)
            .when(excess < -allowed, BETTER)
            .otherwise(ALIKE)
        )
        return (
            salted_join(branches, pooled, group, spread_by="segment")
            .withColumn(outcome, side)
            .drop("rate")
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    is_bad: Column | None = None,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each row's ``url``.

    The longest fitting rule decides, the first listed among equals; without one, the URL's template does. A URL that
    is null or lacks ``://`` has an empty host and path. Every row is returned, and a repeated row counts each time.

    Args:
        is_bad: A row's label. Where it is null or not given, the verdict of a fitting rule serves as the label.
    """
    host, path = (
        F.regexp_extract(
            F.ifnull(F.col("url").cast("string"), F.lit("")), HOST_AND_PATH_PATTERN, n
        )
        for n in (1, 2)
    )
    shape = F.col("path")
    for wildcard, pattern in WILDCARD_PATTERNS.items():
        shape = F.regexp_replace(shape, pattern, wildcard)
    urls = pages.select(
        pack_row(pages),
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        (F.lit(None) if is_bad is None else is_bad).cast("boolean").alias("is_bad"),
    )
    urls = urls.withColumns({"shape": shape, "ruling": _longest_matching_rule(rules)})
    urls = urls.withColumn(
        "is_bad", F.coalesce("is_bad", F.col("ruling.verdict") == BLOCK)
    )

    judged = salted_join(
        urls,
        materialized(tree.learn(urls)),
        ["host", "shape"],
        "left",
        spread_by="path",
    )
    by_template = F.when(F.col("purity") >= tree.reject_at, BLOCK).otherwise(ALLOW)
    judged = judged.withColumns(
        {
            "rule": F.col("ruling.rule"),
            "verdict": F.coalesce("ruling.verdict", by_template),
        }
    )
    return judged.select(
        *unpack_row(pages, "host", "path", "rule", "verdict", "template", "purity")
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    rulings = [
        F.when(
            rule.fits(),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *rulings, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _steps(shapes: DataFrame) -> DataFrame:
    return shapes.select("*", F.posexplode("segments").alias("depth", "segment"))


def _totals(steps: DataFrame, by: list[str]) -> DataFrame:
    return steps.groupBy(*by).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _filter_by_min_variants(
    segments: DataFrame, place: list[str], at_least: int
) -> DataFrame:
    """The segments whose place has at least so many that would take the same ``wildcard``."""
    company = [*place, "wildcard"]
    segments = materialized(segments.select(*company, "segment"))
    crowded = (
        segments.groupBy(*company)
        .count()
        .where(F.col("count") >= at_least)
        .drop("count")
    )
    return salted_join(segments, crowded, company, "left_semi", spread_by="segment")


def _apply_wildcards(steps: DataFrame, chosen: DataFrame) -> DataFrame:
    """Put the shapes together again, with the chosen segments replaced by their ``wildcard``."""
    marked = salted_join(
        steps, chosen, chosen.drop("wildcard").columns, "left", spread_by="shape"
    )
    step = F.struct("depth", F.coalesce("wildcard", "segment").alias("segment"))
    in_order = F.sort_array(F.collect_list(step))["segment"]
    return marked.groupBy("host", "shape", *_COUNT_COLUMNS).agg(
        in_order.alias("segments")
    )
