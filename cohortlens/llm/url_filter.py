"""Allow and block rules for page addresses, carried over to their aliases.

Addresses that lead to the same page (by redirect, canonical link, or a form that
servers redirect: scheme, www. or m., tracking parameters, fragment, closing slash)
form one component. A page without a rule of its own takes its component's decision;
there an explicit allow outweighs any block.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.rows import read

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""


def host_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, ADDRESS, 1), string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(url, ADDRESS, 2))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (text, verdict) that fits: its host or a subdomain, and the
    start of the path. Null where none does."""
    fits = [F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
                   F.struct(F.lit(len(name + start)).alias("length"), F.lit(name + start).alias("rule"),
                            F.lit(verdict).alias("verdict"))) for verdict, name, start in rules]
    return F.array_max(F.array(*fits))


def usual_form(url: Column) -> Column:
    """The address without what servers commonly redirect away."""
    host, path = host_path(url)
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    query = F.regexp_replace(query, r"(?:^|&)(?:utm_[^=&]*|ref|fbclid|gclid)=[^&]*", "")
    page = F.regexp_replace(path, r"(?:/|/index\.html?)$", "")
    return F.concat(F.regexp_replace(host, r"^(?:www|m)\.", ""), page, F.lit("?"), F.regexp_replace(query, "^&", ""))


def resolved(target: Column, url: Column) -> Column:
    """The address that a link on the page ``url`` leads to."""
    site, (_, path) = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), host_path(url)
    way, rest = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"[?#].*$", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"(?s)^/(.*/)", 1))
    steps = F.split(F.when(way.startswith("/"), way).otherwise(F.concat(folder, way)), "/")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(
        step == ".", done).otherwise(F.array_append(done, step)))
    return (F.when((target == url) | target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(way == "", F.concat(site, path, rest))
            .otherwise(F.concat(site, F.array_join(taken, "/"), rest)))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]], key: str = "page_id", url: str = "url",
                html: str | None = "html") -> DataFrame:
    """One row per input row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` is a short list of (allow or block, host, start of path). ``html``
    names the column whose redirects and canonical links count, if any. A null
    address has no aliases; without any decision a page is allowed.
    """
    host, path = host_path(F.col(url))
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    address = F.col(url).isNotNull() & F.col(url).contains("://")
    targets = [F.lit(None).cast("string")]
    if html:
        target = lambda tag, start: F.regexp_extract(F.regexp_extract(F.col(html), tag, 0), start, 1)
        targets = [target(CANONICAL, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""), target(REFRESH, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""")]
    links = pages.where(address).select(F.col(url).alias("a"), F.explode(F.array(F.col(url), *targets)).alias("target"))
    links = links.where("target <> ''").select("a", resolved(F.col("target"), F.col("a")).alias("target"))
    links = links.where(F.col("target").contains("://")).select("a", F.concat(F.lit("="), usual_form(F.col("target"))).alias("b"))
    component = connected_components(links).withColumnRenamed("node", "url")
    decided = rows.where("found is not null").select("url", "found.verdict").distinct().join(component, "url")
    decided = decided.groupBy("component").agg(F.min("verdict").alias("shared"))  # allow before block
    return rows.join(component.join(decided, "component").select("url", "shared"), "url", "left").select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", "shared", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by the rules for their address or for its aliases."""
    return judge_pages(read(spark, data_dir, "pages"), RULES)
