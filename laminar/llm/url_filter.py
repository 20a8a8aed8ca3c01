"""URL verdicts by rules, carried over to other addresses of the same page.

Rules name hosts and path beginnings and say allow or block. A page that no rule fits takes the
decision of its aliases: the addresses that redirect to one another, name one another as
canonical, or differ only in how they are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laminar.operators.components import connected_components

ALLOW, BLOCK = "allow", "block"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_ORIGIN = r"(?s)^(.*?://[^/?#]*)"
_QUERY = r"(?s)^.*?://[^?#]*\?([^#]*)"
_TRACKING = r"^(utm(_[a-z]+)?|gclid|fbclid|msclkid)(=|$)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[^"'>]*?url\s*=\s*([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """Lower-case host of a URL; empty for NULL and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty for NULL and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _plain_address(url: Column) -> Column:
    """The form that spellings of one address share: no scheme, www. or m., page suffix or fragment.

    Of the query, parameters that only tell where a visitor comes from are left out, and the others sorted.
    """
    said = F.filter(F.split(F.regexp_extract(url, _QUERY, 1), "&"), lambda part: (part != "") & ~part.rlike(_TRACKING))
    query = F.concat_ws("&", F.array_sort(said))
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(/index)?(\.html?)?/*$", "")
    return F.when(url.contains("://"), F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _resolved(target: Column, page: Column) -> Column:
    """The absolute address of a link on a page; NULL for links within the page and for other schemes, such as mailto."""
    origin, place = F.regexp_extract(page, _ORIGIN, 1), F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    folder = F.regexp_replace(url_path(page), r"[^/]*$", "")
    path = F.when(place.startswith("/"), place).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), place))
    no_steps = F.array().cast("array<string>")
    # The first step is the empty text before the leading slash; nothing leads above it.
    steps = F.aggregate(
        F.split(path, "/"),
        no_steps,
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when((target == "") | target.startswith("#") | target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (origin == ""), None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(page, r"^[^:]*:", 0), target))
        .when(target.startswith("?"), F.concat(origin, url_path(page), target))
        .otherwise(F.concat(origin, F.array_join(steps, "/"), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)))
    )


def declared_links(pages: DataFrame) -> DataFrame:
    """``(from_url, to_url)`` for canonical links and refresh redirects in the pages' HTML.

    Relative targets are resolved against the page's URL; pages without HTML or URL declare nothing.
    """
    targets = F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))
    return (
        pages.filter(F.col("html").rlike(r"(?i)canonical|http-equiv") & F.col("url").isNotNull())
        .select(F.col("url").alias("from_url"), F.explode(targets).alias("to_url"))
        .withColumn("to_url", _resolved(F.col("to_url"), F.col("from_url")))
        .filter("to_url IS NOT NULL")
    )


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL. A rule ``host/path`` fits the host, its subdomains and longer paths."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, rules: dict[str, str], redirects: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of `pages`.

    `rules` is a short list of ``host/path`` beginnings with ``allow`` or ``block``; `redirects`
    may add a crawl's redirect log as ``(from_url, to_url)``. A page that a rule fits gets that
    rule's verdict. Any other page is blocked if an alias is blocked by a rule and none is allowed
    by one, and allowed otherwise; so are pages with a NULL URL or one without ``://``, which have
    no aliases. Repeated rows get equal verdicts; only page_id, url and html are read.

    Addresses are compared by 64-bit hashes. Nothing is gathered by host, so a host with very many
    pages is spread over all tasks.
    """
    links = declared_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("from_url", "to_url"))
    action = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    node = F.when(F.col("url").contains("://"), F.xxhash64("url"))
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), node.alias("node"), "url")
    judged = judged.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("said", action[F.col("rule")] if rules else F.lit(None).cast("string"))

    urls = judged.filter("node IS NOT NULL").select("url")
    every = urls.unionByName(links.select(F.col("from_url").alias("url"))).unionByName(links.select(F.col("to_url").alias("url")))
    # Salted so that a plain address never meets the hash of a URL spelled like it.
    spelled = every.select(F.xxhash64("url").alias("src"), F.xxhash64(_plain_address(F.col("url")), F.lit(1)).alias("dst"))
    linked = links.select(F.xxhash64("from_url").alias("src"), F.xxhash64("to_url").alias("dst"))
    groups = connected_components(spelled.unionByName(linked))

    # Link targets may be URLs that no page has; rules judge them too.
    targets = links.select(F.col("to_url").alias("url"))
    target_rule = rule_for(url_host(F.col("url")), url_path(F.col("url")), rules)
    decided = judged.filter("said IS NOT NULL").select("node", "said").unionByName(
        targets.select(F.xxhash64("url").alias("node"), (action[target_rule] if rules else F.lit(None).cast("string")).alias("said")).filter("said IS NOT NULL")
    )
    blocked = (
        decided.groupBy("node")
        .agg(F.max(F.col("said") == ALLOW).alias("allowed"))
        .join(groups, "node")
        .groupBy("component")
        .agg(F.max("allowed").alias("allowed"))
        .filter(~F.col("allowed"))
        .join(groups, "component")
        .select("node", F.lit(BLOCK).alias("alias_said"))
    )
    return judged.join(blocked, "node", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("said", "alias_said", F.lit(ALLOW)).alias("verdict")
    )
