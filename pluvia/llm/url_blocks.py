"""URL filtering by host and path rules, carried over redirects and canonical links."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm.components import connected_components
from pluvia.llm.tables import ascii_lower, new_name, read_table, written
from pluvia.operators.joins import left_join_nonnull

#: (verdict, host and path prefix) of the standard policy.
POLICY = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Parts of a page whose text is never read as tags; one without an end takes the rest of the page.
INERT = r"(?is)<!--.*?(?:-->|\z)|<(script|style|textarea|title)\b.*?(?:</\1\s*>|\z)"
LINK_TAG = r"""(?i)<link\b[^>]*\brel\s*=\s*(?:"(?:[^">]*\s)?|'(?:[^'>]*\s)?)?canonical(?=["'\s/>])[^>]*>"""
REFRESH_TAG = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?\s*refresh\b[^>]*>"""
BASE_TAG = r"(?i)<base\b[^>]*\bhref\b[^>]*>"
#: The address is group 2 and ends at the quote before it, if there is one.
HREF = r"""(?i)(?<![\w-])href\s*=\s*(["'])?+\s*((?:(?!\1)[^\s>])++)"""
#: Seconds and then the address, group 3, which may have quotes of its own.
CONTENT = r"""(?i)(?<![\w-])content\s*=\s*(["'])?+\s*+[\d.]*+\s*+[;,]?+\s*+(?:url\s*=\s*+)?+(["'])?+\s*+((?:(?!\1|\2)[^\s>])++)"""


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def url_key(url: Column) -> Column:
    """One name for all spellings of an address: without scheme and fragment, host in lower case, its root as ``/``.

    Empty where there is no host.
    """
    rest = F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^#]*)", 1)
    return F.when(url_host(url) == "", "").otherwise(F.concat(url_host(url), F.when(rest.startswith("/"), "").otherwise("/"), rest))


def absolute_url(to: str, page: str) -> str | None:
    """The address that a link ``to`` on ``page`` leads to; null for schemes without ``://`` and for places in the page."""
    to = to.replace("&amp;", "&")
    if re.match(r"[a-z][a-z0-9+.-]*://", to, re.I):
        return to
    if not to or re.match(r"#|[a-z][a-z0-9+.-]*:", to, re.I):
        return None
    scheme, _, rest = page.partition("://")
    try:
        # relative to http, as unknown schemes are not resolved; a host alone means its root
        joined = urljoin("http://" + re.sub(r"^[^/?#]*(?![^?#])", r"\g<0>/", rest), to)
    except ValueError:  # not an address
        return None
    return scheme + joined.removeprefix("http")


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(source, target) keys of the canonical links and refresh redirects that pages declare.

    Links in comments, scripts and other text that browsers do not read as tags do not count.
    """
    url, html = F.col(url_col), F.col(html_col)
    html = F.when(html.rlike("(?i)canonical|refresh"), F.regexp_replace(html, INERT, " "))
    targets = F.concat(
        F.transform(F.regexp_extract_all(html, F.lit(LINK_TAG), F.lit(0)), lambda tag: F.regexp_extract(tag, HREF, 2)),
        F.transform(F.regexp_extract_all(html, F.lit(REFRESH_TAG), F.lit(0)), lambda tag: F.regexp_extract(tag, CONTENT, 3)),
    )
    base = F.regexp_extract(F.regexp_extract(html, BASE_TAG, 0), HREF, 2)
    found = pages.where(url_host(url) != "").select(url.alias("page"), base.alias("base"), F.explode(targets).alias("to")).where("to <> ''")

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            full = [absolute_url(to, absolute_url(base, page) or page) for page, base, to in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(full, pa.string())], ["page", "full"])

    return found.mapInArrow(resolve, "page string, full string").select(
        url_key(F.col("page")).alias("source"), url_key(F.col("full")).alias("target")
    ).where("target <> ''")


def match_rules(urls: DataFrame, rules: Sequence[tuple[str, str]], host: str, paths: dict[str, Column]) -> DataFrame:
    """``urls`` with a (length, allow, verdict, rule) struct of the longest rule that fits, or null, for each named path.

    A rule fits its host and all subdomains when the path starts with the
    rule's path; of equally long ones an allow wins.  Rules are looked up
    once per distinct host, by its domain suffixes.
    """
    spark = urls.sparkSession
    name, found = new_name(urls, "rule_host"), new_name(urls, "host_rules")
    table = spark.createDataFrame(
        [(r[: r.index("/")], r[r.index("/"):], v, r) for v, r in rules], "suffix string, prefix string, verdict string, rule string"
    )
    labels = F.split(F.col(name), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    by_host = (
        urls.select(F.col(host).alias(name)).distinct().withColumn("suffix", F.explode(suffixes)).join(table, "suffix")
        .groupBy(name)
        .agg(F.collect_list(F.struct(
            F.length("rule").alias("length"), (F.col("verdict") == "allow").alias("allow"), "verdict", "rule", "prefix"
        )).alias(found))
    )

    def longest(path: Column) -> Column:
        return F.array_max(F.filter(found, lambda r: F.startswith(path, r["prefix"])))

    joined = urls.join(by_host, F.col(host) == F.col(name), "left")
    return joined.withColumns({out: longest(path) for out, path in paths.items()}).drop(name, found)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], links: DataFrame | None = None) -> DataFrame:
    """Host, path, rule and verdict of every row of ``pages`` (page_id, url, html).

    The longest fitting rule decides.  Addresses without a rule take the
    decision of their aliases: all addresses connected by canonical links and
    redirects (``links``, by default those found in the pages), and the root
    ``http://host/`` for ``http://host``.  If any alias has an explicit allow they
    are allowed, else if any is blocked they are blocked; without either they are
    allowed.  Null urls and urls without ``://`` have an empty host, so no rule and no alias.
    """
    links = written(page_links(pages) if links is None else links, "links")
    members = connected_components(links, "source", "target")
    full = F.concat(F.lit("x://"), F.col("node"))
    named = members.select("node", "component", url_host(full).alias("host"), url_path(full).alias("path"))
    decided = match_rules(named, rules, "host", {"best": F.col("path")}).groupBy("component").agg(F.max("best.allow").alias("allowed"))
    aliases = members.join(decided, "component").select(F.col("node").alias("key"), "allowed")
    path = F.col("path")
    judged = match_rules(
        pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")),
        rules, "host", {"best": path, "at_root": F.when(path == "", "/").otherwise(path)},
    ).withColumn("key", F.when(F.col("best").isNull() & (F.col("host") != ""), url_key(F.col("url"))))
    allowed = F.coalesce("allowed", "at_root.allow")
    return left_join_nonnull(judged, aliases, ["key"]).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(~allowed, "block"), F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict under the standard policy."""
    return judge_urls(read_table(spark, folder, "pages"), POLICY)
