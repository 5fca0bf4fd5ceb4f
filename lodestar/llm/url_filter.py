"""URL filter: host and path rules, and block decisions that reach a page's aliases.

A rule fits its host and all subdomains where the URL's path starts with the rule's path; the
longest rule decides.  Redirects and canonical links make URLs equivalent: a URL without a rule
is blocked if a rule blocks one of its aliases, unless a rule explicitly allows one of them.
Aliases are the connected components of those links.

Everything runs as DataFrame functions.  Rules are matched once per distinct host, so a host
with a large share of the pages costs one row.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.graph import component_labels
from lodestar.session import materialize

_SALTS = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"(?is)<link\b[^>]*?\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?is)<meta\b[^>]*?\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_TARGET = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"

_REFERENCE = r"&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"
_NAMED = json.dumps({name[:-1]: sign for name, sign in html5.items() if name.endswith(";")})


def url_host(url: Column) -> Column:
    """From behind the first ``://`` to the first of ``/``, ``?`` and ``#``; A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From behind the host to the first of ``?`` and ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _address(url: Column) -> Column:
    """A number for the resource behind a URL, whatever its scheme and fragment."""
    query = F.regexp_extract(url, r"(?s)\A[^?#]*(\?[^#]*)", 1)
    return F.xxhash64(url_host(url), url_path(url), query)


def _decoded(text: Column) -> Column:
    """Replace character references such as ``&amp;`` and ``&#38;``; unknown names stay."""
    named = F.from_json(F.lit(_NAMED), "map<string,string>")

    def sign(name: Column) -> Column:
        number = F.when(name.rlike("^#[xX]"), F.conv(F.substring(name, 3, 6), 16, 10)).when(name.startswith("#"), F.substring(name, 2, 7)).cast("long")
        valid = number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF)
        code = F.when(valid, number).otherwise(F.lit(0xFFFD))
        letter = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        return F.when(name.startswith("#"), letter).otherwise(F.coalesce(named[name], F.concat(F.lit("&"), name, F.lit(";"))))

    names = F.regexp_extract_all(text, F.lit(_REFERENCE), F.lit(1))
    pieces = F.zip_with(F.split(text, _REFERENCE, -1), names, lambda piece, name: F.concat(piece, F.when(name.isNull(), "").otherwise(sign(name))))
    return F.array_join(pieces, "")


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    steps = F.split(path, "/")
    none = F.array().cast("array<string>")
    taken = F.aggregate(
        F.slice(steps, 2, F.size(steps)),
        none,
        lambda done, step: F.when(step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    end = F.when(F.element_at(steps, -1).isin(".", "..") & (F.size(taken) > 0), "/").otherwise("")
    return F.when(path.rlike(r"/\.\.?(/|\z)"), F.concat(F.lit("/"), F.array_join(taken, "/"), end)).otherwise(path)


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) of the canonical links and redirects that pages declare in their html."""
    html, url = F.col("html"), F.col("url")
    canonical = F.regexp_extract(F.regexp_extract(html, _CANONICAL, 0), _HREF, 1)
    redirect = F.regexp_extract(F.regexp_extract(html, _REFRESH, 0), _TARGET, 1)
    links = pages.where(url.isNotNull()).select("url", F.explode(F.array(canonical, redirect)).alias("link"))
    links = links.where("link != ''").select("url", _decoded(F.col("link")).alias("link"))
    link = F.col("link")
    origin = F.regexp_extract("url", r"(?s)\A.*?://[^/?#]*", 0)
    folder = F.regexp_extract(url_path(url), r"(?s)\A.*/", 0)
    target = (
        F.when(link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?") | link.startswith("#"), F.concat(origin, url_path(url), link))
        .otherwise(F.concat(origin, F.when(folder == "", "/").otherwise(folder), link))
    )
    links = links.select("url", target.alias("target")).where(F.col("target").contains("://"))
    target = F.col("target")
    start, rest = (F.regexp_extract(target, r"(?s)\A(.*?://[^/?#]*)[^?#]*(.*)", n) for n in (1, 2))
    return links.select("url", F.concat(start, _without_dots(url_path(target)), rest).alias("target"))


def _with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``action`` to rows with host and path; null where no rule fits."""
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    labels = F.split("host", r"\.")
    ends = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth))),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."),
    )
    name = F.concat("rule_host", "rule_path")
    known = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("action").alias("rule_action"))
    known = known.select(
        "rule_host",
        F.struct(F.length(name).alias("size"), (F.col("rule_action") == "allow").alias("allows"), name.alias("rule"), "rule_path", "rule_action").alias("r"),
    )
    hosts = urls.select("host").distinct().select("host", F.explode(ends).alias("rule_host"))
    fitting = hosts.join(known, "rule_host").groupBy("host").agg(F.collect_list("r").alias("candidates"))
    best = F.array_max(F.filter("candidates", lambda r: F.col("path").startswith(r["rule_path"])))
    # A host may hold a third of all pages: deal its rows to several tasks.
    salt = F.pmod(F.xxhash64(*urls.columns), F.lit(_SALTS)).alias("__salt")
    fitting = fitting.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SALTS - 1).cast("long"))).alias("__salt"))
    return (
        urls.select("*", salt)
        .join(fitting, ["host", "__salt"], "left")
        .withColumn("best", best)
        .select(*urls.columns, F.col("best.rule").alias("rule"), F.col("best.rule_action").alias("action"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict (allow or block).

    ``pages``: page_id, url; ``rules``: host, path, action (allow or block); ``links``: url,
    target.  Of equally long rules one that allows wins.  A null URL, or one without ``://``, has
    an empty host and path, fits no rule and is allowed.  Repeated rows are each judged.
    """
    # Stored first: filters on the links would otherwise repeat how they are read from the html.
    links = materialize(links)
    ends = links.select(_address(F.col("url")).alias("src"), _address(F.col("target")).alias("dst"))
    aliases = component_labels(ends)
    linked = links.select("url").unionByName(links.select(F.col("target").alias("url")))
    linked = linked.select(_address(F.col("url")).alias("id"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = _with_rule(linked.distinct(), rules).where(F.col("action").isNotNull())
    groups = ruled.join(aliases, "id").groupBy("component").agg(F.bool_or(F.col("action") == "allow").alias("allowed"))
    blocked = aliases.join(groups.where("NOT allowed"), "component").select(F.col("id").alias("address"), F.lit("block").alias("spread"))

    url = F.col("url")
    rows = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), _address(url).alias("address"))
    judged = _with_rule(rows, rules).join(materialize(blocked), "address", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("action", "spread", F.lit("allow")).alias("verdict"))
