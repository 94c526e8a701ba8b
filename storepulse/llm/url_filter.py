"""Allow and block rules for URLs, carried over to aliases of the judged pages.

A page can be reached by several URLs: redirects, canonical links and spellings that servers treat alike. Such
URLs form connected components. A URL that no rule fits takes the verdict of its aliases: allow if any of them
is explicitly allowed, else block if any is blocked, else allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from storepulse.llm.components import connected_components
from storepulse.llm.tables import ascii_lower, land


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, verdict`` for each distinct ``host, path`` that a rule fits; the longest rule wins.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains of it, where the
    path starts with the rule's. Of equally long rules allow beats block.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = urls.select("host", "path").distinct().withColumn("rule_host", F.explode(suffixes))
    known = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    fitting = asked.join(known, "rule_host").where(F.startswith("path", "rule_path"))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule), F.col("verdict") == "allow", rule.alias("rule"), F.col("verdict")))
    return fitting.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def canonical_form(url: Column) -> Column:
    """The spelling that servers commonly redirect to.

    Without scheme, fragment, ``www.`` or ``m.``, tracking parameters, ``.html`` and closing slash.
    """
    bare = F.regexp_replace(F.regexp_replace(url, r"(?s)^.*?://(?:www\.|m\.)?", ""), r"(?s)#.*$", "")
    clean = F.regexp_replace(bare, r"(?<=[?&])(?:utm_[^=&]*|ref)=[^&]*&?", "")
    return F.regexp_replace(clean, r"(?:\.html?|/)?[?&]*$", "")


def page_links(pages: DataFrame) -> DataFrame:
    """Links ``a, b`` from each page's URL to its canonical link, its refresh target and its canonical form.

    URLs without ``://`` have no links. Relative targets are read against the page's URL.
    """
    tag = F.regexp_extract_all("html", F.lit(r"(?i)(<(?:link|meta)\b[^>]*>)"), F.lit(1))
    told = F.filter(tag, lambda x: x.rlike(r"(?i)rel\s*=\s*[\"']?canonical|http-equiv\s*=\s*[\"']?refresh"))
    target = F.transform(told, lambda x: F.regexp_extract(x, r"""(?i)(?:href\s*=\s*["']?|url\s*=\s*["']?)([^"'>\s]+)""", 1))
    root = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)

    def absolute(x: Column) -> Column:
        return (F.when(x.contains("://"), x)
                .when(x.startswith("//"), F.concat(F.lit("http:"), x))
                .when(x.startswith("/"), F.concat(root, x))
                .otherwise(F.concat(F.regexp_extract("url", r"(?s)^(.*?://[^?#]*/|.*?://[^/?#]*)", 1), x)))

    urls = pages.where("url LIKE '%://%'")
    told_links = urls.where(F.size(told) > 0).select(F.col("url").alias("a"), F.explode(target).alias("x"), "url").where(
        "x != ''").select("a", absolute(F.col("x")).alias("b"))
    forms = urls.select(F.col("url").alias("a"), F.concat(F.lit("http://"), canonical_form(F.col("url"))).alias("b"))
    return told_links.union(forms).union(told_links.select(
        F.col("b").alias("a"), F.concat(F.lit("http://"), canonical_form(F.col("b"))))).distinct()


def alias_verdicts(links: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, alias_verdict`` for every URL in ``links`` whose component holds one that a rule fits."""
    members = land(connected_components(links), "aliases").withColumns(
        {"host": url_host(F.col("node")), "path": url_path(F.col("node"))})
    judged = members.join(match_rules(members, rules), ["host", "path"])
    groups = land(judged.groupBy("component").agg(F.min("verdict").alias("alias_verdict")), "alias_groups")
    return members.join(groups, "component").select(F.col("node").alias("url"), "alias_verdict")


def filter_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``redirects``, if given, adds links ``a, b`` seen by a
    crawler. A URL that is null or has no ``://`` has an empty host and path, and is allowed unless a rule fits that.
    """
    links = page_links(pages)
    aliases = land(alias_verdicts(links if redirects is None else links.union(redirects.select("a", "b")), rules),
                   "alias_verdicts")
    named = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    decided = land(match_rules(named, rules), "rule_matches")
    return named.join(decided, ["host", "path"], "left").join(aliases, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "alias_verdict", F.lit("allow")).alias("verdict"))
