"""Allow and block pages by URL rules that also reach a page's other addresses.

Redirects and canonical links say that two URLs are one page, and so do URLs
that differ only in what does not change the page.  Their connected components
carry a block decision from one address to the others, unless one of them is
allowed explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.llm.components import connected_components
from premiumlake.sources.tables import checkpoint_dir

#: (verdict, host, path): a rule holds for the host and its subdomains where the path starts so.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

_UPPER = "".join(chr(c) for c in range(ord("A"), ord("Z") + 1))
#: A whole tag; a quoted value may hold ``>``.
_TAG = r"""(?i)<(?:link|meta|base)(?=[\s/])(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+>"""
_ATTRIBUTE = r"""[^\s=>"'/]+\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]+)"""
#: The address in a refresh, after the seconds to wait.
_REFRESH = r"""(?i)^\s*+[\d.]++\s*+[;,]?\s*+(?:url\s*=\s*)?["']?([^"'\s]+)"""
#: Query parameters that only tell where a visitor came from.
_TRACKING = r"(?i)^(?:utm_[^=]*|gclid|gbraid|wbraid|dclid|fbclid|msclkid|yclid|igshid|mc_[ce]id)(?:=|$)"


def url_part(url: Column, part: int) -> Column:
    """The host (1) or path (2) of a URL; empty if it is null or has no ``://``."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))
    return F.translate(found, _UPPER, _UPPER.lower()) if part == 1 else found


def page_address(url: Column) -> Column:
    """The address that a web page's URLs share.

    They may differ in scheme, case of the host, ``www.`` or ``m.`` before it,
    fragment and tracking parameters.  Other URLs are returned as they are.
    """
    host = F.regexp_replace(url_part(url, 1), r"^(?:www\.)?(?:m\.)?(?=[^.]+\.)", "")
    path = F.when(url_part(url, 2) == "", "/").otherwise(url_part(url, 2))
    asked = F.filter(F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&"), lambda x: (x != "") & ~x.rlike(_TRACKING))
    query = F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(asked, "&"))).otherwise("")
    return F.when(url.rlike("(?i)^https?://"), F.concat(F.lit("http://"), host, path, query)).otherwise(url)


def _attribute(tag: Column, name: str) -> Column:
    """The value of a tag's attribute; null if it has none of this name."""
    named = F.filter(F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), F.lit(0)), lambda x: x.rlike(rf"(?i)^{name}\s*="))
    value = F.regexp_replace(F.get(named, 0), r"""^[^=]*=\s*["']?\s*|\s*["']?$""", "")
    return F.regexp_replace(value, "&(?:amp|#38|#x26);", "&")


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    def take(done: Column, step: Column) -> Column:
        return (F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
                .when(step == ".", done).otherwise(F.array_append(done, step)))

    steps = F.split(F.regexp_replace(path, r"/\.\.?$", "$0/"), "/")
    return F.when(path.contains("/."), F.array_join(F.aggregate(steps, F.array().cast("array<string>"), take), "/")).otherwise(path)


def full_address(address: Column, base: Column) -> Column:
    """``address`` as a whole URL; what it leaves out is taken from the URL ``base``."""
    def start(pattern: str) -> Column:
        return F.regexp_extract(base, pattern, 0)

    site = r"^[^:/?#]+://[^/?#]*"
    folder = F.when(start(site + "/") == "", F.concat(start(site), F.lit("/"))).otherwise(start(site + "[^?#]*/"))
    whole = (F.when(address.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), address)
             .when(address.startswith("//"), F.concat(start("^[^:/?#]+:"), address))
             .when(address.startswith("/"), F.concat(start(site), address))
             .when(address.startswith("?"), F.concat(start("^[^?#]*"), address))
             .when(address.startswith("#"), F.concat(start("^[^#]*"), address))
             .otherwise(F.concat(folder, address)))
    return F.concat(F.regexp_extract(whole, site, 0), _without_dots(F.regexp_extract(whole, site + "([^?#]*)", 1)),
                    F.regexp_extract(whole, r"(?s)^[^?#]*(.*)", 1))


def page_links(pages: DataFrame) -> DataFrame:
    """``a`` and ``b``: each page's url and the whole address that a canonical link or refresh names."""
    tag = F.col("tag")
    canonical = tag.rlike("(?i)^<link") & F.array_contains(F.split(F.lower(_attribute(tag, "rel")), r"\s+"), "canonical")
    refresh = tag.rlike("(?i)^<meta") & (F.lower(_attribute(tag, "http-equiv")) == "refresh")
    named = F.when(canonical, _attribute(tag, "href")).when(refresh, F.regexp_extract(_attribute(tag, "content"), _REFRESH, 1))
    base = _attribute(F.get(F.filter("tags", lambda x: x.rlike("(?i)^<base")), 0), "href")
    return (pages.select("url", F.regexp_extract_all("html", F.lit(_TAG), F.lit(0)).alias("tags"))
            .select("url", base.alias("base"), F.explode("tags").alias("tag"))
            .select("url", "base", named.alias("named")).where("named <> ''")
            .withColumn("base", F.coalesce(full_address(F.col("base"), F.col("url")), "url"))
            .select(F.col("url").alias("a"), full_address(F.col("named"), F.col("base")).alias("b")).where("b like '%://%'"))


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """Rules as a table with the columns ``verdict``, ``rule_host`` and ``rule_path``."""
    return spark.range(1).select(F.inline(F.array(*(F.struct(
        F.lit(v).alias("verdict"), F.lit(h).alias("rule_host"), F.lit(p).alias("rule_path")) for v, h, p in rules))))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``verdict`` of the longest rule that fits each url; allow wins between equals."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = (urls.select("url", url_part(F.col("url"), 1).alias("host"), url_part(F.col("url"), 2).alias("path"))
            .select("url", "path", F.explode(domains).alias("rule_host"))
            .join(rules, "rule_host").where(F.startswith("path", "rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allow"), rule.alias("rule"),
                          "verdict"))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    The longest rule that fits a page's url decides.  Without one, the page is
    blocked if any address linked to it (``links``: ``a``, ``b``, or URLs with
    the same ``page_address``, directly or through others) is blocked and none
    is allowed by a rule; else it is allowed.  A null url fits no rule and is
    allowed; repeated rows stay.
    """
    checkpoint_dir(pages.sparkSession)
    links = links.checkpoint()
    ends = links.select(F.explode(F.array("a", "b")).alias("url"))
    urls = pages.select("url").union(ends).where("url is not null").distinct().checkpoint()
    direct = matching_rules(urls, rules).checkpoint()
    variants = urls.select(F.col("url").alias("a"), page_address(F.col("url")).alias("b")).where("a <> b")
    groups = connected_components(links.union(variants))
    shared = (groups.join(direct, groups["node"] == direct["url"]).groupBy("component")
              .agg(F.min("verdict").alias("shared")))  # "allow" comes before "block"
    alias = groups.join(shared, "component").select(F.col("node").alias("url"), "shared")
    known = (direct.join(alias, "url", "full"))
    return pages.join(known, "url", "left").select(
        "page_id", "url", url_part(F.col("url"), 1).alias("host"), url_part(F.col("url"), 2).alias("path"), "rule",
        F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge all pages by RULES, their declared links and the variants of their URLs."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return judge_pages(pages, page_links(pages), rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
