"""URL allowlist and blocklist rules, propagated across aliases so that an alias cannot bypass a block."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.components import connected_components
from earshot.llm.tables import ascii_lower, evaluate_once, text_or_empty
from earshot.operators.frames import (
    select_constants,
    explode_structs,
    named_struct,
    stack,
)
from earshot.operators.lanes import salted_lookup, with_group_aggregates
from earshot.sources.scratch import staged

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments and scripts so that tags inside them are skipped.
_LINK_AND_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,\s]url\s*=\s*["']?([^"'\s]+)"""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(action, host, path)`` tuples."""
    records = [
        named_struct(action=action, host=host, path=path)
        for action, host, path in rules
    ]
    if not records:
        return spark.createDataFrame([], "action string, host string, path string")
    return select_constants(spark, explode_structs(*records))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's id, ``url, host, path, rule, verdict, reason`` and ``alias_group``.

    ``rules`` has ``action`` (``allow`` or ``block``), ``host`` and ``path``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, with ties
    resolved in favour of ``allow``.

    URLs are aliases if they differ only in scheme or fragment, or are connected by any chain of canonical
    links, meta refresh tags and ``redirects``, a table of source and target URLs. A direct rule match always
    takes precedence. A page without one is blocked if any alias is blocked, even one that was never fetched,
    unless another alias is explicitly allowed. ``reason`` is ``rule``, ``allowed alias``, ``blocked alias`` or
    ``default``. Pages are allowed by default.

    A null URL, or one without ``://``, has an empty host and path and no aliases. Null HTML has no links.
    Rules with a null host or an unknown action are ignored, and a null rule path matches every path.
    Returns one row per input page row, including duplicates. Other columns are ignored.
    """
    url = F.col(url_column)
    parsed_pages = staged(
        pages.select(
            F.col(id_column).alias("id"),
            url.alias("url"),
            extract_aliases(url, text_or_empty(html_column)).alias("targets"),
        )
    )
    links = parsed_pages.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        redirect_links = redirects.toDF("url", "target")
        links = links.union(
            redirect_links.select("url", resolve_url(F.col("url"), F.col("target")))
        )

    all_urls = stack(
        [
            parsed_pages.select("url"),
            links.select(F.explode(F.array("url", "target")).alias("url")),
        ]
    )
    urls_with_rules = _with_best_rule(
        all_urls.filter(F.col("url").contains("://")), rules
    )
    roots = connected_components(
        links.select(_normalize_url(F.col("url")), _normalize_url(F.col("target")))
    )
    verdicts = _with_verdict(urls_with_rules, roots)
    return salted_lookup(parsed_pages.drop("targets"), verdicts, "url", "id").select(
        F.col("id").alias(id_column),
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
        F.coalesce("reason", F.lit("default")).alias("reason"),
        "alias_group",
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return _extract_url_part(url, 2)


def extract_aliases(url: Column, html: Column) -> Column:
    """Extract absolute URLs from a page's canonical links and meta refresh tags."""
    tags = F.regexp_extract_all(html, F.lit(_LINK_AND_META_PATTERN), 1)
    targets = F.transform(
        tags,
        lambda tag: F.concat(
            F.regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            F.regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        ),
    )
    return F.transform(
        F.array_distinct(F.array_remove(targets, "")),
        lambda target: resolve_url(url, F.replace(target, F.lit("&amp;"), F.lit("&"))),
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to get an absolute URL."""
    scheme = F.substring_index(base, "://", 1)
    origin = F.concat(scheme, F.lit("://"), _extract_url_part(base, 1))
    base_dir = F.coalesce(
        F.regexp_substr(extract_path(base), F.lit("(?s)^.*/")), F.lit("/")
    )
    link_path, query_and_fragment = (
        F.regexp_extract(link, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    full_path = F.when(link.startswith("/"), link_path).otherwise(
        F.concat(base_dir, link_path)
    )
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
        .when(link.startswith("?"), F.concat(origin, extract_path(base), link))
        .when(link_path == "", base)
        .otherwise(
            F.concat(origin, _remove_dot_segments(full_path), query_and_fragment)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit(2)), "/"
    )
    return F.aggregate(segments, F.lit(""), apply_segment)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _normalize_url(url: Column) -> Column:
    """Return the URL without its scheme and fragment, or null if it has no host."""
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.nullif(extract_host(url), F.lit("")), path, _extract_url_part(url, 3)
    )


def _with_best_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per distinct ``url`` with its highest-priority matching ``rule`` and ``action``, if any."""
    valid_rules = rules.filter(F.col("action").isin(ALLOW, BLOCK)).select(
        "action",
        ascii_lower(F.col("host")).alias("domain"),
        text_or_empty("path").alias("prefix"),
    )
    max_labels = (
        valid_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    depths = F.sequence(F.lit(1), F.lit(max_labels))
    domains = evaluate_once(
        extract_host(F.col("url")),
        lambda host: F.transform(
            depths,
            lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
        ),
    )
    candidates = urls.withColumn("path", extract_path(F.col("url"))).withColumn(
        "suffix", F.explode(F.array_distinct(domains))
    )
    join_condition = (F.col("suffix") == F.col("domain")) & F.col("path").startswith(
        F.col("prefix")
    )
    rule = F.concat("domain", "prefix")
    priority = named_struct(
        length=F.length(rule),
        allows=F.col("action") == ALLOW,
        rule=rule,
        action=F.col("action"),
    )
    best_matches = (
        candidates.join(valid_rules, join_condition, "left")
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
    )
    return best_matches.select("url", "best.rule", "best.action")


def _with_verdict(urls_with_rules: DataFrame, roots: DataFrame) -> DataFrame:
    """Propagate allow and block decisions within each alias group."""
    with_roots = salted_lookup(
        staged(urls_with_rules.withColumn("node", _normalize_url(F.col("url")))),
        roots,
        "node",
        "url",
    )
    grouped = with_group_aggregates(
        with_roots.withColumn("alias_group", F.coalesce("root", "node")),
        "alias_group",
        "url",
        allowed=F.bool_or(F.col("action") == ALLOW),
        blocked=F.bool_or(F.col("action") == BLOCK),
    )
    decision = (
        F.when(
            F.col("action").isNotNull(),
            named_struct(verdict=F.col("action"), reason="rule"),
        )
        .when(F.col("allowed"), named_struct(verdict=ALLOW, reason="allowed alias"))
        .when(F.col("blocked"), named_struct(verdict=BLOCK, reason="blocked alias"))
    )
    return grouped.withColumn("decision", decision).select(
        "url", "rule", "alias_group", "decision.*"
    )
