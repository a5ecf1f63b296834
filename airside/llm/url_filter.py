"""Apply allow and block rules to URLs, and propagate the verdicts to their aliases.

URLs connected by redirects or canonical links, transitively and in either direction, are treated
as one resource. These alias groups are connected components, computed using only joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm.text import lower_ascii
from airside.llm.urls import normalize_url, extract_aliases, extract_host, extract_path
from airside.operators.components import connected_components
from airside.operators.lookup import lookup_join
from airside.sources.storage import checkpoint_to_shared_folder

ALLOW, BLOCK = "allow", "block"


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add or replace each page's ``host``, ``path``, ``rule``, ``alias_rule`` and ``verdict``.

    ``rules`` has ``action``, ``host`` and ``path``. A rule matches its host and all subdomains by
    path prefix. The longest match takes precedence, and allow wins ties. Rules without a host or
    a known action are ignored, and a null path is treated as empty.

    A page with no matching rule inherits its alias group's ``alias_rule``, where an explicit allow
    overrides any block, and is allowed by default. Aliases come from ``html`` and from crawl log
    ``redirects`` (``url``, ``target``); they need not appear in ``pages``. A URL that is null or
    has no ``://`` has an empty host and path and no aliases.
    """
    links = extract_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    alias_groups = checkpoint_to_shared_folder(_group_url_aliases(pages, links))
    url_rules = checkpoint_to_shared_folder(
        alias_groups.join(_match_rules(alias_groups, rules), "address", "left")
    )

    # "allow" sorts before "block", so it takes precedence.
    top_rule = F.min(F.struct("action", "rule")).alias("inherited")
    group_rules = checkpoint_to_shared_folder(
        url_rules.dropna(subset="rule").groupBy("class").agg(top_rule)
    )
    verdicts = lookup_join(url_rules, group_rules, ["class"], "inner").select(
        "address",
        "rule",
        F.when(F.isnull("rule"), F.col("inherited.rule")).alias("alias_rule"),
        F.coalesce("action", "inherited.action").alias("verdict"),
    )

    keyed_pages = pages.select(
        normalize_url("url").alias("address"), F.struct("*").alias("row")
    )
    classified = lookup_join(
        keyed_pages, checkpoint_to_shared_folder(verdicts), ["address"]
    ).fillna(ALLOW, "verdict")
    row = (
        F.col("row")
        .withField("host", extract_host("address"))
        .withField("path", extract_path("address"))
    )
    for name in ("rule", "alias_rule", "verdict"):
        row = row.withField(name, F.col(name))
    return classified.select(row.alias("row")).select("row.*")


def _group_url_aliases(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Map each page or linked ``address`` to ``class``, the smallest address in its alias group."""
    edges = checkpoint_to_shared_folder(
        links.select(*[normalize_url(name).alias(name) for name in links.columns])
    )
    components = connected_components(
        edges.filter((extract_host("url") != "") & (extract_host("target") != ""))
    )
    nodes = pages.select(normalize_url("url").alias("node")).union(
        components.select("root")
    )
    grouped = components.union(nodes.select("node", "node")).groupBy(
        F.col("node").alias("address")
    )
    return grouped.agg(F.min("root").alias("class"))


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching ``rule`` and its ``action`` for each address that has a match.

    Uses two equi-joins, however many rules a host has: the first finds the rule path lengths for
    each host suffix, and the second looks up the path prefixes of those lengths.
    """
    rules = rules.filter(F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != ""))
    suffix = lower_ascii(F.col("host"))
    prefix = F.coalesce("path", F.lit(""))
    rules = rules.groupBy(suffix.alias("suffix"), prefix.alias("prefix"))
    rules = checkpoint_to_shared_folder(rules.agg(F.min("action").alias("action")))
    prefix_lengths = checkpoint_to_shared_folder(
        rules.select("suffix", F.length("prefix").alias("length")).distinct()
    )
    max_host_labels = rules.agg(F.max(F.size(F.split("suffix", r"\.")))).head()[0] or 1

    parsed_urls = addresses.withColumns(
        {"host": extract_host("address"), "path": extract_path("address")}
    )
    suffixes = [F.substring_index("host", ".", -i - 1) for i in range(max_host_labels)]
    candidates = parsed_urls.withColumn(
        "suffix", F.explode(F.array_distinct(F.array(*suffixes)))
    )
    candidates = lookup_join(candidates, prefix_lengths, ["suffix"], "inner")
    candidates = candidates.withColumn("prefix", F.left("path", "length"))
    matches = lookup_join(candidates, rules, ["suffix", "prefix"], "inner")
    rule = F.concat("suffix", "prefix")
    best_match = F.min(F.struct(-F.length(rule), "action", rule.alias("rule"))).alias(
        "best"
    )
    return (
        matches.groupBy("address")
        .agg(best_match)
        .select("address", "best.rule", "best.action")
    )
