"""Allow or block URLs using site rules and association rules mined from labelled URLs.

FP-growth finds the token sets that are frequent among blocked URLs. A set becomes a rule if it has
high confidence over all labelled URLs and no shorter rule subsumes it. Each rule is indexed by its
rarest token, so a URL is only compared with rules that it is likely to match.

FP-growth enumerates every subset of a frequent itemset. To limit that cost, tokens that cannot be
part of a longer rule are pruned first, and tokens that always co-occur are merged into one item.
Neither optimisation loses a rule of any length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.llm.expressions import lower_ascii, text_or_empty
from quoteyard.operators.grouping import repartition_across_cores
from quoteyard.operators.joins import skew_safe_lookup_join
from quoteyard.operators.reuse import materialize_compacted

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    host: str
    path: str
    blocked: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = F.concat(F.lit("."), host).endswith(
            lower_ascii(F.lit(f".{self.host}"))
        )
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds that a token set must meet to become a rule.

    It must occur in at least ``min_count`` blocked URLs and in at least the fraction ``min_support``
    of them. Of the labelled URLs containing it, at least the fraction ``min_confidence`` must be
    blocked.
    """

    min_support: float = 0.001
    min_count: int = 10
    min_confidence: float = 0.8


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract ``host``, ``path`` and ``query`` after the first ``://``; all empty if there is none."""
    host, path, query = (
        F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return {"host": lower_ascii(host), "path": path, "query": query}


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct lowercase tokens, prefixed with their URL part, e.g. ``host:casino``."""

    def tokenize_part(name: str, part: Column) -> Column:
        tokens = F.regexp_extract_all(F.lower(part), F.lit(_TOKEN_PATTERN), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{name}:"), token))

    return F.array_distinct(
        F.concat(*[tokenize_part(*part) for part in parse_url_parts(url).items()])
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules ``(anchor, items)`` whose items are a subset of its ``tokens``."""
    exploded = df.withColumn("anchor", F.explode("tokens"))
    has_all_items = F.size(F.array_except("items", "tokens")) == 0
    return skew_safe_lookup_join(exploded, rules, ["anchor"], "tokens", "inner").filter(
        has_all_items
    )


def _confidence() -> Column:
    return F.col("support") / (F.col("support") + F.col("allowed"))


def _find_frequent_tokens(occurrences: DataFrame, least: int) -> DataFrame:
    """Return ``(token, support, allowed, item)`` for tokens with a support of ``least`` or more.

    Tokens that occur in exactly the same URLs share an ``item`` id.
    """
    tokens = occurrences.groupBy("token").agg(
        F.count_if("blocked").alias("support"),
        F.count_if(~F.col("blocked")).alias("allowed"),
        F.bit_xor(F.xxhash64("url", "blocked")).alias("item"),
    )
    return materialize_compacted(tokens.filter(F.col("support") >= least))


def _find_confident_itemsets(
    baskets: DataFrame, tokens: DataFrame, least: int, config: RuleMiningConfig
) -> DataFrame:
    """Return frequent multi-item sets that meet ``min_confidence``, anchored on their rarest item."""
    blocked = repartition_across_cores(
        baskets.filter("blocked").select(F.col("tokens").alias("items"))
    )
    fp_growth = FPGrowth(minSupport=(least - 0.5) / max(blocked.count(), least))
    itemsets = fp_growth.fit(blocked).freqItemsets.filter(F.size("items") > 1)
    exploded = itemsets.selectExpr("items", "freq AS support", "explode(items) AS item")
    item_counts = tokens.select("item", "allowed").distinct()
    candidates = materialize_compacted(
        skew_safe_lookup_join(exploded, item_counts, ["item"], "items")
        .groupBy("items", "support")
        .agg(F.min_by("item", "allowed").alias("anchor"))
    )
    # Match each distinct basket once. The join has a high fan-out, so repartition even small inputs.
    allowed_baskets = repartition_across_cores(
        baskets.filter(~F.col("blocked")).groupBy("tokens").count()
    )
    false_positives = (
        _join_matching_rules(allowed_baskets, candidates)
        .groupBy("items")
        .agg(F.sum("count").alias("allowed"))
    )
    itemset_counts = candidates.join(false_positives, "items", "left").fillna(
        {"allowed": 0}
    )
    return materialize_compacted(
        itemset_counts.filter(_confidence() >= config.min_confidence)
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    subset_matches = _join_matching_rules(
        rules.select(F.col("items").alias("tokens")), rules
    )
    redundant = subset_matches.filter(F.size("items") < F.size("tokens")).selectExpr(
        "tokens AS items"
    )
    return rules.join(redundant, "items", "left_anti")


def _expand_items_to_tokens(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Expand each rule into the Cartesian product of its items' tokens, rarest first in ``tokens``."""
    item_tokens = tokens.groupBy("item").agg(
        F.max(F.col("support") + F.col("allowed")).alias("urls"),
        F.collect_list("token").alias("choices"),
    )
    exploded = rules.withColumn("item", F.explode("items"))
    rule_choices = (
        skew_safe_lookup_join(exploded, item_tokens, ["item"], "items")
        .groupBy("items", "support", "allowed")
        .agg(
            F.sort_array(F.collect_list(F.struct("urls", "choices")))["choices"].alias(
                "choices"
            )
        )
    )

    def extend_combinations(acc: Column, choices: Column) -> Column:
        def append_each_choice(prefix: Column) -> Column:
            return F.transform(choices, lambda token: F.array_append(prefix, token))

        return F.flatten(F.transform(acc, append_each_choice))

    initial_value = F.array(F.array()).cast("array<array<string>>")
    combination = F.explode(F.aggregate("choices", initial_value, extend_combinations))
    return rule_choices.select(combination.alias("tokens"), "support", "allowed")


def mine_block_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine rules ``(items, anchor, support, confidence)`` from rows ``(url, blocked)``.

    ``support`` counts the blocked URLs that contain all ``items``, and ``anchor`` is the rarest item.
    Rows with a null URL or label are ignored. Duplicate rows count once, and a URL with both labels
    counts once per label. The result is empty if there are too few blocked URLs.

    Long URLs are not truncated. The cost doubles with each token that is frequent among the same
    blocked URLs but cannot be merged with the other tokens; raise ``min_support`` to limit it.
    """
    examples = labelled_urls.select("url", "blocked").dropna().distinct()
    examples = materialize_compacted(
        examples.withColumn("tokens", tokenize_url(F.col("url")))
    )
    n_blocked, n_allowed = examples.selectExpr(
        "count_if(blocked)", "count_if(NOT blocked)"
    ).first()
    min_count = max(config.min_count, math.ceil(config.min_support * n_blocked), 1)
    occurrences = examples.select("url", "blocked", F.explode("tokens").alias("token"))
    tokens = _find_frequent_tokens(occurrences, min_count)

    # A single-token rule subsumes any longer rule containing it. A token found in every allowed URL
    # removes no false positives, so any rule has at least the same confidence without it.
    is_rule = _confidence() >= config.min_confidence
    rules = tokens.filter(is_rule).select(
        F.array("token").alias("tokens"), "support", "allowed"
    )
    candidate_tokens = tokens.filter(~is_rule & (F.col("allowed") < n_allowed))
    if not candidate_tokens.isEmpty():
        items = skew_safe_lookup_join(
            occurrences, candidate_tokens, ["token"], "url", "inner"
        )
        basket = F.sort_array(F.collect_set("item")).alias("tokens")
        baskets = materialize_compacted(items.groupBy("url", "blocked").agg(basket))
        multi_item_rules = _drop_redundant_rules(
            _find_confident_itemsets(baskets, candidate_tokens, min_count, config)
        )
        rules = rules.union(_expand_items_to_tokens(multi_item_rules, candidate_tokens))
    return rules.select(
        F.sort_array("tokens").alias("items"),
        F.col("tokens")[0].alias("anchor"),
        "support",
        _confidence().alias("confidence"),
    )


def _match_site_rule(
    host: Column, path: Column, site_rules: Sequence[SiteRule]
) -> Column:
    """Return the longest matching rule as ``(name, blocked)``, preferring block rules on ties."""
    result_type = "struct<name: string, blocked: boolean>"
    matches = [
        F.when(
            rule.fits(host, path),
            F.struct(F.lit(rule.name), F.lit(rule.blocked)).cast(result_type),
        )
        for rule in sorted(
            site_rules, key=lambda rule: (-len(rule.name), -rule.blocked)
        )
    ]
    return F.coalesce(*matches, F.lit(None).cast(result_type))


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path`` and a ``verdict`` for each row of ``pages``.

    The verdict is ``allow`` or ``block``. The longest matching site rule takes precedence and is
    reported in ``rule``. If none matches, a URL is blocked when it matches a rule from
    ``mine_block_rules``. ``mined_rule`` and ``confidence`` report the highest-confidence match,
    with ties broken by token sort order.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Long URLs are not
    truncated. Ids are passed through, duplicate rows get identical results, other columns are
    ignored, and empty input gives empty output.
    """
    pages = pages.select("page_id", "url")
    urls = (
        pages.select("url").distinct().withColumn("tokens", tokenize_url(F.col("url")))
    )
    best_rule = F.min_by(
        F.array_join("items", " "), F.struct(-F.col("confidence"), "items")
    )
    flagged = (
        _join_matching_rules(urls, mined_rules.select("anchor", "items", "confidence"))
        .groupBy("url")
        .agg(best_rule.alias("mined_rule"), F.max("confidence").alias("confidence"))
    )
    joined = skew_safe_lookup_join(pages, flagged, ["url"], "page_id").withColumns(
        parse_url_parts(F.col("url"))
    )
    joined = joined.withColumn(
        "site", _match_site_rule(F.col("host"), F.col("path"), site_rules)
    )
    is_blocked = F.coalesce("site.blocked", F.col("mined_rule").isNotNull())
    return joined.select(
        "page_id",
        "url",
        "host",
        "path",
        F.col("site.name").alias("rule"),
        F.when(is_blocked, "block").otherwise("allow").alias("verdict"),
        "mined_rule",
        "confidence",
    )
