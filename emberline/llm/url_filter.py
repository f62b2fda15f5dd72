"""Filter URLs using association rules: token combinations that predict unwanted pages.

Spark's FP-growth generates candidate itemsets that are frequent among the unwanted URLs. URLs with too
many tokens for FP-growth are mined level-wise with Apriori (Agrawal and Srikant, 1994). Each candidate is
then counted over all labelled URLs and becomes a rule if it meets the support and confidence thresholds and
no proper subset performs as well (Liu, Hsu and Ma, "Integrating Classification and Association Rule Mining",
1998). An inverted index keys each rule by its rarest token, so a URL is only checked against likely matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from emberline.functions.sql import aggregate, double, union_all
from emberline.llm.shuffles import (
    is_broadcastable,
    skew_safe_join,
    settle,
    get_shuffle_partitions,
)
from emberline.llm.urls import ALLOW, BLOCK, match_listed_rules, tokens, with_url_parts

_URL_HASH_EXPR = "coalesce(unhex(sha2(url, 256)), X'') AS place"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds and size limits for association rule mining.

    Support is the number of unwanted URLs a rule matches, as a fraction of all labelled URLs.
    Confidence is the fraction of a rule's matches that are unwanted.

    FP-growth enumerates every subset of a frequent basket, so URLs with more than ``basket_tokens``
    frequent tokens are mined level-wise instead. That setting only affects performance.
    """

    min_support: float = 0.001
    min_urls: int = 10
    min_confidence: float = 0.6
    most_tokens: int = 3
    basket_tokens: int = 12

    def __post_init__(self) -> None:
        if not (
            0 < self.min_support <= 1
            and 0 < self.min_confidence <= 1
            and 0 < self.most_tokens <= self.basket_tokens
        ):
            raise ValueError(
                f"{self} needs shares between 0 and 1, and rules that fit in a basket"
            )


DEFAULT_MINING_CONFIG = MiningConfig()


def mine_rules(
    labelled_df: DataFrame, config: MiningConfig = DEFAULT_MINING_CONFIG
) -> DataFrame:
    """Mine blocking rules (``tokens``, ``support``, ``confidence``) from all rows of ``url`` and ``unwanted``.

    A rule's tokens are ordered rarest first. Duplicate rows each count, rows with a null label are skipped,
    and a null URL has no tokens. Other columns are ignored. The result is empty if no row is unwanted.
    """
    parsed_df = with_url_parts(
        labelled_df.where("unwanted IS NOT NULL").selectExpr(
            "url", "boolean(unwanted) AS unwanted"
        )
    )
    urls_df = settle(
        parsed_df.selectExpr(
            f"{tokens()} AS tokens",
            "unwanted",
            "monotonically_increasing_id() AS place",
        )
    )
    url_count = urls_df.count()
    min_count = max(1, config.min_urls, math.ceil(config.min_support * url_count))

    rule_stats_df = aggregate(
        _match_rules(urls_df, _find_candidate_itemsets(urls_df, min_count, config)),
        ["rule"],
        "count_if(unwanted) AS hits",
        "avg(int(unwanted)) AS confidence",
    ).where(f"hits >= {min_count} AND confidence >= {double(config.min_confidence)}")
    rules_df = settle(
        rule_stats_df.selectExpr(
            "rule.tokens", f"hits / {max(1, url_count)} AS support", "confidence"
        )
    )
    subset_expr = "filter(tokens, (token, at) -> getbit(choice, at) = 1) AS part"
    bitmasks_df = rules_df.selectExpr(
        "*", "explode(sequence(0L, shiftleft(1L, size(tokens)) - 2)) AS choice"
    )
    subrules_df = rules_df.selectExpr("tokens AS part", "confidence AS of_part")
    joined_df = skew_safe_join(
        bitmasks_df.selectExpr("*", subset_expr),
        subrules_df,
        "part",
        "tokens",
        are_few=is_broadcastable(rules_df),
    )
    redundant_df = joined_df.where("of_part >= confidence")
    return settle(rules_df.join(redundant_df.select("tokens"), "tokens", "left_anti"))


def classify_urls(
    pages_df: DataFrame, listed_rules_df: DataFrame, mined_rules_df: DataFrame
) -> DataFrame:
    """Return each row's ``page_id``, the ``host`` and ``path`` of its ``url``, its ``verdict`` and the matched rules.

    The longest matching ``rule`` in ``listed_rules_df`` takes precedence (see ``match_listed_rules``).
    If none matches, a URL is blocked when it contains all tokens of a rule in ``mined_rules_df``, and
    allowed otherwise. In either case, ``mined_rule`` and ``confidence`` describe the matching mined rule
    with the highest confidence. Ties are broken by fewest tokens, then by name.

    A null or empty URL has no tokens, and long URLs are not truncated. Null ids are preserved, duplicate
    rows get the same result, other columns are ignored, and empty input produces no rows.
    """
    return _with_verdicts(pages_df, listed_rules_df, mined_rules_df).selectExpr(
        "row.page_id", "* EXCEPT (row)"
    )


def drop_blocked(
    pages_df: DataFrame, listed_rules_df: DataFrame, mined_rules_df: DataFrame
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, with all of their original columns."""
    return (
        _with_verdicts(pages_df, listed_rules_df, mined_rules_df)
        .where(f"verdict = '{ALLOW}'")
        .select("row.*")
    )


def _with_verdicts(
    pages_df: DataFrame, listed_rules_df: DataFrame, mined_rules_df: DataFrame
) -> DataFrame:
    """Classify each distinct URL once, and join only the URLs that match a rule back to the input rows."""
    urls_df = settle(
        with_url_parts(pages_df.select("url").distinct()).selectExpr(
            _URL_HASH_EXPR, "* EXCEPT (url)"
        )
    )
    best_mined_df = aggregate(
        _match_rules(
            urls_df.selectExpr("place", f"{tokens()} AS tokens"), mined_rules_df
        ),
        ["place"],
        "min(struct(-rule.confidence AS doubt, size(rule.tokens), array_join(rule.tokens, ' & ') AS name)) AS best",
    ).selectExpr("place", "best.name AS mined_rule", "-best.doubt AS confidence")
    matches_df = union_all(
        [match_listed_rules(urls_df, listed_rules_df), best_mined_df]
    )
    url_matches_df = settle(
        aggregate(
            matches_df,
            ["place"],
            *(f"max({name}) AS {name}" for name in matches_df.columns[1:]),
        )
    )
    keyed_pages_df = with_url_parts(
        pages_df.selectExpr("url", _URL_HASH_EXPR, "struct(*) AS row")
    )
    return skew_safe_join(
        keyed_pages_df,
        url_matches_df,
        "place",
        "row.page_id",
        "left",
        is_broadcastable(url_matches_df),
    ).selectExpr(
        "row",
        "host",
        "path",
        "rule",
        f"coalesce(verdict, IF(mined_rule IS NULL, '{ALLOW}', '{BLOCK}')) AS verdict",
        "mined_rule",
        "confidence",
    )


def _find_candidate_itemsets(
    urls_df: DataFrame, min_count: int, config: MiningConfig
) -> DataFrame:
    """Return the ``tokens`` itemsets that occur in at least ``min_count`` unwanted URLs, rarest token first.

    A token that occurs only in unwanted URLs is never combined with others, since no longer rule could
    have higher confidence.
    """
    # Import lazily: MLlib loads pandas on the driver, which other jobs do not need.
    from pyspark.ml.fpm import FPGrowth

    postings_df = urls_df.selectExpr("place", "unwanted", "explode(tokens) AS token")
    token_counts_df = aggregate(
        postings_df, ["token"], "count(*) AS urls", "count_if(unwanted) AS hits"
    )
    frequent_df = settle(token_counts_df.where(f"hits >= {min_count}"))
    # Prefix each token with its URL count so that items sort rarest first.
    items_df = frequent_df.where("hits < urls").selectExpr(
        "token", "concat(lpad(hex(urls), 16, '0'), token) AS item"
    )
    url_items_df = skew_safe_join(
        postings_df.where("unwanted"),
        items_df,
        "token",
        "place",
        are_few=is_broadcastable(frequent_df),
    )
    grouped_df = aggregate(
        url_items_df, ["place"], "sort_array(collect_list(item)) AS items"
    )
    baskets_df = settle(
        grouped_df.selectExpr(
            "items", f"size(items) > {config.basket_tokens} AS is_long"
        )
    )
    short_count, long_count = baskets_df.selectExpr(
        "count_if(NOT is_long)", "count_if(is_long)"
    ).first()
    itemset_dfs = []
    if short_count >= min_count:
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / short_count,
            numPartitions=get_shuffle_partitions(urls_df),
        )
        itemsets_df = fp_growth.fit(baskets_df.where("NOT is_long")).freqItemsets
        itemset_dfs.append(
            itemsets_df.where(f"size(items) BETWEEN 2 AND {config.most_tokens}")
        )
    if long_count:
        itemset_dfs += _mine_long_baskets(baskets_df, min_count, config.most_tokens)
    token_dfs = (
        df.selectExpr(
            "transform(sort_array(items), item -> substring(item, 17)) AS tokens"
        )
        for df in itemset_dfs
    )
    return settle(
        union_all(
            [frequent_df.selectExpr("array(token) AS tokens"), *token_dfs]
        ).distinct()
    )


def _mine_long_baskets(
    baskets_df: DataFrame, min_count: int, max_items: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets (``items``) of each size from 2 to ``max_items``, using Apriori.

    An itemset must occur in at least one long basket and in at least ``min_count`` baskets of any length.
    Each basket generates candidates only by joining two frequent itemsets that differ in their last item.
    """
    distinct_df = aggregate(baskets_df, ["items", "is_long"], "count(*) AS copies")
    basket_expr = (
        "struct(monotonically_increasing_id() AS id, is_long, copies) AS basket"
    )
    prefixes_df = settle(
        distinct_df.selectExpr(
            basket_expr, "slice(items, 1, 0) AS stem", "items AS endings"
        )
    )
    for _ in range(1, max_items):
        candidates_df = (
            prefixes_df.selectExpr("*", "posexplode(endings) AS (at, item)")
            .selectExpr(
                "basket",
                "stem",
                "item",
                "explode(slice(endings, at + 2, size(endings))) AS ending",
            )
            .selectExpr("basket", "concat(stem, array(item)) AS stem", "ending")
            .selectExpr("*", "concat(stem, array(ending)) AS items")
        )
        support_df = aggregate(
            candidates_df,
            ["items"],
            f"sum(basket.copies) >= {min_count} AND bool_or(basket.is_long) AS is_kept",
        )
        frequent_df = settle(support_df.where("is_kept").select("items"))
        yield frequent_df
        pruned_df = skew_safe_join(
            candidates_df,
            frequent_df,
            "items",
            "basket.id",
            are_few=is_broadcastable(frequent_df),
        )
        prefixes_df = aggregate(
            pruned_df, ["basket", "stem"], "sort_array(collect_list(ending)) AS endings"
        )


def _match_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each URL to every ``rule`` whose tokens are a subset of its ``tokens``. Hot keys are spread by ``place``."""
    index_df = rules_df.selectExpr("get(tokens, 0) AS token", "struct(*) AS rule")
    url_tokens_df = urls_df.selectExpr("*", "explode(tokens) AS token")
    candidates_df = skew_safe_join(
        url_tokens_df, index_df, "token", "place", are_few=is_broadcastable(rules_df)
    )
    return candidates_df.where("size(array_except(rule.tokens, tokens)) = 0").drop(
        "token"
    )
