"""URL parsing, tokenization, and allowlist/blocklist matching by host and path.

The *host* runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased.
The *path* runs from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from emberline.functions.sql import aggregate, with_computed_once
from emberline.llm.shuffles import is_broadcastable, skew_safe_join, settle

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
_LETTERS_PATTERN = r"[\\p{L}\\p{M}]+"


def with_url_parts(urls_df: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``query`` columns parsed from ``url``."""
    host, path, query = (
        f"regexp_extract(coalesce(url, ''), '{_URL_PARTS_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    return with_computed_once(urls_df, host=_ascii_lower(host), path=path, query=query)


def tokens() -> str:
    """Return a SQL expression for a parsed URL's distinct tokens: the full host, and each word prefixed by its part.

    Numbers are excluded because they identify individual pages rather than page categories.
    """
    word_exprs = (
        f"transform(regexp_extract_all(lower({part}), '{_LETTERS_PATTERN}', 0), word -> concat('{part}:', word))"
        for part in ("host", "path", "query")
    )
    return f"array_distinct(concat(IF(host = '', array(), array(concat('site:', host))), {', '.join(word_exprs)}))"


def match_listed_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each URL key (``place``) that has a match.

    A rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host or any subdomain whose
    ``path`` starts with the rule's path. Ties on length prefer blocking rules, then the first by name. A
    null rule path matches any path, and rules with a null host or an unknown verdict are ignored.

    Rule lists can be large, so equi-joins replace pairwise comparison. Each host suffix is joined to
    the path lengths of its rules, and then the path prefixes of those lengths are looked up.
    """
    valid_rules_df = rules_df.filter(
        f"host IS NOT NULL AND verdict IN ('{ALLOW}', '{BLOCK}')"
    ).selectExpr(
        f"{_ascii_lower('host')} AS domain", "coalesce(path, '') AS prefix", "verdict"
    )
    deduped_rules_df = settle(
        aggregate(
            valid_rules_df,
            ["domain", "prefix"],
            f"bool_or(verdict = '{BLOCK}') AS blocks",
        )
    )
    can_broadcast = is_broadcastable(deduped_rules_df)
    max_labels = deduped_rules_df.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()[0]

    suffixes_expr = f"transform(sequence(1, least(size(labels), {max_labels})), n -> array_join(slice(labels, -n, n), '.'))"
    domains_df = with_computed_once(urls_df, labels="split(host, '[.]')").selectExpr(
        "place", "path", f"explode({suffixes_expr}) AS domain"
    )
    prefix_lengths_df = aggregate(
        deduped_rules_df, ["domain"], "collect_set(length(prefix)) AS lengths"
    )
    join_keys_expr = "transform(filter(lengths, n -> n <= length(path)), n -> struct(domain, left(path, n) AS prefix))"
    url_keys_df = skew_safe_join(
        domains_df, prefix_lengths_df, "domain", "place", are_few=can_broadcast
    ).selectExpr("place", f"explode({join_keys_expr}) AS scope")
    keyed_rules_df = deduped_rules_df.selectExpr(
        "struct(domain, prefix) AS scope", "concat(domain, prefix) AS rule", "blocks"
    )
    matches_df = skew_safe_join(
        url_keys_df, keyed_rules_df, "scope", "place", are_few=can_broadcast
    )
    best_match_df = aggregate(
        matches_df,
        ["place"],
        "min(struct(-length(rule), NOT blocks AS allows, rule)) AS best",
    )
    return best_match_df.selectExpr(
        "place", "best.rule", f"IF(best.allows, '{ALLOW}', '{BLOCK}') AS verdict"
    )


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
