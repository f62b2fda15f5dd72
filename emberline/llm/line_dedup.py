"""Remove exact and near-duplicate lines across a corpus, using only DataFrame operations.

Lines are split on ``\\n`` and trimmed before comparison. Two lines are linked if their character shingle
sets meet the similarity threshold; a line shorter than a shingle counts as one shingle. MinHash LSH
generates candidates, exact Jaccard similarity verifies them, and one line is kept per connected
component. Lines and shingles are identified by 63-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from emberline.functions.sql import aggregate, with_computed_once, text, union_all
from emberline.llm.block_jaccard import links_of_visitors, similar_in_blocks
from emberline.llm.documents import with_doc_key, packed
from emberline.llm.line_pairs import find_similar_pairs, with_pair_ids
from emberline.llm.line_signatures import banded_signatures, explode_shingles
from emberline.llm.neighbourhoods import cluster_by_postings, filter_shared_postings
from emberline.llm.shuffles import (
    broadcast_if_small,
    is_broadcastable,
    skew_safe_join,
    bloom_prefilter,
    settle,
    get_shuffle_partitions,
)
from emberline.runtime import default_setting

BLOCK_LINES = 24
# A comparison task holds one entry per shingle, which takes about 200 bytes of memory per character.
CHARS_PER_TASK = 1 << 20
# Log2 of the per-task capacity of Spark's fast aggregation hash map. The default of 16 is too small for a task's lines.
_FAST_HASH_MAP_CAPACITY_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
# Input splits of the default 128 MB contain more lines than even the enlarged map can hold.
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
# After the signature stage few keys repeat within a task, so the fast map only wastes a memory page per aggregation.
_TWO_LEVEL_MAP_CONF = "spark.sql.codegen.aggregate.map.twolevel.enabled"
_LINES_SQL = r"split(text, '\n', -1)"
_WHITESPACE = text(" \t\v\f\r")


@dataclass(frozen=True)
class LineSimilarityConfig:
    """MinHash LSH settings. Lines that match in all rows of a band are linked if their Jaccard similarity reaches ``percent``.

    The default bands give over 99% recall for pairs right at the threshold, and higher recall for more similar pairs.
    """

    shingle_chars: int = 7
    percent: int = 80
    bands: int = 12
    rows_per_band: int = 4


DEFAULT_LINE_SIMILARITY_CONFIG = LineSimilarityConfig()


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarityConfig = DEFAULT_LINE_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, the zero-based indices ``removed_lines`` and the deduplicated ``text`` for each row.

    Each duplicate group keeps its first occurrence in the document with the smallest id. Null ids sort
    last, and ties are broken by a hash of the text. Blank lines are always kept, and a null text stays
    null with zero lines. Rows with the same id and text count as one document and get the same result.
    Long texts and lines are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return _remove_duplicate_lines(docs, similarity).selectExpr(
        "doc.id AS doc_id", "n_lines", "removed_lines", "remaining AS text"
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarityConfig = DEFAULT_LINE_SIMILARITY_CONFIG
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, preserving all input columns. Rows that become blank are dropped."""
    keep_condition = (
        rf"size(removed_lines) = 0 OR btrim(remaining, {_WHITESPACE} || '\n') != ''"
    )
    deduped_df = _remove_duplicate_lines(docs, similarity).filter(keep_condition)
    return deduped_df.select(
        col("row").withField("text", col("remaining")).alias("row")
    ).select("row.*")


def _remove_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    spark = docs.sparkSession
    with default_setting(spark, _MAX_PARTITION_BYTES_CONF, "16m"):
        lines = _explode_lines(docs)
        with default_setting(spark, _FAST_HASH_MAP_CAPACITY_CONF, "18"):
            signatures = banded_signatures(
                lines,
                similarity.shingle_chars,
                similarity.bands,
                similarity.rows_per_band,
            )
        with default_setting(spark, _TWO_LEVEL_MAP_CONF, "false"):
            removals = settle(_find_lines_to_remove(lines, signatures, similarity))
    docs_with_removals = (
        packed(docs)
        .drop("text")
        .join(removals, "doc", "left")
        .selectExpr("*", "coalesce(row.text, '') AS text")
    )
    docs_with_lines = with_computed_once(
        docs_with_removals, lines=_LINES_SQL, removed_lines="coalesce(places, array())"
    )
    remaining_text_expr = r"array_join(transform(array_except(sequence(0, size(lines) - 1), places), place -> lines[place]), '\n')"
    line_count_expr = "bigint(IF(text = '', 0, size(lines)))"
    return with_computed_once(
        docs_with_lines,
        n_lines=line_count_expr,
        remaining=f"IF(places IS NULL, row.text, {remaining_text_expr})",
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return each trimmed, non-blank ``line`` with its ``doc``, its index as ``place`` and its hash as ``node``."""
    exploded_df = with_doc_key(docs).selectExpr(
        "doc", f"posexplode({_LINES_SQL}) AS (place, raw)"
    )
    # Trimming scans the whole line, so skip it when the first and last bytes cannot be whitespace.
    is_trimmed = "ascii(raw) > 32 AND substring(binary(raw), -1) > X'20'"
    trimmed_df = with_computed_once(
        exploded_df, line=f"IF({is_trimmed}, raw, btrim(raw, {_WHITESPACE}))"
    ).filter("line != ''")
    return trimmed_df.selectExpr(
        "doc", "place", "line", "shiftrightunsigned(xxhash64(line), 1) AS node"
    )


def _find_lines_to_remove(
    lines: DataFrame, signatures: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return each ``doc`` that has lines to remove, with their indices as ``places``."""
    postings = filter_shared_postings(
        signatures.selectExpr("node", "explode(bands) AS bucket")
    )
    postings = settle(postings.coalesce(get_shuffle_partitions(lines)))
    # Later stages need only exact duplicates and lines that share a band, and need the text only for the latter.
    candidate_rows = union_all([postings, signatures.filter("repeats").select("node")])
    postings_hash_expr = "IF(max(size) = 2, bit_xor(bucket), NULL) AS lists"
    candidates = settle(
        aggregate(
            candidate_rows,
            ["node"],
            "count(size) > 0 AS shares_band",
            postings_hash_expr,
        )
    )
    if not (can_broadcast := is_broadcastable(candidates)):
        lines = bloom_prefilter(lines, candidates, "node", candidates.count())
    candidate_lines = skew_safe_join(
        lines, candidates, "node", "doc, place", are_few=can_broadcast
    )
    candidate_lines = settle(
        candidate_lines.selectExpr(
            "doc", "place", "node", "IF(shares_band, line, NULL) AS line", "lists"
        )
    )

    distinct_lines = (
        candidate_lines.filter("line IS NOT NULL")
        .select("node", "line", "lists")
        .dropDuplicates(["node"])
    )
    components = _cluster_lines(
        settle(with_pair_ids(distinct_lines)), postings, similarity
    )

    clustered_lines = skew_safe_join(
        candidate_lines.drop("line", "lists"),
        components,
        "node",
        "doc, place",
        "left",
        is_broadcastable(components),
    )
    occurrences = clustered_lines.selectExpr(
        "doc", "place", "coalesce(component, node) AS group"
    )
    sort_key_expr = (
        "named_struct('is_last', doc.id IS NULL, 'doc', doc, 'place', place)"
    )
    first_occurrences = aggregate(
        occurrences, ["group"], f"min({sort_key_expr}) AS first"
    )
    positions_df = union_all(
        [
            candidate_lines.select("doc", "place"),
            first_occurrences.selectExpr("first.doc", "first.place AS kept"),
        ]
    )
    removed_indices_expr = (
        "sort_array(array_except(collect_set(place), collect_set(kept))) AS places"
    )
    return aggregate(positions_df, ["doc"], removed_indices_expr).filter(
        "size(places) > 0"
    )


def _cluster_lines(
    distinct_lines: DataFrame, postings: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for every linked line. Only lines with no ``pair`` are compared in blocks."""

    def to_shingles(df: DataFrame) -> DataFrame:
        return explode_shingles(df, similarity.shingle_chars)

    char_counts = distinct_lines.selectExpr(
        *(
            f"sum(length(line)) FILTER (WHERE pair IS {null_check})"
            for null_check in ("NULL", "NOT NULL")
        )
    )
    block_tasks, pair_tasks = (
        1 + (char_count or 0) // CHARS_PER_TASK for char_count in char_counts.first()
    )
    paired_df = distinct_lines.filter("pair IS NOT NULL")
    unpaired_df = distinct_lines.filter("pair IS NULL").drop("pair")
    pair_components = settle(
        find_similar_pairs(
            paired_df, similarity.shingle_chars, similarity.percent, pair_tasks
        )
    )

    postings = settle(
        postings.join(broadcast_if_small(paired_df.select("node")), "node", "left_anti")
    )
    find_links, find_visitor_links = (
        partial(
            link_fn,
            values=unpaired_df,
            elements=to_shingles,
            percent=similarity.percent,
            tasks=block_tasks,
        )
        for link_fn in (similar_in_blocks, links_of_visitors)
    )
    block_components = cluster_by_postings(
        postings,
        1,
        find_links,
        BLOCK_LINES,
        similarity.percent,
        find_visitor_links,
        lambda ids: to_shingles(ids.join(unpaired_df, "node")),
    )
    return block_components.unionByName(pair_components)
