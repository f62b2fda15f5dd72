"""Detect benchmark contamination in training text with spaced seeds, using only DataFrame operations.

Text is tokenized into lowercase runs of letters and digits, so case, punctuation and layout are ignored.
In scripts that are written without spaces, each character is a word.
A *seed* is the hash of the words that a mask selects at a given position. Benchmark seeds are joined
to corpus seeds, and each hit is verified by comparing the surrounding words. The masks are chosen so
that, for any placement of substitutions, at least one mask avoids them all, so no overlap is missed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from emberline.functions.sql import aggregate, with_computed_once
from emberline.llm.documents import with_doc_key, packed
from emberline.llm.shuffles import (
    broadcast_if_small,
    skew_safe_join,
    bloom_prefilter,
    settle,
)

BROADCAST_WORDS = 1_000_000
_MAX_ALIGNMENTS_PER_ROW = 4096
# Unicode blocks for Thai, Lao, Myanmar, Khmer, kana and CJK ideographs.
_UNSPACED_SCRIPT_RANGES = "฀-໿က-႟ក-៿々-ヿ㐀-鿿豈-﫿ｦ-ﾟ\U00020000-\U0003fffd"
_WORD_PATTERN = (
    r"[a-z[\\p{L}\\p{N}\\p{M}&&[^"
    + _UNSPACED_SCRIPT_RANGES
    + r"]]]+|[\\p{L}\\p{N}]\\p{M}*"
)
_WORDS_SQL = f"regexp_extract_all(lower(text), '{_WORD_PATTERN}', 0)"


@dataclass(frozen=True)
class OverlapConfig:
    """Define an overlap as ``window`` consecutive words of a benchmark item with at most ``substitutions`` replaced.

    Items shorter than the window must match in full, with proportionally fewer substitutions: by default
    one for 7 to 12 words, and none below that. There is no minimum item length, so exclude short answers
    such as "yes" from the benchmark.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def __post_init__(self) -> None:
        if set(self.masks[0]) != {"1"} or any(
            mask.strip("0") != mask for mask in self.masks
        ):
            raise ValueError(
                "The first mask must be solid, and every mask must begin and end with 1"
            )
        placements = [
            {start + offset for offset in _mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if not any(
                placement.isdisjoint(substituted_positions) for placement in placements
            ):
                raise ValueError(
                    f"No mask passes over substitutions at {substituted_positions}"
                )

    def masks_for(self, word_count: int) -> tuple[str, ...]:
        """Return the masks for an item of ``word_count`` words.

        Items shorter than the window are split into equal blocks, and their masks select any two blocks.
        """
        if word_count >= self.window:
            return self.masks
        max_substitutions = self.substitutions * word_count // self.window
        if not (
            max_substitutions and (block_size := word_count // (max_substitutions + 2))
        ):
            return ("1" * (word_count // (max_substitutions + 1)),)
        return tuple(
            "1" * block_size + "0" * block_size * gap + "1" * block_size
            for gap in range(max_substitutions + 1)
        )


def _mask_positions(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


DEFAULT_OVERLAP_CONFIG = OverlapConfig()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the benchmark ``overlaps`` for each row.

    ``benchmark`` has the columns ``item_id`` and ``text``; items with identical words are deduplicated,
    keeping the smallest id. For each matched item, ``overlaps`` holds the longest span within the
    substitution limit: its length ``n_words`` and its zero-based offset ``first_word`` in the document.

    Texts that are null or have no words never match, and long texts are not truncated. Null ids are
    preserved, duplicate rows get the same result, and other columns are ignored. If the benchmark is
    empty, no document is flagged.
    """
    joined_df = with_doc_key(docs).join(
        _find_overlaps(docs, benchmark, overlap), "doc", "left"
    )
    return joined_df.selectExpr(
        "doc.id AS doc_id",
        "overlaps IS NOT NULL AS contaminated",
        "coalesce(overlaps, array()) AS overlaps",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all input columns."""
    return (
        packed(docs)
        .join(_find_overlaps(docs, benchmark, overlap), "doc", "left_anti")
        .select("row.*")
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return ``doc`` and ``overlaps`` for each contaminated document."""
    tokenized_items = benchmark.selectExpr("item_id", f"{_WORDS_SQL} AS words").filter(
        "size(words) > 0"
    )
    distinct_items = aggregate(tokenized_items, ["words"], "min(item_id) AS item_id")
    match_length_expr = f"least(size(words), {overlap.window}) AS needed"
    items = settle(
        distinct_items.selectExpr(
            "monotonically_increasing_id() AS item",
            "item_id",
            "words",
            match_length_expr,
        )
    )
    word_count, match_lengths = items.selectExpr(
        "coalesce(sum(size(words)), 0)", "collect_set(needed)"
    ).first()
    can_broadcast = word_count <= BROADCAST_WORDS

    # Hash the corpus only with the masks that at least one item requires.
    conditions_by_mask: dict[str, list[str]] = {}
    for length in sorted(match_lengths) or [1]:
        for mask in overlap.masks_for(length):
            conditions_by_mask.setdefault(mask, []).append(f"needed = {length}")
    texts = with_doc_key(docs)
    item_seeds = _generate_seeds(
        items,
        ["item", "needed"],
        "words",
        {
            mask: " OR ".join(conditions)
            for mask, conditions in conditions_by_mask.items()
        },
    )
    doc_seeds = _generate_seeds(
        texts, ["doc"], _WORDS_SQL, dict.fromkeys(conditions_by_mask, "true")
    )
    if not can_broadcast:
        doc_seeds = settle(
            bloom_prefilter(
                doc_seeds, item_seeds, "seed", word_count * len(overlap.masks)
            )
        )
    hits = skew_safe_join(
        doc_seeds,
        item_seeds.selectExpr("item", "at AS item_at", "seed"),
        "seed",
        "doc",
        are_few=can_broadcast,
    )
    # Hits with the same document-to-item shift form one alignment. Any overlap lies within one window of its hits.
    alignments = aggregate(
        hits.selectExpr("doc", "item", "at", "at - item_at AS shift"),
        ["doc", "item", "shift"],
        f"greatest(0, shift, min(at) - {overlap.window}) AS first",
        f"max(at) + {overlap.window} AS last",
    )
    batch_expr = f"row_number() OVER (PARTITION BY doc ORDER BY item, shift) DIV {_MAX_ALIGNMENTS_PER_ROW} AS lot"
    alignments_expr = "collect_list(struct(item, shift, first, last)) AS alignments"
    candidates = settle(
        aggregate(
            alignments.selectExpr("*", batch_expr), ["doc", "lot"], alignments_expr
        )
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates, "sum(size(alignments))"), "doc"
    )
    tokenized_candidates = candidate_texts.selectExpr(
        "doc", f"{_WORDS_SQL} AS all_words", "alignments"
    )
    excerpts = tokenized_candidates.selectExpr(
        "doc", "all_words", "inline(alignments)"
    ).selectExpr(
        "doc",
        "item",
        "shift",
        "first",
        "slice(all_words, first + 1, last - first) AS excerpt",
    )
    verified_alignments = _verify_alignments(
        skew_safe_join(excerpts, items, "item", "doc", are_few=can_broadcast), overlap
    )
    longest_spans = aggregate(
        verified_alignments, ["doc", "item", "item_id"], "max(stretch) AS best"
    )
    overlaps_expr = "sort_array(collect_list(struct(item_id, -best.earliness AS first_word, best.n_words))) AS overlaps"
    return broadcast_if_small(
        settle(aggregate(longest_spans, ["doc"], overlaps_expr)), "sum(size(overlaps))"
    )


def _generate_seeds(
    rows: DataFrame,
    key_columns: Sequence[str],
    words_expr: str,
    mask_conditions: Mapping[str, str],
) -> DataFrame:
    """Return the key columns, ``at`` and ``seed`` for each position and each mask that fits and whose condition holds."""
    hashed_df = rows.selectExpr(
        *key_columns, f"transform({words_expr}, word -> xxhash64(word)) AS hashes"
    )
    positions_df = hashed_df.selectExpr(
        *key_columns, "hashes", "posexplode_outer(hashes) AS (at, hash)"
    )
    seed_exprs = []
    for mask_index, (mask, condition) in enumerate(mask_conditions.items()):
        selected_hashes = ", ".join(
            f"hashes[at + {offset}]" for offset in _mask_positions(mask)
        )
        seed_exprs.append(
            f"IF(({condition}) AND at + {len(mask)} <= size(hashes), xxhash64({mask_index}, {selected_hashes}), NULL)"
        )
    return positions_df.selectExpr(
        *key_columns, "at", f"explode(array({', '.join(seed_exprs)})) AS seed"
    ).filter("seed IS NOT NULL")


def _verify_alignments(alignments: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the alignments that contain an overlap, with their longest matching span as ``stretch``.

    A maximal span with k substitutions lies strictly between mismatch i and mismatch i + k + 1.
    """
    limits_df = with_computed_once(
        alignments,
        compared="least(size(excerpt), size(words) - first + shift)",
        allowed=f"int({overlap.substitutions} * needed DIV {overlap.window})",
    )
    mismatches_expr = (
        "filter(sequence(0, compared - 1), i -> excerpt[i] != words[i + first - shift])"
    )
    boundaries_df = with_computed_once(
        limits_df,
        fences=f"concat(array(-1), {mismatches_expr}, array_repeat(compared, allowed + 1))",
    )
    span_expr = "named_struct('n_words', fences[i + allowed + 1] - fences[i] - 1, 'earliness', -first - fences[i] - 1)"
    spans_df = with_computed_once(
        boundaries_df,
        stretch=f"array_max(transform(sequence(0, size(fences) - allowed - 2), i -> {span_expr}))",
    )
    return spans_df.filter("stretch.n_words >= needed")
