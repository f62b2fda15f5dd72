"""Exact substring deduplication: use suffix arrays to remove long byte strings that repeat in a corpus.

A *window* is a substring of the minimum match length. Comparing all pairs of shards would be
quadratic, so the data is sharded by content:

1. A window's *anchor* (its minimizer) is the minimum hash of its quarter-length substrings. Equal windows
   have equal anchors, so a window whose anchor occurs only once in the corpus is unique and is pruned.
2. Consecutive windows with the same anchor form a *fragment*. Fragments are deduplicated and counted,
   then sorted by anchor and split into size-bounded shards.
3. Each shard's suffix array and longest common prefix (LCP) array are used to group its equal windows.
4. Only a shard's first and last anchors can extend into other shards, and a hot anchor may span many.
   Their distinct windows are emitted as a sorted run of digests, and runs are merged by binary search.

Outside a shard, fragments and windows are identified by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from emberline.functions.batches import (
    DerivedBlock,
    flat_map_batches,
    expand_ranges,
    start_offsets,
)
from emberline.functions.sql import aggregate, with_computed_once
from emberline.llm.arrays import (
    get_bytes_and_offsets,
    batch_by_size,
    map_partitions,
    scrambled,
    word_hashes,
)
from emberline.llm.documents import with_doc_key
from emberline.llm.shuffles import (
    skew_safe_join,
    settle,
    get_shuffle_partitions,
    temporary_tables,
    with_group_aggregates,
)
from emberline.llm.suffix_array import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)

MIN_BYTES = 400
SHARD_BYTES = 1 << 18
_CODE_BYTES = 3
_FRAGMENT_WINDOWS = 1 << 11
_ANCHOR_BLOCK_BYTES = 1 << 15
_WINDOWS_PER_MERGE = 1 << 21
# A range of consecutive windows in a fragment. In a sorted run, ``key`` is the window's digest, and
# ``windows == 0`` means its shard has already reported it as repeated.
_ENTRY_DTYPE = np.dtype(
    [("key", "S16"), ("fragment", "V16"), ("offset", "<i4"), ("windows", "<i4")]
)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed_spans`` and the remaining ``kept_bytes`` for each row.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` that also occurs at any other
    position, in the same text or another. All occurrences are removed, including the first, and a span
    boundary may split a multibyte character. Null text is treated as empty, duplicate rows count as
    separate occurrences and a null ``doc_id`` is preserved. Texts are never truncated, other columns
    are ignored and empty input returns no rows.

    A repeated passage of short words may fall below ``min_bytes``. If ``passage_words`` is set, the search also
    runs at word level, and ``n_repeated_words`` counts the words in repeated passages of at least that length.
    """
    window_sizes = [
        min_bytes,
        *([_CODE_BYTES * passage_words] if passage_words else []),
    ]
    if (
        not 4
        <= min(window_sizes)
        <= max(window_sizes)
        <= MAX_SHARD_BYTES - _FRAGMENT_WINDOWS
        or shard_bytes > MAX_SHARD_BYTES
    ):
        raise ValueError(
            f"Windows need 4 bytes or more, and must fit in shards of {MAX_SHARD_BYTES} bytes at most"
        )
    texts = with_doc_key(docs).selectExpr("doc", "binary(text) AS content")
    if not passage_words:
        return _remove_spans(
            texts.join(
                _find_repeated_spans(texts, min_bytes, shard_bytes), "doc", "left"
            )
        )
    word_counts = _find_repeated_word_spans(texts, passage_words, shard_bytes)
    annotated_df = texts.join(
        _find_repeated_spans(texts, min_bytes, shard_bytes), "doc", "left"
    ).join(word_counts, "doc", "left")
    return _remove_spans(
        annotated_df, "coalesce(n_repeated_words, 0L) AS n_repeated_words"
    )


def _find_repeated_word_spans(
    texts: DataFrame, min_words: int, shard_bytes: int
) -> DataFrame:
    """Count each document's words in repeated passages, using fixed-width word hashes to reuse the byte-level search."""

    def encode_words(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc, content in rows:
            if len(words := content.split()) >= min_words:
                yield doc, word_hashes(words).view(np.uint8).reshape(-1, 8)[
                    :, :_CODE_BYTES
                ].tobytes()

    word_counts_expr = f"zip_with(opens, closes, (first, last) -> floor(last / {_CODE_BYTES}) - ceil(first / {_CODE_BYTES}))"
    with temporary_tables(texts.sparkSession) as materialize:
        encoded_df = materialize(
            map_partitions(
                texts, encode_words, f"doc {dict(texts.dtypes)['doc']}, content binary"
            )
        )
        spans = _merge_adjacent_spans(
            _find_repeated_spans(
                encoded_df, _CODE_BYTES * min_words, shard_bytes, materialize
            )
        )
        # If the hash in the join key were nullable, Spark would cast the keys of ``texts`` and shuffle it again.
        doc_key_expr = "named_struct('id', doc.id, 'text_hash', coalesce(doc.text_hash, 0L)) AS doc"
        return settle(
            spans.selectExpr(
                doc_key_expr,
                f"aggregate({word_counts_expr}, 0L, (total, n) -> total + n) AS n_repeated_words",
            )
        )


def _find_repeated_spans(
    texts: DataFrame,
    min_bytes: int,
    shard_bytes: int,
    materialize: Callable[[DataFrame], DataFrame] = settle,
) -> DataFrame:
    """Return the sorted spans ``covered`` by repeated windows, for each ``doc`` whose ``content`` has any."""
    schema = "anchor bigint, first int, windows int, recurs boolean"
    anchored_df = materialize(
        flat_map_batches(
            texts, ["doc"], partial(_split_by_anchors, size=min_bytes), schema
        )
    )
    candidates = settle(_filter_shared_anchors(anchored_df))
    window_count = candidates.selectExpr("sum(window_count)").first()[0] or 0
    num_merge_buckets = max(
        get_shuffle_partitions(texts), window_count // _WINDOWS_PER_MERGE
    )

    # Keep the remaining steps in one query plan so that their joins reuse a single shuffle of ``texts``.
    positions_df = texts.join(candidates, "doc").selectExpr(
        "doc", "content", "inline(places)"
    )
    body_expr = f"substring(content, first + 1, windows + {min_bytes - 1}) AS body"
    digest_expr = "unhex(md5(body)) AS fragment"
    occurrences = positions_df.selectExpr("doc", "anchor", "first", body_expr)
    fragments = aggregate(
        occurrences, ["anchor", "body"], "count(*) AS copies"
    ).selectExpr("anchor", digest_expr, "body", "copies")
    repeated_ranges = _find_repeated_windows(
        fragments, min_bytes, shard_bytes, num_merge_buckets
    )
    matches_df = skew_safe_join(
        occurrences.selectExpr("doc", "first", digest_expr),
        repeated_ranges,
        "fragment",
        spread_by="doc",
    )
    span_expr = f"named_struct('start', first + offset, 'end', first + offset + windows + {min_bytes - 1})"
    return aggregate(
        matches_df, ["doc"], f"sort_array(collect_set({span_expr})) AS covered"
    )


def _filter_shared_anchors(anchored_df: DataFrame) -> DataFrame:
    """Keep fragments whose anchor occurs more than once, and collect their positions into ``places`` per document."""
    is_shared_expr = "count(*) > 1 OR bool_or(recurs) AS is_shared"
    shared_df = with_group_aggregates(
        anchored_df, ["anchor"], is_shared_expr, spread_by="doc", having="is_shared"
    )
    return aggregate(
        shared_df,
        ["doc"],
        "collect_set(struct(anchor, first, windows)) AS places",
        "sum(windows) AS window_count",
    )


def _find_repeated_windows(
    fragments: DataFrame, min_bytes: int, shard_bytes: int, merges: int
) -> DataFrame:
    """Return ranges of repeated windows as ``fragment``, start ``offset`` and number of ``windows``."""
    sorted_df = fragments.repartitionByRange("anchor", "fragment").sortWithinPartitions(
        "anchor", "fragment"
    )
    search = partial(
        _search_all_shards, size=min_bytes, shard_bytes=shard_bytes, merges=merges
    )
    shard_results = map_partitions(
        sorted_df, search, "merge bigint, is_run boolean, entries binary"
    )
    repartitioned_df = shard_results.repartition("merge").sortWithinPartitions("merge")
    return map_partitions(
        repartitioned_df,
        _merge_shard_results,
        "fragment binary, offset int, windows int",
    )


def _merge_adjacent_spans(texts: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``covered`` spans into start offsets ``opens`` and end offsets ``closes``.

    Assumes that the spans' starts and ends are both in ascending order.
    """
    return with_computed_once(
        with_computed_once(
            texts,
            starts="coalesce(covered.start, array())",
            ends="coalesce(covered.end, array())",
        ),
        opens="filter(starts, (at, i) -> i = 0 OR at > get(ends, i - 1))",
        closes="filter(ends, (at, i) -> i = size(ends) - 1 OR at < get(starts, i + 1))",
    )


def _remove_spans(texts: DataFrame, *extra_exprs: str) -> DataFrame:
    kept_segments_expr = (
        "zip_with(array_prepend(closes, 0), array_append(opens, length(content)), "
        "(first, last) -> string(substring(content, first + 1, last - first)))"
    )
    return _merge_adjacent_spans(texts).selectExpr(
        "doc.id AS doc_id",
        "bigint(length(content)) AS n_bytes",
        "zip_with(opens, closes, (first, last) -> named_struct('start', first, 'end', last)) AS removed_spans",
        f"binary(array_join({kept_segments_expr}, '')) AS kept_bytes",
        *extra_exprs,
    )


def _split_by_anchors(batch: pa.RecordBatch, size: int) -> Iterator[DerivedBlock]:
    """Split each text into fragments. ``recurs`` flags a fragment that may itself contain two equal windows."""
    data, offsets = get_bytes_and_offsets(batch["content"])
    chunks = (
        (
            row,
            chunk_start - start,
            data[chunk_start : min(end, chunk_start + _ANCHOR_BLOCK_BYTES + size - 1)],
        )
        for row, (start, end) in enumerate(pairwise(offsets.tolist()))
        for chunk_start in range(start, end - size + 1, _ANCHOR_BLOCK_BYTES)
    )
    for block in batch_by_size(
        chunks, lambda chunk: len(chunk[2]), _ANCHOR_BLOCK_BYTES
    ):
        row_indices, doc_offsets, contents = zip(*block, strict=True)
        lengths = np.array([len(content) for content in contents])
        starts = start_offsets(lengths)
        ends = starts + lengths - size + 1
        hashes = scrambled(
            _sliding_reduce(
                np.concatenate(contents).astype(np.uint64), size // 4, _combine_hashes
            )
        )
        anchors = _sliding_reduce(
            hashes, size - size // 4 + 1, lambda left, right, _: np.minimum(left, right)
        )
        same_anchor = anchors[1:] == anchors[:-1]

        boundaries = np.union1d(
            np.flatnonzero(~same_anchor) + 1, np.concatenate([starts, ends])
        )
        chunk_idx = np.searchsorted(starts, boundaries[:-1], "right") - 1
        run_windows = np.diff(boundaries) * (boundaries[:-1] < ends[chunk_idx])
        run_idx, part_idx = expand_ranges(0, -(-run_windows // _FRAGMENT_WINDOWS))
        fragment_starts = boundaries[run_idx] + part_idx * _FRAGMENT_WINDOWS
        window_counts = np.minimum(
            run_windows[run_idx] - part_idx * _FRAGMENT_WINDOWS, _FRAGMENT_WINDOWS
        )
        # Between two equal windows in a fragment, the minimum hash must slide out of the window while the anchor stays the same.
        recurrences = np.flatnonzero(
            same_anchor & (hashes[: len(same_anchor)] == anchors[:-1])
        )
        columns = {
            "anchor": scrambled(anchors[fragment_starts]).view(np.int64),
            "first": (
                fragment_starts + (doc_offsets - starts)[chunk_idx[run_idx]]
            ).astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "recurs": np.searchsorted(recurrences, fragment_starts)
            < np.searchsorted(recurrences, fragment_starts + window_counts - 1),
        }
        yield np.array(row_indices)[chunk_idx[run_idx]], columns


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining ranges that double in length and may overlap."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        current_width += shift
        values = combine(values[:-shift], values[shift:], current_width)
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    return left * np.uint64(pow(0x9E3779B97F4A7C15, length, 1 << 64)) + right


def _search_all_shards(
    fragments: Iterable[tuple], size: int, shard_bytes: int, merges: int
) -> Iterator[tuple]:
    for shard in batch_by_size(
        fragments, lambda fragment: len(fragment[2]), shard_bytes
    ):
        repeated_ranges, run = _search_shard(shard, size)
        yield int.from_bytes(shard[0][1][:4]) % merges, False, repeated_ranges.tobytes()
        bucket_ids = (
            np.frombuffer(run["key"].tobytes(), ">u4")[::4].astype(np.int64) * merges
            >> 32
        )
        buckets = np.unique(bucket_ids)
        for bucket, entries in zip(
            buckets.tolist(),
            np.split(run, np.searchsorted(bucket_ids, buckets[1:])),
            strict=True,
        ):
            yield bucket, True, entries.tobytes()


def _search_shard(shard: list[tuple], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window ranges that repeat within a shard, and the sorted run for its first and last anchors."""
    anchors, digests, bodies, copy_counts = zip(*shard, strict=True)
    content, digests = b"".join(bodies), np.frombuffer(b"".join(digests), "V16")
    text = np.frombuffer(content, np.uint8)
    lengths = np.array([len(body) for body in bodies])
    suffix_array = build_suffix_array(text)
    group_by_position = np.empty(len(text), np.int64)
    group_by_position[suffix_array] = np.cumsum(
        build_lcp_array(text, suffix_array, size) < size
    )

    starts = start_offsets(lengths)
    fragment_idx, positions = expand_ranges(starts, lengths - size + 1)
    group_ids = group_by_position[positions]
    is_repeated = (
        np.bincount(group_ids, np.array(copy_counts)[fragment_idx])[group_ids] > 1
    )

    def build_entries(indices: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
        entries = np.zeros(len(indices), _ENTRY_DTYPE)
        entries["fragment"], entries["windows"] = (
            digests[fragment_idx[indices]],
            window_counts,
        )
        entries["offset"] = positions[indices] - starts[fragment_idx[indices]]
        return entries

    repeated_idx = np.flatnonzero(is_repeated)
    range_starts = np.flatnonzero(np.diff(positions[repeated_idx], prepend=-2) > 1)
    boundary_idx = np.flatnonzero(
        np.isin(anchors, [anchors[0], anchors[-1]])[fragment_idx]
    )
    distinct_idx = boundary_idx[
        np.unique(group_ids[boundary_idx], return_index=True)[1]
    ]
    run = build_entries(distinct_idx, ~is_repeated[distinct_idx])
    run["key"] = [
        xxh3_128_digest(content[pos : pos + size])
        for pos in positions[distinct_idx].tolist()
    ]
    return (
        build_entries(
            repeated_idx[range_starts], np.diff(range_starts, append=len(repeated_idx))
        ),
        run[np.argsort(run["key"])],
    )


def _merge_shard_results(found: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the repeats found within each shard, plus the windows that occur in more than one sorted run."""
    fields = ["fragment", "offset", "windows"]
    for _, rows in groupby(found, lambda row: row[0]):
        runs = [np.empty(0, _ENTRY_DTYPE)]
        for _, is_run, content in rows:
            entries = np.frombuffer(content, _ENTRY_DTYPE)
            if is_run:
                runs.append(entries)
            else:
                yield from entries[fields].tolist()
        merged = merge_sorted_runs(runs, "key")
        keys = merged["key"]
        occurrences = np.searchsorted(keys, keys, "right") - np.searchsorted(keys, keys)
        yield from merged[(occurrences > 1) & (merged["windows"] > 0)][fields].tolist()
