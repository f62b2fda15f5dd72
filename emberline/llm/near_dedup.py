"""Detect near-duplicate documents with an inverted-index join on MinHash signatures.

Each document is represented by its set of distinct word shingles, with ASCII letters lowercased. A text
shorter than one shingle becomes a single shingle. A null or blank text has an empty set and matches nothing.

Each distinct set is indexed under every (coordinate, value) pair of its signature, and two sets *collide* once
per shared posting list. Similar sets are expected to collide at least ``match_threshold`` times. Posting lists
are ordered by length, and each set skips as many of its longest lists as it can while leaving
``PREFIX_COLLISIONS`` collisions for any pair that meets the threshold. Only these prefixes generate candidates,
so frequent shingles add no work. Collisions between candidates are then counted over the full signatures, and
pairs that meet the threshold are verified on their full sets of 64-bit shingle hashes. See Li, Lu and Lu,
"Efficient Merging and Filtering Algorithms for Approximate String Searches" (2008).

Chance collisions between unrelated sets grow with corpus size, so sets that provably cannot reach the
threshold with any other set are pruned before indexing.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, groupby

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from emberline.functions.sql import aggregate, union_all
from emberline.llm.arrays import map_partitions, scrambled, shingle_hashes, word_hashes
from emberline.llm.documents import with_doc_key, packed
from emberline.llm.neighbourhoods import cluster_by_postings, filter_shared_postings
from emberline.llm.shuffles import broadcast_if_small, settle, with_group_aggregates

PREFIX_COLLISIONS = 3
BLOCK_SETS = 256
_HOT_LIST_THRESHOLD = 100
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash settings: sets of ``shingle_words``-word shingles match at a Jaccard similarity of ``percent`` or more.

    The false negative rate is below ``miss_rate`` for pairs at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.match_threshold < PREFIX_COLLISIONS
        ):
            raise ValueError(
                f"{self} needs a word per shingle, a percentage, and enough coordinates for its miss rate"
            )

    @cached_property
    def match_threshold(self) -> int:
        """Minimum number of matching coordinates for a candidate pair, derived from the binomial distribution."""
        n, p = self.coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def shingles(self, text_bytes: bytes) -> np.ndarray:
        """Return the distinct shingle hashes of a UTF-8 text in ascending order."""
        hashes = np.sort(
            shingle_hashes(word_hashes(text_bytes.lower().split()), self.shingle_words)
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature. Each entry hashes a coordinate with its value, so it keys a posting list."""
        min_hashes = np.full(self.coordinates, np.iinfo(np.uint64).max)
        multipliers = self._multipliers[:, None]
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            min_hashes = np.minimum(
                min_hashes,
                (multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
            )
        return (min_hashes ^ self._multipliers).view(np.int64)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty shingle sets meet the Jaccard similarity threshold."""
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return scrambled(
            np.arange(1, self.coordinates + 1, dtype=np.uint64)
        ) | np.uint64(1)


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ID in the row's connected component, and ``kept`` is true if that is
    the row's own ID. Null IDs sort last. Rows that share an ID are evaluated separately on their own
    text, and duplicate rows get the same result. Texts are never truncated, other columns are ignored,
    and empty input returns no rows.
    """
    return _assign_group_leaders(docs, similarity).selectExpr(
        "doc.id AS doc_id",
        "n_shingles",
        "leader.id AS component_id",
        "doc.id <=> leader.id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep one copy of the row with the smallest ID in each near-duplicate group, preserving all columns."""
    assignments = _assign_group_leaders(docs, similarity)
    doc_stats = aggregate(
        assignments, ["doc"], "bool_and(doc = leader) AS leads", "count(*) AS rows"
    )
    duplicates = broadcast_if_small(settle(doc_stats.filter("NOT leads OR rows > 1")))
    packed_docs = packed(docs)
    deduplicated_leaders = packed_docs.join(
        duplicates.filter("leads"), "doc", "left_semi"
    ).dropDuplicates(["doc"])
    return (
        packed_docs.join(duplicates, "doc", "left_anti")
        .unionByName(deduplicated_leaders)
        .select("row.*")
    )


def _assign_group_leaders(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc``, ``n_shingles`` and ``leader``, the smallest document key in its group."""
    texts = with_doc_key(docs).selectExpr("doc", "binary(text) AS content")
    signature_schema = f"doc {dict(texts.dtypes)['doc']}, n_shingles bigint, digest binary, signature array<bigint>"
    signatures = map_partitions(
        texts, partial(_compute_signatures, similarity=similarity), signature_schema
    )
    signatures = settle(
        signatures.selectExpr("*", "monotonically_increasing_id() AS node")
    )
    candidates = settle(
        _filter_candidate_sets(
            signatures.filter("n_shingles > 0"), similarity
        ).dropDuplicates(["digest"])
    )

    prefixes = settle(_build_prefix_postings(candidates, similarity))
    indexed_docs = settle(
        candidates.select("node", "doc").join(
            prefixes.select("node").distinct(), "node"
        )
    )
    contents = (
        texts.join(broadcast_if_small(indexed_docs), "doc")
        .select("node", "content")
        .dropDuplicates(["node"])
    )
    packed_sets = settle(
        map_partitions(
            contents,
            partial(_pack_signatures_and_shingles, similarity=similarity),
            "node bigint, packed binary",
        )
    )

    def find_links(block_assignments: DataFrame) -> DataFrame:
        joined = block_assignments.join(packed_sets, "node").select(
            "block", "is_visitor", "node", "component", "packed"
        )
        blocks = joined.repartition("block").sortWithinPartitions(
            "block", "is_visitor", "node"
        )
        return map_partitions(
            blocks,
            partial(_find_block_links, similarity=similarity),
            "a bigint, b bigint, size bigint",
        )

    def explode_shingles(nodes: DataFrame) -> DataFrame:
        joined = nodes.join(packed_sets, "node")
        schema = "node bigint, component bigint, shingles array<bigint>"
        unpacked = map_partitions(
            joined,
            lambda rows: (
                (*key, _unpack_signature_and_shingles(payload, similarity)[1])
                for *key, payload in rows
            ),
            schema,
        )
        return unpacked.selectExpr("node", "component", "explode(shingles) AS element")

    components = cluster_by_postings(
        prefixes,
        PREFIX_COLLISIONS,
        find_links,
        BLOCK_SETS,
        similarity.percent,
        elements=explode_shingles,
    )

    # Salt each step to handle skew: a single text or component may account for a large share of the rows.
    digest_components = (
        candidates.select("node", "digest")
        .join(components, "node")
        .select("digest", "component")
    )
    combined = signatures.select("doc", "n_shingles", "digest").unionByName(
        digest_components, allowMissingColumns=True
    )
    with_components = with_group_aggregates(
        combined, ["digest"], "max(component) AS linked_to", spread_by="doc"
    )
    members = with_components.filter("doc IS NOT NULL").selectExpr(
        "doc", "n_shingles", "coalesce(binary(string(linked_to)), digest) AS group"
    )
    leader_expr = "min_by(doc, struct(doc.id IS NULL, doc)) AS first"
    with_leaders = with_group_aggregates(
        members, ["group"], leader_expr, spread_by="doc"
    )
    return with_leaders.selectExpr(
        "doc", "n_shingles", "IF(n_shingles = 0, doc, first) AS leader"
    )


def _filter_candidate_sets(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune sets that cannot reach the collision threshold with any other set. This adds no false negatives.

    Coordinates are hashed in pairs. Each pair of values unique to a set rules out at least one collision with every
    other set, and pairs are much less likely than single values to be shared by chance.
    """
    pair_offsets = signatures.selectExpr(
        "node",
        "signature",
        f"explode(sequence(1, {similarity.coordinates - 1}, 2)) AS at",
    )
    pair_hashes = pair_offsets.selectExpr(
        "node", "xxhash64(signature[at - 1], signature[at]) AS couple"
    )
    unique_pairs = aggregate(
        pair_hashes, ["couple"], "count(*) AS holders", "min(node) AS node"
    ).filter("holders = 1")
    miss_counts = aggregate(
        union_all([unique_pairs, signatures.select("node")]),
        ["node"],
        "count(holders) AS misses",
    )
    candidates = miss_counts.filter(
        f"misses <= {similarity.coordinates - similarity.match_threshold}"
    ).select("node")
    return signatures.join(broadcast_if_small(settle(candidates)), "node", "left_semi")


def _build_prefix_postings(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each set's shared postings, minus its longest lists. Sets with too few to match are dropped."""
    postings = filter_shared_postings(
        signatures.selectExpr("node", "explode(signature) AS bucket"),
        _HOT_LIST_THRESHOLD,
    )
    ranked = postings.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY node ORDER BY size DESC, bucket DESC) AS place",
        "count(*) OVER (PARTITION BY node) AS lists",
    )
    threshold = similarity.match_threshold
    return ranked.filter(
        f"lists >= {threshold} AND place > {threshold - PREFIX_COLLISIONS}"
    ).drop("place", "lists")


def _compute_signatures(
    texts: Iterable[tuple], similarity: SimilarityConfig
) -> Iterator[tuple]:
    for doc, text_bytes in texts:
        shingles = similarity.shingles(text_bytes)
        yield doc, len(shingles), xxh3_128_digest(
            shingles.tobytes()
        ), similarity.signature(shingles)


def _pack_signatures_and_shingles(
    texts: Iterable[tuple], similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Serialize each text's signature followed by its shingle set, to avoid recomputing them in every block."""
    for node, text_bytes in texts:
        shingles = similarity.shingles(text_bytes)
        yield node, similarity.signature(shingles).tobytes() + np.sort(
            shingles.view(np.int64)
        ).tobytes()


def _unpack_signature_and_shingles(
    payload: bytes, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.frombuffer(payload, np.int64)
    return hashes[: similarity.coordinates], hashes[similarity.coordinates :]


def _find_block_links(
    blocks: Iterable[tuple], similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Compare each set with earlier non-visitors in its block, most collisions first, skipping connected pairs."""
    for _, block in groupby(blocks, lambda row: row[0]):
        indexed_sets = []
        components = np.empty(0, np.int64)
        signatures = np.empty((0, similarity.coordinates), np.int64)
        for _, is_visitor, node, component, payload in block:
            signature, shingles = _unpack_signature_and_shingles(payload, similarity)
            collisions = np.count_nonzero(signatures == signature, axis=1)
            candidates = np.flatnonzero(collisions >= similarity.match_threshold)
            for i in candidates[np.argsort(-collisions[candidates])].tolist():
                if components[i] != component and similarity.links(
                    shingles, indexed_sets[i][1]
                ):
                    components[components == components[i]] = component
                    yield node, indexed_sets[i][0], None
            if not is_visitor:
                yield node, node, len(shingles)
                indexed_sets.append((node, shingles))
                components = np.append(components, component)
                signatures = np.vstack([signatures, signature])
