"""Size-bounded stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from emberline.functions.sql import aggregate

_HASH_RANGE = 1 << 40


class Stratum(NamedTuple):
    """The sampled texts for one label, and the number of rows they were sampled from."""

    rows: int
    texts: list[str]


def stratified_sample(df: DataFrame, max_bytes: int) -> dict[object, Stratum]:
    """Sample distinct, untruncated texts for each label from the ``label`` and ``text`` columns.

    ``max_bytes`` is split equally among labels, and each may exceed its budget by at most one text.
    Texts are selected by hash, so the sample and its order do not depend on partitioning. Rows with a null
    label or a null or empty text are dropped. Raises ``ValueError`` if there are more labels than ``max_bytes``.
    """
    valid_df = df.filter("label IS NOT NULL AND text != ''").selectExpr(
        "label",
        "text",
        "octet_length(text) AS bytes",
        f"pmod(xxhash64(text), {_HASH_RANGE}) AS draw",
    )
    label_stats = sorted(
        aggregate(valid_df, ["label"], "count(*)", "sum(bytes)", "min(draw)").take(
            max_bytes + 1
        )
    )
    if len(label_stats) > max_bytes:
        raise ValueError(
            f"A sample of {max_bytes} bytes cannot hold a text of every label"
        )
    if not label_stats:
        return {}

    # Downsample to about twice each label's budget first, so the exact cutoff needs only a small shuffle and sort.
    budget = max(1, max_bytes // len(label_stats))
    cutoffs = [
        (label, max(min_hash, min(_HASH_RANGE, 2 * budget * _HASH_RANGE // size)))
        for label, _, size, min_hash in label_stats
    ]
    cutoff_by_label = create_map(*(lit(value) for pair in cutoffs for value in pair))
    downsampled_df = valid_df.filter(
        col("draw") <= cutoff_by_label[col("label")]
    ).distinct()
    ranked_df = downsampled_df.selectExpr(
        "*",
        "sum(bytes) OVER (PARTITION BY label ORDER BY draw, text) - bytes AS before",
    )
    sample = {label: Stratum(count, []) for label, count, *_ in label_stats}
    for _, label, text in sorted(
        ranked_df.filter(f"before < {budget}")
        .select("before", "label", "text")
        .collect()
    ):
        sample[label].texts.append(text)
    return sample
