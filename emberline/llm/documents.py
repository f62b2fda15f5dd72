"""Helpers for document tables, which have ``doc_id``, ``text`` and any number of other columns.

Ids may be null or duplicated, so results are joined back on the composite key ``doc``, which combines
the id with a hash of the text. Other columns are packed into one struct to avoid name collisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

TEXT_BYTES = "binary(coalesce(text, ''))"
DOC_KEY = "named_struct('id', doc_id, 'text_hash', xxhash64(coalesce(text, ''))) AS doc"


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return the join key ``doc`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(DOC_KEY, "coalesce(text, '') AS text")


def packed(docs: DataFrame) -> DataFrame:
    """Return the ``with_doc_key`` columns plus the input row as the struct ``row``. Select ``row.*`` to unpack it."""
    return docs.selectExpr(DOC_KEY, "coalesce(text, '') AS text", "struct(*) AS row")
