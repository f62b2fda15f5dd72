"""Queries that run each operator on a full input table with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.sql import aggregate
from emberline.llm import bpe, quality, warc
from emberline.llm.decontamination import find_contamination
from emberline.llm.filter_audit import audit_filters
from emberline.llm.language import identify_language, train_language_model
from emberline.llm.line_dedup import dedup_lines
from emberline.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from emberline.llm.shuffles import broadcast_if_small, skew_safe_join, settle, stored
from emberline.llm.substring_dedup import remove_repeated_substrings
from emberline.llm.toxicity import score_toxicity, train_toxicity_model
from emberline.llm.url_filter import classify_urls, mine_rules
from emberline.llm.urls import ALLOW, BLOCK, with_url_parts
from emberline.runtime import new_scratch_path, create_small_dataframe
from emberline.sources.tables import Inputs

TOXICITY_THRESHOLD = 0.3
PASSAGE_WORDS = 51
# Explicit allow/block rules by host and path. They take precedence over rules mined from the labels.
LISTED_URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def warc_round_trip(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``out``, read them back and return each page's record metadata."""
    out = out or new_scratch_path(spark, "archives")
    warc.write_archives(Inputs(spark, location).table("pages"), out)
    records = warc.read_archives(spark, out, strict=True).selectExpr(
        f"bigint(fields['{warc.PAGE_FIELD.lower()}']) AS page_id",
        "record_type",
        "record_id",
        "refers_to_id",
        "payload_bytes",
        "payload_digest",
    )
    return warc.resolve_revisits(
        settle(records), "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "IF(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def quality_ledger(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Write the quality rule ledger to ``out`` and return each document's result under the current policy."""
    ledger = stored(quality.build_ledger(_load_documents(spark, location)), out)
    leading_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.apply_policy(ledger).selectExpr(
        *leading_cols,
        f"NOT {quality.BASE_POLICY.keeps()} AS base_failed",
        "kept",
        "failure_bits",
        "policy_version",
    )


def quality_ablations(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Write the quality rule ledger to ``out`` and return ablation counts for each rule and policy."""
    return quality.compute_ablations(
        stored(quality.build_ledger(_load_documents(spark, location)), out)
    )


def substring_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Remove every repeated substring of at least 400 bytes and return statistics for each document.

    ``has_duplicates`` is true if any bytes were removed, or if the document contains a repeated passage
    of over 50 words that is below the byte threshold for removal.
    """
    return remove_repeated_substrings(
        _load_documents(spark, location), passage_words=PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "size(removed_spans) > 0 OR n_repeated_words > 0 AS has_duplicates",
        "n_repeated_words",
    )


def language_id(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language. One third are excluded from training and flagged ``held_out``."""
    docs = _load_documents(spark, location)
    held_out = _in_fold(1, of=3)
    predictions = identify_language(
        docs, train_language_model(docs.filter(f"NOT {held_out}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "score", "rejected"
    )


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and where."""
    return find_contamination(
        _load_documents(spark, location), Inputs(spark, location).table("benchmark")
    )


def line_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate lines across all documents, keeping one from each group of similar lines."""
    return dedup_lines(_load_documents(spark, location))


def near_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Group near-duplicate documents that share at least 80% of their word bigrams."""
    return find_near_duplicate_groups(
        _load_documents(spark, location), SimilarityConfig(shingle_words=2)
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's toxicity. One quarter are excluded from training and flagged ``held_out``.

    A document with conflicting labels is treated as toxic during training.
    """
    docs = _load_documents(spark, location)
    held_out = _in_fold(2, of=4)
    train_labels = Inputs(spark, location).table("labels").filter(f"NOT {held_out}")
    doc_labels = broadcast_if_small(
        settle(aggregate(train_labels, ["doc_id"], "max(toxic) AS toxic"))
    )
    model = train_toxicity_model(
        docs.select("doc_id", "text").join(doc_labels, "doc_id")
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def bpe_round_trip(
    spark: SparkSession, location: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(folder=tokenizers)
    encoded = bpe.encode(_load_documents(spark, location), vocabulary)
    return encoded.withColumn(
        "decoded", bpe.decoded("token_ids", vocabulary)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def filter_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count the outcomes of the five standard filters for each source and filter ordering."""
    return audit_filters(
        _load_documents(spark, location), Inputs(spark, location).table("labels")
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Classify page URLs with ``LISTED_URL_RULES``, falling back to rules mined from the labels.

    The first number in a page's path is its document id. A page is unwanted if any label
    marks that document as toxic or low quality.
    """
    inputs = Inputs(spark, location)
    pages = inputs.table("pages")
    doc_labels = aggregate(
        inputs.table("labels"),
        ["doc_id"],
        "bool_or(quality = 0 OR toxic = 1) AS unwanted",
    )
    page_docs = with_url_parts(pages.select("page_id", "url")).selectExpr(
        "page_id",
        "url",
        "try_cast(regexp_extract(path, '[0-9]+', 0) AS bigint) AS doc_id",
    )
    mined_rules = mine_rules(
        skew_safe_join(page_docs, doc_labels, "doc_id", spread_by="page_id")
    )
    return classify_urls(
        pages,
        create_small_dataframe(
            spark, LISTED_URL_RULES, "host string, path string, verdict string"
        ),
        mined_rules,
    )


def _load_documents(spark: SparkSession, location: str) -> DataFrame:
    return Inputs(spark, location).table("documents")


def _in_fold(fold_index: int, of: int) -> str:
    """Return a SQL predicate for membership in one of ``of`` folds. A null ``doc_id`` is in no fold."""
    return f"(crc32(binary(string(doc_id))) % {of} <=> {fold_index})"
