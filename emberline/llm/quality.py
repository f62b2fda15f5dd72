"""Evaluate text quality rules and record failures as a per-document bitmask.

Each text is scanned once. Its metrics and one bit per failed rule are stored in a ledger table that is
much smaller than the corpus, so policies and ablations need only bitwise operations on that table.

A word is a run of characters other than ASCII whitespace. A null text is treated as empty: all its
metrics are 0 and it fails ``too_few_words``. Rows are evaluated independently, so null IDs, duplicate
rows and empty tables need no special handling. Texts are never truncated, and other columns are
ignored or passed through unchanged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.functions.batches import arrow_udf_column
from emberline.functions.sql import aggregate, with_computed_once, stack, text
from emberline.llm.arrays import values_of
from emberline.llm.documents import TEXT_BYTES, packed

PHRASE_WORDS = 8


class QualityMetrics(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_upper: int
    n_letters: int
    n_digits: int
    n_exclamations: int
    n_damaged: int
    top_word_count: int


# Failure condition for each rule. A rule's index is its bit position in stored ledgers, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_upper > n_letters",
    "one_word_dominates": "100 * top_word_count > 30 * n_words",
    "damaged_encoding": "100 * n_damaged > word_chars",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "few_letters": "100 * n_letters < 75 * word_chars",
    "digit_heavy": "4 * n_digits > word_chars",
    "exclamatory": "4 * n_exclamations > n_words",
}


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules. Raises ``ValueError`` for an unknown name."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any ``fatal`` rule or more than ``tolerated`` of the ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, bits_expr: str = "failure_bits") -> str:
        """Return a SQL predicate that is true when the failure bitmask ``bits_expr`` passes this policy."""
        fatal_bits, minor_bits = (
            f"({bits_expr} & {rule_bitmask(rules)}L)"
            for rules in (self.fatal, self.minor)
        )
        return f"({fatal_bits} = 0 AND bit_count({minor_bits}) <= {self.tolerated})"


BASE_POLICY = QualityPolicy("v1", ("too_few_words", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    "v2",
    fatal=(
        *BASE_POLICY.fatal,
        "symbol_heavy",
        "repeated_lines",
        "shouting",
        "one_word_dominates",
        "damaged_encoding",
    ),
    minor=("odd_word_length", "few_letters", "digit_heavy", "exclamatory"),
    tolerated=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``QualityMetrics`` fields and ``failure_bits`` for each document."""
    return _evaluate_rules(docs.select("doc_id", "text")).drop("text")


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failed_rules`` (an array of rule names) to a ledger."""
    rule_name_exprs = ", ".join(
        f"IF(getbit(failure_bits, {bit}) = 1, '{rule}', NULL)"
        for bit, rule in enumerate(RULES)
    )
    return ledger.selectExpr(
        "*",
        f"{policy.keeps()} AS kept",
        f"{text(policy.version)} AS policy_version",
        f"array_compact(array({rule_name_exprs})) AS failed_rules",
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the impact of each rule under each policy. An empty ledger returns no rows.

    ``docs_failing`` counts the documents that fail the rule. ``docs_rescued`` and ``words_rescued`` count
    what the policy would keep in addition to ``docs_kept`` if the rule were disabled. The ledger is first
    aggregated by distinct bitmask, so additional policies add negligible cost.
    """
    bitmask_counts = aggregate(
        ledger, ["failure_bits"], "count(*) AS docs", "sum(n_words) AS words"
    )
    cases = [
        (
            text(policy.version),
            text(rule),
            bit,
            policy.keeps(),
            policy.keeps(f"(failure_bits & {~(1 << bit)}L)"),
        )
        for policy in policies
        for bit, rule in enumerate(RULES)
    ]
    return aggregate(
        bitmask_counts.selectExpr(
            "*", stack("policy_version, rule, bit, kept, kept_without", cases)
        ),
        ["policy_version", "rule"],
        "sum(docs * getbit(failure_bits, bit)) AS docs_failing",
        "sum(IF(kept, docs, 0)) AS docs_kept",
        "sum(IF(kept_without AND NOT kept, docs, 0)) AS docs_rescued",
        "sum(IF(kept_without AND NOT kept, words, 0)) AS words_rescued",
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, preserving all columns. Requires no shuffle."""
    return _evaluate_rules(packed(docs)).filter(policy.keeps()).select("row.*")


def measure(text_bytes: bytes) -> QualityMetrics:
    """Compute quality metrics for a UTF-8 text. Every non-ASCII character counts as a non-uppercase letter."""
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.strip()]
    byte_counts = np.bincount(
        np.frombuffer(text_bytes, np.uint8), minlength=256
    ).tolist()

    def count_chars(characters: bytes) -> int:
        return sum(byte_counts[code] for code in characters)

    def count_range(first: str, last: str) -> int:
        return sum(byte_counts[ord(first) : ord(last) + 1])

    # Count non-ASCII characters by their UTF-8 lead bytes.
    n_non_ascii = count_range("\xc0", "\xff")
    return QualityMetrics(
        n_words=len(words),
        word_chars=count_range("\x00", "\x7f")
        - count_chars(b" \t\n\v\f\r")
        + n_non_ascii,
        n_symbols=count_chars(b"#*$%&|<>"),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_phrase_words(words),
        n_lines=len(lines),
        n_upper=count_range("A", "Z"),
        n_letters=count_range("A", "Z") + count_range("a", "z") + n_non_ascii,
        n_digits=count_range("0", "9"),
        n_exclamations=count_chars(b"!"),
        n_damaged=text_bytes.count("\N{REPLACEMENT CHARACTER}".encode())
        + count_range("\x00", "\x08"),
        top_word_count=max(Counter(words).values(), default=0),
    )


def _evaluate_rules(docs: DataFrame) -> DataFrame:
    schema = ", ".join(f"{name} bigint" for name in QualityMetrics._fields)
    with_metrics = docs.withColumn(
        "computed", arrow_udf_column(_measure_batch, schema, TEXT_BYTES)
    )
    bits_expr = " | ".join(
        f"IF({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    return (
        with_computed_once(with_metrics, found="computed")
        .select(*docs.columns, "found.*")
        .selectExpr("*", f"{bits_expr} AS failure_bits")
    )


def _measure_batch(texts: pa.Array) -> pa.Array:
    metrics_type = pa.struct([(name, pa.int64()) for name in QualityMetrics._fields])
    return pa.array(
        [measure(text_bytes) for text_bytes in values_of(texts)], metrics_type
    )


def _count_repeated_phrase_words(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then compared exactly."""
    ngrams = zip(
        *(islice(words, offset, None) for offset in range(PHRASE_WORDS)), strict=False
    )
    hashes = np.fromiter(map(hash, ngrams), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    first_seen = {}
    is_repeated = np.zeros(len(words), bool)
    for start in np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist():
        first_start = first_seen.setdefault(
            tuple(words[start : start + PHRASE_WORDS]), start
        )
        if first_start != start:
            is_repeated[first_start] = is_repeated[start] = True
    gaps = np.diff(np.flatnonzero(is_repeated), append=len(words))
    return int(np.minimum(gaps, PHRASE_WORDS).sum())
