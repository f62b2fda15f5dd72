from dataclasses import replace

import pytest

from emberline.llm.definitions import BASE_MEASUREMENTS_SQL
from emberline.llm.quality import (
    CURRENT_POLICY,
    POLICIES,
    RULES,
    compute_ablations,
    apply_policy,
    build_ledger,
    drop_low_quality,
)
from emberline.llm.queries import quality_ablations, quality_ledger
from tests.compare import DuckDBTables, assert_same_rows, index_by_key
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    get_executed_plan,
    prose,
    expected_document_rows,
)

CLEAN_TEXT = prose(1, 80)
# Synthetic low-quality texts, keyed by the rule each one should fail.
LOW_QUALITY_TEXTS = {
    "too_few_words": prose(2, 19),
    "repeated_phrases": f"{prose(3, 30)} {prose(3, 30)}",
    "symbol_heavy": CLEAN_TEXT.replace(" ", "## "),
    "repeated_lines": CLEAN_TEXT + "\nagain" * 5,
    "shouting": CLEAN_TEXT.upper(),
    "one_word_dominates": CLEAN_TEXT.replace(" ", " buy "),
    "damaged_encoding": CLEAN_TEXT.replace("a", "�"),
    "odd_word_length": CLEAN_TEXT.replace("a", "a" * 40),
    "few_letters": CLEAN_TEXT.replace(" ", "... "),
    "digit_heavy": CLEAN_TEXT.replace(" ", "1234 "),
    "exclamatory": CLEAN_TEXT.replace(" ", "! "),
}


def test_metrics_match_sql_on_sample_and_edge_cases(spark, sample, tmp_path):
    rows = [
        (row["doc_id"], row["text"]) for row in DuckDBTables(sample).rows("documents")
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (1001, "a a a a a a a a"),
        (1002, "a a a a a a a a a"),
        (1003, "x\r\nx\n \n \nx\nx\r"),
    ]
    documents(spark, rows).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = DuckDBTables(tmp_path).sql(BASE_MEASUREMENTS_SQL)
    ledger_df = quality_ledger(spark, str(tmp_path))
    assert_same_rows(ledger_df.select(*expected.column_names), expected)
    assert ledger_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_each_rule_flags_its_low_quality_text_and_clean_text_passes(spark):
    ledger = index_by_key(
        apply_policy(
            build_ledger(
                documents(spark, enumerate([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()]))
            )
        ),
        "doc_id",
    )
    assert list(LOW_QUALITY_TEXTS) == list(RULES)
    assert (
        ledger[0]["failure_bits"],
        ledger[0]["kept"],
        ledger[0]["policy_version"],
    ) == (0, True, "v2")
    for doc_id, rule in enumerate(LOW_QUALITY_TEXTS, 1):
        failed_rules = set(ledger[doc_id]["failed_rules"])
        assert rule in failed_rules
        assert ledger[doc_id]["kept"] == (
            failed_rules.isdisjoint(CURRENT_POLICY.fatal) and len(failed_rules) <= 1
        )


def test_verdicts_agree_with_labels(spark, sample):
    tables = DuckDBTables(sample, verdicts=quality_ledger(spark, sample).toArrow())
    from_clause = "verdicts JOIN labels USING (doc_id) WHERE n_words >= 20"
    pass_rates = index_by_key(
        tables.sql(
            f"SELECT quality, avg(kept::INT) AS share FROM {from_clause} GROUP BY 1"
        ),
        "quality",
    )
    assert pass_rates[1]["share"] > 0.97
    assert pass_rates[0]["share"] < 0.1


def test_ablations_match_reapplying_policy_without_rule(spark):
    ledger_df = build_ledger(
        documents(
            spark,
            [
                *enumerate([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()] * 2),
                *EDGE_CASE_DOCUMENTS,
            ],
        )
    )
    rows = apply_policy(ledger_df).collect()
    report = index_by_key(compute_ablations(ledger_df), "policy_version", "rule")

    def get_kept_word_counts(policy, ablated_rule=None):
        failures = [
            (set(row.failed_rules) - {ablated_rule}, row.n_words) for row in rows
        ]
        non_fatal = [
            (failed, n_words)
            for failed, n_words in failures
            if failed.isdisjoint(policy.fatal)
        ]
        return [
            n_words
            for failed, n_words in non_fatal
            if len(failed & set(policy.minor)) <= policy.tolerated
        ]

    for policy in POLICIES:
        for rule in RULES:
            baseline = get_kept_word_counts(policy)
            ablated = get_kept_word_counts(policy, rule)
            failure_count = sum(rule in row.failed_rules for row in rows)
            expected = [
                failure_count,
                len(baseline),
                len(ablated) - len(baseline),
                sum(ablated) - sum(baseline),
            ]
            assert list(report[policy.version, rule].values())[2:] == expected


def test_filter_preserves_columns_and_evaluates_udf_once_without_shuffle(spark):
    filtered_df = drop_low_quality(documents(spark, EDGE_CASE_DOCUMENTS))
    assert to_multiset(filtered_df) == expected_document_rows(
        [EDGE_CASE_DOCUMENTS[7], *EDGE_CASE_DOCUMENTS[9:15], EDGE_CASE_DOCUMENTS[16]]
    )
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_empty_input_returns_no_rows_and_unknown_rule_raises(spark):
    assert compute_ablations(build_ledger(documents(spark, []))).collect() == []
    with pytest.raises(ValueError):
        replace(CURRENT_POLICY, fatal=("no_such_rule",)).keeps()


def test_ablation_query_matches_ledger(spark, sample):
    ledger_rows = quality_ledger(spark, sample).collect()
    report = index_by_key(
        quality_ablations(spark, sample).filter(
            f"policy_version = '{CURRENT_POLICY.version}'"
        ),
        "rule",
    )
    for bit, rule in enumerate(RULES):
        assert report[rule]["docs_failing"] == sum(
            row.failure_bits >> bit & 1 for row in ledger_rows
        )
        assert report[rule]["docs_kept"] == sum(row.kept for row in ledger_rows)
