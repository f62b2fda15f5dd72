import math
import random
import re
from dataclasses import replace
from functools import reduce

import numpy as np
import pytest
import zstandard
from xxhash import xxh3_64_intdigest

from emberline.llm.language import identify_language, train_language_model
from emberline.llm.queries import language_id, toxicity_scores
from emberline.llm.sampling import stratified_sample
from emberline.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.compare import DuckDBTables, index_by_key
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    table,
    add_colliding_columns,
)

# These languages and insults are synthetic test data.
SYLLABLES = {
    "aa": "ka lo mi ren to an",
    "bb": "sch ung ei ber an zu",
    "cc": "жа ли ко ну ст ер",
}
INSULTS = ["grumbleton", "snerd", "blockwit", "flarb"]


def insulting(seed, words):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for position in rng.sample(range(words), 2 + words // 50):
        tokens[position] = rng.choice(INSULTS)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (lang, prose(seed, 100, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    rows += [(None, "unlabelled"), ("dd", None), ("dd", ""), ("dd", "123"), rows[0]]
    return train_language_model(
        add_colliding_columns(table(spark, rows, "lang string, text string")),
        steps=5000,
    )


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(int(seed % 50 == 0), prose(seed, 20)) for seed in range(2000)] + [
        (0, prose(1, 20))
    ] * 500
    labelled_df = table(
        spark,
        [*rows, (2, "x" * 50_000), (None, "text"), (3, None)],
        "label int, text string",
    )
    strata = stratified_sample(labelled_df, 9000)
    assert strata == stratified_sample(labelled_df.repartition(7), 9000)
    assert {label: stratum.rows for label, stratum in strata.items()} == {
        0: 2460,
        1: 40,
        2: 1,
    }
    for _, texts in strata.values():
        assert len(set(texts)) == len(texts)
        assert len("".join(texts[:-1]).encode()) < 3000 <= len("".join(texts).encode())


def test_language_id_accuracy_on_held_out_sample(spark, sample):
    tables = DuckDBTables(sample, found=language_id(spark, sample).toArrow())
    rows = tables.sql(
        "FROM found JOIN documents USING (doc_id) WHERE held_out"
    ).to_pylist()
    assert 250 < len(rows) < 400
    assert sum(
        row["lang"] == row["lang_pred"] and not row["rejected"] for row in rows
    ) >= 0.98 * len(rows)


def test_language_id_uses_full_text_and_rejects_uncertain_predictions(
    spark, language_model
):
    mostly_bb_text = (
        f"{prose(1, 3000, SYLLABLES['aa'])} {prose(2, 30_000, SYLLABLES['bb'])}"
    )
    rows = [
        (1, mostly_bb_text),
        (2, prose(99, 9, SYLLABLES["cc"]).upper()),
        (3, "未知の文字だけの文章"),
        (4, "an"),
    ]
    predictions = index_by_key(
        identify_language(documents(spark, rows), language_model), "doc_id"
    )
    assert [
        (predictions[doc_id]["lang_pred"], predictions[doc_id]["rejected"])
        for doc_id in (1, 2)
    ] == [("bb", False), ("cc", False)]
    assert predictions[3]["rejected"] and predictions[3]["lang_pred"] in SYLLABLES
    assert predictions[4]["score"] < 0.9


def test_edge_cases_are_undetermined_only_when_they_have_no_letters(
    spark, language_model
):
    assert language_model.languages == tuple(SYLLABLES)
    predictions = identify_language(
        documents(spark, EDGE_CASE_DOCUMENTS), language_model
    ).collect()
    for (doc_id, text), row in zip(EDGE_CASE_DOCUMENTS, predictions, strict=True):
        assert row.doc_id == doc_id and 0 <= row.score <= 1
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, text or "")))
        )


def test_language_scores_match_reference_and_ties_pick_first_language(
    spark, language_model
):
    def reference_probabilities(text):
        padded_words = [
            f" {word} ".encode()
            for word in re.findall("[a-z\x80-\U0010ffff]+", text.lower())
        ]
        subwords = [
            word[start : start + size]
            for word in padded_words
            for size in (2, 3, 4, 5)
            for start in range(len(word) - size + 1)
        ]
        buckets = [
            reduce(lambda acc, byte: (acc * 257 + byte) * 0x9E3779B1 % 2**32, subword)
            >> 16
            for subword in subwords
        ]
        logits = (
            language_model.embeddings[buckets].astype(float).mean(axis=0)
            @ language_model.weights
        )
        exp_logits = np.exp((logits - logits.max()) / language_model.temperature)
        return exp_logits / exp_logits.sum()

    texts = [
        prose(seed, 1 + seed % 9, " ".join(SYLLABLES.values()) + " 7 ,") + " An"
        for seed in range(60)
    ]
    for row in identify_language(
        documents(spark, enumerate(texts)), language_model
    ).collect():
        expected = reference_probabilities(texts[row.doc_id])
        assert (row.lang_pred, row.score) == (
            list(SYLLABLES)[expected.argmax()],
            pytest.approx(expected.max(), abs=1e-4),
        )
    zero_weight_model = replace(language_model, weights=0 * language_model.weights)
    assert identify_language(documents(spark, [(1, "ung")]), zero_weight_model).first()[
        1:3
    ] == ("aa", pytest.approx(1 / 3))


def test_toxicity_scores_match_independent_compression_of_each_window(spark):
    padding = bytes(range(32))
    compression_params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, window_log=18, hash_log=18, min_match=5
    )

    def encode_words(words):
        hashes = (
            n
            for word in words
            for n in (2**64 + ~xxh3_64_intdigest(word[:5]), xxh3_64_intdigest(word))
        )
        return b"".join(n.to_bytes(8, "little") for n in hashes) + padding

    def compressed_size(window, dictionary_content):
        dictionary = zstandard.ZstdCompressionDict(
            dictionary_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=compression_params)
        return len(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=compression_params
            ).compress(window)
        )

    def reference_score(text):
        words = text.encode().split()
        windows = [
            encode_words(words[start : start + 12])
            for start in range(0, len(words), 12)
        ]
        savings = [
            compressed_size(window, dictionaries[0])
            - compressed_size(window, dictionaries[1])
            for window in windows
        ]
        total = sum(saving for saving in savings if saving > 2)
        return 1 / (
            1
            + math.exp(
                3 - math.log1p(total) - 0.5 * math.sqrt(total / (len(windows) + 1))
            )
        )

    dictionaries = encode_words([b"the", b"und"]), encode_words(
        [word.encode() for word in INSULTS]
    )
    texts = [
        make_text(seed, 5 + 9 * seed)
        for seed in range(20)
        for make_text in (prose, insulting)
    ]
    scored_df = score_toxicity(
        documents(spark, enumerate(texts)),
        ToxicityModel(dictionaries, 2, np.array([-3, 1, 0.5])),
    )
    assert dict(scored_df.collect()) == pytest.approx(
        dict(enumerate(map(reference_score, texts)))
    )
    assert len(set(map(reference_score, texts))) > 9


def test_stratified_sample_supports_high_cardinality_labels(spark):
    assert (
        len(
            stratified_sample(
                spark.range(1500).selectExpr("id AS label", "string(id) AS text"),
                10_000,
            )
        )
        == 1500
    )


def test_toxicity_precision_and_recall_on_held_out_sample(spark, samples):
    data_dir = str(samples / "sf0.1")
    tables = DuckDBTables(data_dir, found=toxicity_scores(spark, data_dir).toArrow())
    rows = tables.sql(
        "FROM found JOIN labels USING (doc_id) WHERE held_out"
    ).to_pylist()
    true_positives = sum(row["toxic"] and row["predicted"] for row in rows)
    assert true_positives > 0.9 * sum(row["toxic"] for row in rows)
    assert true_positives > 0.9 * sum(row["predicted"] for row in rows)


def test_toxicity_is_detected_anywhere_in_text_and_edge_cases_score_low(spark):
    rows = [(1, insulting(seed, 30 + 3 * seed)) for seed in range(100)] + [
        (1, insulting(0, 30))
    ] * 50
    rows += [(0, prose(seed, seed - 170)) for seed in range(200, 500)]
    rows += [(None, "snerd"), (1, None), (7, "x"), (0, "!")]
    model = train_toxicity_model(
        add_colliding_columns(table(spark, rows, "toxic int, text string"))
    )
    toxic_rows = [
        (1, insulting(900, 80).upper().replace(" ", "» «")),
        (2, f"{prose(901, 1500)} {insulting(902, 1500)}"),
    ]
    scores = [
        row.score
        for row in score_toxicity(
            documents(spark, toxic_rows + EDGE_CASE_DOCUMENTS), model
        ).collect()
    ]
    assert len(scores) == 2 + len(EDGE_CASE_DOCUMENTS)
    assert (
        0 <= min(scores)
        and max(scores[2:]) < 0.3 < min(scores[:2])
        and max(scores) <= 1
    )


def test_models_handle_empty_or_single_class_training_data(spark):
    empty_df = table(spark, [], "doc_id bigint, text string, lang string, toxic int")
    empty_language_model = train_language_model(empty_df)
    empty_toxicity_model = train_toxicity_model(empty_df)
    single_doc_df = documents(spark, [(1, "some words")])
    assert tuple(identify_language(single_doc_df, empty_language_model).first()) == (
        1,
        "und",
        0,
        True,
    )
    assert score_toxicity(single_doc_df, empty_toxicity_model).first().score == 0.5
    assert (
        identify_language(empty_df, empty_language_model).collect()
        == score_toxicity(empty_df, empty_toxicity_model).collect()
        == []
    )
    negatives_only_model = train_toxicity_model(
        table(
            spark, [(0, prose(seed, 9)) for seed in range(9)], "toxic int, text string"
        )
    )
    assert score_toxicity(single_doc_df, negatives_only_model).first().score < 0.3
