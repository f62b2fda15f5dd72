"""Toxicity scoring based on compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Each text is split into
windows, and each window is compressed with both. A window's *saving* is its compressed size with the
non-toxic dictionary minus its size with the toxic one. Savings above a calibrated threshold are summed
and converted to a probability.

Even a toxic text has few toxic words, and on raw bytes their signal is masked by random matches on
syllables and common words. Each word is therefore encoded as two fixed-width hash codes, one for its
stem and one for the full word, which avoids partial matches. Each dictionary is trained only on the
codes that are significantly more frequent in its class than in the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame

from emberline.functions.batches import arrow_udf_column
from emberline.llm.arrays import shingle_hashes, values_of, word_hashes
from emberline.llm.sampling import stratified_sample

WINDOW_CODES = 24
STEM_BYTES = 5
DICTIONARY_BYTES = 1 << 16
# Minimum frequency ratio between classes and minimum log-likelihood ratio for a code to be discriminative.
_MIN_LIFT = 4
_MIN_EVIDENCE = 6
_SKETCH_CODES, _SKETCH_SIZE = 6, 16
_NUM_FOLDS = 5
_CANDIDATE_THRESHOLDS = range(8)
# Zstandard stores a block uncompressed unless it saves enough. This suffix on windows and dictionaries ensures it does.
_SUFFIX_BYTES = bytes(range(32))
# The three initial repeat offsets, which separate a dictionary's entropy tables from its content.
_END_OF_TABLES = np.array([1, 4, 8], "<u4").tobytes()
_NON_ASCII_SEPARATORS = regex.compile(r"[^\w\x00-\x7f]")
_ASCII_SEPARATORS = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class ToxicityModel:
    """The non-toxic and toxic dictionaries, the per-window savings threshold and the logistic regression coefficients."""

    dictionaries: tuple[bytes, bytes]
    threshold: int
    coefficients: np.ndarray


def train_toxicity_model(
    labelled_df: DataFrame, sample_bytes: int = 16 << 20
) -> ToxicityModel:
    """Train a model on the ``text`` and ``toxic`` columns, using a sample of up to about ``sample_bytes``.

    Rows with null or empty text or a label other than 0 or 1 are dropped, and near-duplicates count once.
    The threshold and coefficients are calibrated on out-of-fold savings, reweighted to the original
    class distribution. If a class is missing, the model predicts a constant: close to the label
    of the remaining class, or 0.5 if both are missing.
    """
    sample = stratified_sample(
        labelled_df.selectExpr("int(toxic) AS label", "text").filter("label IN (0, 1)"),
        sample_bytes,
    )
    texts_by_label = {
        label: list(_skip_near_duplicates(map(_encode_words, stratum.texts)))
        for label, stratum in sample.items()
    }
    texts = [codes for label_texts in texts_by_label.values() for codes in label_texts]
    labels = np.array(
        [label for label, label_texts in texts_by_label.items() for _ in label_texts],
        np.int64,
    )
    weights = np.array(
        [sample[label].rows / len(texts_by_label[label]) for label in labels]
    )
    train = _make_dictionary_trainer(texts, labels)
    dictionaries = train(np.ones(len(texts), bool))
    if len(sample) < 2:
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        return ToxicityModel(dictionaries, 0, np.array([np.log(odds), 0, 0]))

    savings, fold_ids = {}, np.arange(len(texts)) % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        compute_savings = _make_savings_scorer(train(fold_ids != fold))
        savings |= {
            i: compute_savings(texts[i])
            for i in np.flatnonzero(fold_ids == fold).tolist()
        }
    fits = {}
    for threshold in _CANDIDATE_THRESHOLDS:
        features = np.array(
            [_extract_features(savings[i], threshold) for i in range(len(texts))]
        )
        fits[threshold] = _fit_logistic_regression(features, labels, weights)
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return ToxicityModel(dictionaries, best_threshold, fits[best_threshold][1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full text is toxic, for each row.

    Null or empty text gets the same score as a text with no window above the threshold. The score
    depends only on the text, so null ids, duplicate rows and other columns do not affect it. Empty
    input returns no rows. No shuffle is required.
    """

    def score(texts: pa.Array) -> pa.Array:
        compute_savings = _make_savings_scorer(model.dictionaries)
        features = [
            _extract_features(compute_savings(_encode_words(text)), model.threshold)
            for text in values_of(texts)
        ]
        return pa.array(
            _sigmoid(
                np.reshape(features, (-1, len(model.coefficients))) @ model.coefficients
            )
        )

    return docs.select(
        "doc_id", arrow_udf_column(score, "double", "coalesce(text, '')").alias("score")
    )


def _encode_words(text: str) -> np.ndarray:
    normalized = text if text.isascii() else _NON_ASCII_SEPARATORS.sub(" ", text)
    words = normalized.lower().encode().translate(_ASCII_SEPARATORS).split()
    return np.column_stack(
        [~word_hashes([word[:STEM_BYTES] for word in words]), word_hashes(words)]
    ).ravel()


def _skip_near_duplicates(texts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Skip near-duplicates of earlier texts. Otherwise every word of a heavily duplicated text would look discriminative."""
    seen = set()
    for codes in texts:
        sketch = set(
            np.sort(shingle_hashes(codes, _SKETCH_CODES))[:_SKETCH_SIZE].tolist()
        )
        if 2 * len(sketch & seen) <= len(sketch):
            yield codes
        seen |= sketch


def _make_dictionary_trainer(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> Callable[[np.ndarray], tuple[bytes, bytes]]:
    """Return a function that trains both dictionaries on the texts selected by a boolean mask."""
    unique_codes = [np.unique(codes, return_counts=True)[0] for codes in texts]
    codes = np.concatenate([np.empty(0, np.uint64), *unique_codes])
    text_idx = np.repeat(np.arange(len(texts)), list(map(len, unique_codes)))
    vocabulary, vocab_idx = np.unique(codes, return_inverse=True)

    def train(train_mask: np.ndarray) -> tuple[bytes, bytes]:
        class_masks = [(train_mask & (labels == label))[text_idx] for label in (0, 1)]
        counts = [
            np.bincount(vocab_idx[mask], minlength=len(vocabulary))
            for mask in class_masks
        ]
        keep_masks = [
            class_masks[label]
            & _is_discriminative(counts[label], counts[1 - label])[vocab_idx]
            for label in (0, 1)
        ]
        return _train_dictionary(codes[keep_masks[0]]), _train_dictionary(
            codes[keep_masks[1]]
        )

    return train


def _is_discriminative(
    class_counts: np.ndarray, other_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the codes that are discriminative for a class, given their document frequencies in both classes."""
    prior = (class_counts.sum() + 1) / (class_counts.sum() + other_counts.sum() + 2)
    total_counts = np.maximum(class_counts + other_counts, 1)
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1) / total_counts / share)
        for count, share in ((class_counts, prior), (other_counts, 1 - prior))
    )
    return (class_counts / prior >= _MIN_LIFT * other_counts / (1 - prior)) & (
        log_likelihood_ratio >= _MIN_EVIDENCE
    )


def _train_dictionary(codes: np.ndarray) -> bytes:
    """Train a dictionary and return its raw content. The entropy tables are uninformative for hash codes and are dropped."""
    windows = _split_windows(codes) or [_SUFFIX_BYTES]
    # The trainer fails with too few samples, so repeat a short list.
    samples = windows * -(-16 // len(windows))
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=64, d=8, f=20, split_point=1.0
    )
    return dictionary.as_bytes().split(_END_OF_TABLES, 1)[-1] + _SUFFIX_BYTES


def _split_windows(codes: np.ndarray) -> list[bytes]:
    content = codes.tobytes()
    width = WINDOW_CODES * codes.itemsize
    return [
        content[start : start + width] + _SUFFIX_BYTES
        for start in range(0, len(content), width)
    ]


def _make_savings_scorer(
    dictionaries: tuple[bytes, bytes],
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes the compression saving for each window of an encoded text."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, window_log=18, hash_log=18, min_match=5
    )
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressors.append(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            )
        )

    def compute_savings(codes: np.ndarray) -> np.ndarray:
        windows = _split_windows(codes)
        non_toxic_sizes, toxic_sizes = (
            np.fromiter(map(len, map(compressor.compress, windows)), np.int64)
            for compressor in compressors
        )
        return non_toxic_sizes - toxic_sizes

    return compute_savings


def _extract_features(
    savings: np.ndarray, threshold: int
) -> tuple[float, float, float]:
    """Return the intercept term, and the log total and square-root density of the savings above ``threshold``."""
    total = savings[savings > threshold].sum()
    return 1.0, np.log1p(total), np.sqrt(total / (len(savings) + 1))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a weighted logistic regression and return its loss and coefficients.

    L2 regularization keeps the coefficients finite when the classes are separable.
    """
    weights = weights / weights.mean()
    ridge = 0.1 * np.eye(features.shape[1])
    coefficients = np.zeros(features.shape[1])
    for _ in range(25):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + ridge @ coefficients
        coefficients -= np.linalg.solve(
            features.T * (weights * probs * (1 - probs)) @ features + ridge, gradient
        )
    margins = (2 * labels - 1) * (features @ coefficients)
    return float(weights @ np.logaddexp(0, -margins)), coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
