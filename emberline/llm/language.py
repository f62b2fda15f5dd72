"""Language identification using averaged subword embeddings and a linear softmax classifier.

Subwords are byte n-grams of the lowercased words, with a boundary marker at each end of a word.
They are hashed into an embedding table, following Joulin et al., "Bag of Tricks for Efficient Text
Classification" (2017). The model is trained on a bounded sample and has a fixed size, so inference
is a single pass over the full texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from emberline.functions.batches import arrow_udf_column, numbers
from emberline.llm.arrays import get_bytes_and_offsets
from emberline.llm.sampling import stratified_sample

UNDETERMINED_LANG = "und"
SUBWORD_BYTES = (2, 3, 4, 5)
BUCKET_BITS = 16
# Passage lengths, in words, for training and calibration. They vary so that the model also handles short texts.
PASSAGE_WORDS = (1, 2, 4, 8, 16, 32)
_CALIBRATION_STRIDE = 8
_BLOCK_BYTES = 1 << 16
_SPACE = ord(" ")
_BYTE_NORMALIZATION_TABLE = np.array(
    [code if code > 127 or chr(code).isalpha() else _SPACE for code in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``temperature`` scales the logits, and predictions scoring below ``threshold`` are rejected."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return one row of logits per text.

        The output layer is linear, so it is applied before pooling when that leaves fewer columns to average.
        """
        if len(self.languages) < len(self.weights):
            return _mean_pool(self.embeddings @ self.weights, texts)
        return _mean_pool(self.embeddings, texts) @ self.weights


def train_language_model(
    labelled_docs: DataFrame,
    sample_bytes: int = 4 << 20,
    dimensions: int = 16,
    steps: int = 30_000,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, using a sample of up to roughly ``sample_bytes``.

    Rows with a null ``lang`` or no letters are ignored, and duplicate texts count once. Every eighth
    text is held out from training to calibrate the temperature and to find the lowest threshold at
    which accepted predictions reach the target ``precision``. If there are no usable rows, the model
    has no languages.
    """
    sample = stratified_sample(
        labelled_docs.selectExpr("string(lang) AS label", "text"), sample_bytes
    )
    rng = np.random.default_rng(seed)
    languages = []
    train_examples = []
    calibration_examples = []
    for language, stratum in sample.items():
        usable_texts = [text for text in stratum.texts if any(map(str.isalpha, text))]
        for index, text in enumerate(usable_texts, 1):
            examples = (
                train_examples if index % _CALIBRATION_STRIDE else calibration_examples
            )
            examples.extend(
                (passage, len(languages)) for passage in _split_passages(text, rng)
            )
        languages.extend([language] * bool(usable_texts))

    # Initialize embeddings to zero so that subwords unseen in training do not favour any language.
    embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(size=(dimensions, len(languages))).astype(np.float32)
    model = LanguageModel(tuple(languages), embeddings, weights)
    if train_examples:
        _run_sgd(model, train_examples, steps, rng)
    return (
        _calibrate(model, calibration_examples, precision)
        if calibration_examples
        else model
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred``, its probability ``score`` and ``rejected`` for each row.

    Texts that are null or have no letters are labelled ``und``, scored 0 and rejected, as are all texts
    if the model has no languages. Ties are broken alphabetically. Predictions depend only on the text,
    so null ids, duplicate rows and other columns have no effect. Long texts are not truncated, and
    empty input returns no rows.
    """

    def predict(texts: pa.Array) -> pa.Array:
        is_classifiable = numbers(pc.match_substring_regex(texts, r"\pL")) & bool(
            model.languages
        )
        probabilities = (
            _softmax(model.logits(texts) / model.temperature)
            if model.languages
            else np.zeros((len(texts), 1))
        )
        lang_index = np.where(
            is_classifiable, probabilities.argmax(axis=1), len(model.languages)
        )
        score = np.where(is_classifiable, probabilities.max(axis=1), 0.0)
        columns = (
            pa.array([*model.languages, UNDETERMINED_LANG]).take(lang_index),
            score,
            ~is_classifiable | (score < model.threshold),
        )
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    prediction = arrow_udf_column(
        predict,
        "lang_pred string, score double, rejected boolean",
        "coalesce(text, '')",
    )
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def _hash_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the subwords' text indices (ascending) and hash buckets for each byte block and subword size."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    # Pad each text with a space at both ends so that no subword spans two texts.
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise("", lowercased, "", " ")
    )
    for block_start in range(0, len(data), _BLOCK_BYTES):
        codes = _BYTE_NORMALIZATION_TABLE[
            data[block_start : block_start + _BLOCK_BYTES + max(SUBWORD_BYTES) - 1]
        ]
        first_text, last_text = (
            np.searchsorted(
                offsets, [block_start, block_start + len(codes) - 1], "right"
            )
            - 1
        )
        text_indices = np.repeat(
            np.arange(first_text, last_text + 1),
            np.diff(
                offsets[first_text : last_text + 2].clip(
                    block_start, block_start + len(codes)
                )
            ),
        )
        is_letter = codes != _SPACE
        hashes = codes.astype(np.uint32)
        is_subword = is_letter[:-1] | is_letter[1:]
        for size in range(2, max(SUBWORD_BYTES) + 1):
            hashes = (hashes[:-1] * np.uint32(257) + codes[size - 1 :]) * np.uint32(
                0x9E3779B1
            )
            if size in SUBWORD_BYTES:
                positions = np.flatnonzero(is_subword[:_BLOCK_BYTES])
                yield text_indices[positions], (
                    hashes[positions] >> np.uint32(32 - BUCKET_BITS)
                ).astype(np.intp)
            is_subword = is_subword[:-1] & is_letter[size - 1 : -1]


def _mean_pool(table: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Average the rows of ``table`` over each text's subwords. Texts with no subwords get a zero vector."""
    columns = np.ascontiguousarray(table.T)
    sums = np.zeros((len(columns), len(texts)))
    counts = np.zeros(len(texts))
    for text_indices, buckets in _hash_subwords(texts):
        if len(text_indices):
            run_starts = np.flatnonzero(
                np.append(True, text_indices[1:] != text_indices[:-1])
            )
            counts[text_indices[run_starts]] += np.diff(
                run_starts, append=len(text_indices)
            )
            sums[:, text_indices[run_starts]] += [
                np.add.reduceat(column.take(buckets), run_starts) for column in columns
            ]
    return (sums / np.maximum(counts, 1)).T


def _split_passages(text: str, rng: np.random.Generator) -> Iterator[str]:
    words, start = text.split(), 0
    while start < len(words):
        length = PASSAGE_WORDS[rng.integers(len(PASSAGE_WORDS))]
        passage = " ".join(words[start : start + length])
        if any(map(str.isalpha, passage)):
            yield passage
        start += length


def _run_sgd(
    model: LanguageModel,
    examples: Sequence[tuple[str, int]],
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy in place, one example per step, with a learning rate that decays linearly to zero."""
    passages, labels = zip(*examples, strict=True)
    text_indices, buckets = map(
        np.concatenate, zip(*_hash_subwords(pa.array(passages)), strict=True)
    )
    end_offsets = np.cumsum(np.bincount(text_indices, minlength=len(passages)))
    bags = np.split(buckets[np.argsort(text_indices, kind="stable")], end_offsets[:-1])
    embeddings = model.embeddings
    weights = model.weights
    for step, example_index in enumerate(
        rng.integers(len(examples), size=steps).tolist()
    ):
        learning_rate = 1 - step / steps
        bag = bags[example_index]
        bag_embeddings = embeddings.take(bag, axis=0)
        hidden = bag_embeddings.sum(axis=0) / len(bag)
        error = _softmax(hidden @ weights)
        error[labels[example_index]] -= 1
        embeddings[bag] = bag_embeddings - (learning_rate / len(bag)) * (
            weights @ error
        )
        weights -= (0.1 * learning_rate) * hidden[:, None] * error


def _calibrate(
    model: LanguageModel, examples: Sequence[tuple[str, int]], precision: float
) -> LanguageModel:
    passages, labels = zip(*examples, strict=True)
    logits = model.logits(pa.array(passages))
    label_indices = (np.arange(len(labels)), np.array(labels))
    temperature = max(
        np.geomspace(0.25, 8, 31),
        key=lambda value: np.log(_softmax(logits / value)[label_indices] + 1e-9).sum(),
    )
    score = _softmax(logits / temperature).max(axis=1)
    descending_order = np.argsort(-score)
    cumulative_correct = np.cumsum(
        (logits.argmax(axis=1) == label_indices[1])[descending_order]
    )
    meets_precision = cumulative_correct >= precision * np.arange(1, len(labels) + 1)
    threshold = score[descending_order][meets_precision].min(initial=1)
    return replace(model, temperature=float(temperature), threshold=float(threshold))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
