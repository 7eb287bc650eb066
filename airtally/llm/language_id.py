"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded sample
with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty keeps them sparse. A holdout split
of the sample is used to calibrate the probabilities with temperature scaling (Guo et al., 2017).
"""

import sys
from dataclasses import dataclass
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    isnotnull,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from airtally.llm.expressions import clean_text
from airtally.llm.workers import Batches, map_batches, map_slices, iter_slices

UNDETERMINED = "und"
MAX_NGRAM = 3
# N-grams are hashed into a fixed number of features, which bounds the size of the model.
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Hold out every fifth example of each language.
_HOLDOUT_SLICE = slice(4, None, 5)
_AVERAGED_SNAPSHOTS = 30


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and FTRL hyperparameters.

    The sample is capped at ``max_examples`` distinct, untruncated texts and roughly ``sample_bytes``.
    Both limits are split evenly across languages. Exceeding ``max_languages`` raises an error.
    """

    max_examples: int = 4_000
    sample_bytes: int = 32 << 20
    max_languages: int = 256
    epochs: int = 2
    alpha: float = 1.0
    beta: float = 0.01
    l1: float = 0.005
    l2: float = 0.1


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted model with one weight per feature and language, stored before temperature scaling."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def _count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram counts per text as a sparse matrix: row offsets, feature indices and counts."""
    # Padding produces blank n-grams between texts, which act as the model's intercept.
    padding = " " * (MAX_NGRAM - 1)
    padded = [padding + text.lower() + padding for text in texts]
    chars = np.frombuffer(
        "".join([*padded, padding]).encode(f"utf-32-{sys.byteorder[0]}e"),
        dtype=np.uint32,
    )
    chars = np.where(
        (chars < ord("a")) | ((chars > ord("z")) & (chars < 0x80)), ord(" "), chars
    )
    row_keys = np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS
    char_row_keys = np.repeat(row_keys, [len(text) for text in padded])
    hashes, keys = np.zeros_like(char_row_keys), []
    for offset in range(MAX_NGRAM):
        hashes = (
            (hashes >> 11) ^ hashes ^ chars[offset : offset + len(char_row_keys)]
        ) * _HASH_MULTIPLIER
        keys.append(char_row_keys | (hashes >> (32 - FEATURE_BITS)))
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        np.searchsorted(unique_keys, row_keys),
        (unique_keys & (FEATURES - 1)).astype(np.int32),
        counts,
    )


def _tf_idf(
    texts: list[str], idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF vectors with sublinear TF, in the sparse format of ``_count_ngrams``."""
    starts, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(np.add.reduceat(values * values, starts))
    return (
        starts,
        features,
        values / np.repeat(norms, np.diff(starts, append=len(values))),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _compute_idf(labelled: DataFrame, n_texts: int) -> np.ndarray:
    def count_doc_frequencies(batches: Batches) -> Batches:
        totals = np.zeros(FEATURES, dtype=np.int64)
        for texts in (texts for batch in batches for texts in iter_slices(batch[0])):
            totals += np.bincount(
                _count_ngrams(texts.to_pylist())[1], minlength=FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    partial_counts = map_batches(
        labelled.select("text"), count_doc_frequencies, "feature long, texts long"
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_frequencies = np.zeros(FEATURES)
    doc_frequencies[total_counts["feature"].to_numpy()] = total_counts[
        "texts"
    ].to_numpy()
    return (1 + np.log((1 + n_texts) / (1 + doc_frequencies))).astype(np.float32)


def _compute_language_stats(labelled: DataFrame) -> DataFrame:
    """Count rows, distinct texts and distinct-text bytes per language, without shuffling the text."""
    text_counts = labelled.groupBy(
        "lang", xxhash64("text"), octet_length("text").alias("bytes")
    ).count()
    return text_counts.groupBy("lang").agg(F.sum("count"), count("*"), F.sum("bytes"))


def _sample_texts(labelled: DataFrame, rates: dict[str, float], limit: int) -> pa.Table:
    """Sample distinct texts by hash at per-language rates, ordered by their rate-scaled hash."""
    rate = create_map(*(lit(item) for entry in rates.items() for item in entry))[
        col("lang")
    ]
    sample_key = shiftrightunsigned(xxhash64("text"), 11) / (1 << 53) / rate
    return (
        labelled.where(sample_key < 1)
        .distinct()
        .orderBy(sample_key, "lang")
        .limit(limit)
        .toArrow()
    )


Example = tuple[np.ndarray, np.ndarray, int]


def _build_examples(
    sample: pa.Table, languages: list[str], idf: np.ndarray
) -> list[Example]:
    vectors = []
    for texts in iter_slices(sample["text"].combine_chunks()):
        starts, features, values = _tf_idf(texts.to_pylist(), idf)
        vectors += [
            (features[start:stop], values[start:stop])
            for start, stop in pairwise([*starts, None])
        ]
    return [
        (*vector, languages.index(lang))
        for vector, lang in zip(vectors, sample["lang"].to_pylist())
    ]


def _stratified_split(examples: list[Example]) -> tuple[list[Example], list[Example]]:
    """Split examples into training and holdout sets, interleaving languages evenly in the training set.

    Online learning favours recent examples, so a consecutive run of one language would bias the model.
    """
    keyed_examples, holdout = [], []
    for label in sorted({label for *_, label in examples}):
        stratum = [example for example in examples if example[2] == label]
        holdout += stratum[_HOLDOUT_SLICE]
        del stratum[_HOLDOUT_SLICE]
        keyed_examples += [
            ((i + 0.5) / len(stratum), example) for i, example in enumerate(stratum)
        ]
    return [
        example for _, example in sorted(keyed_examples, key=itemgetter(0))
    ], holdout


def _fit_ftrl(
    examples: list[Example], n_classes: int, config: TrainingConfig
) -> np.ndarray:
    """Fit FTRL weights, averaging last-epoch snapshots for stability while keeping the final sparsity."""
    z, sq_grad_sum, weight_sum = np.zeros((3, FEATURES, n_classes), dtype=np.float32)
    n_steps = len(examples) * config.epochs
    snapshot_steps = range(
        n_steps, n_steps - len(examples), -max(1, len(examples) // _AVERAGED_SNAPSHOTS)
    )

    def compute_weights(z: np.ndarray, sq_grad_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -config.l1, config.l1) - z
        return soft_thresholded / (
            (config.beta + np.sqrt(sq_grad_sum)) / config.alpha + config.l2
        )

    for step, (features, values, label) in enumerate(examples * config.epochs, start=1):
        old_z = z[features]
        old_sq_sum = sq_grad_sum[features]
        weights = compute_weights(old_z, old_sq_sum)
        error = _softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        new_sq_sum = old_sq_sum + gradient * gradient
        z[features] = (
            old_z
            + gradient
            - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / config.alpha * weights
        )
        sq_grad_sum[features] = new_sq_sum
        if step in snapshot_steps:
            weight_sum += compute_weights(z, sq_grad_sum)
    return np.where(np.abs(z) > config.l1, weight_sum / max(1, len(snapshot_steps)), 0)


def _fit_temperature(examples: list[Example], weights: np.ndarray) -> float:
    """Find the temperature minimizing log loss. Label smoothing avoids collapse to 0 at perfect accuracy."""
    if not examples:
        return 1.0
    logits = np.array(
        [values @ weights[features] for features, values, _ in examples],
        dtype=np.float64,
    )
    n_examples, n_classes = logits.shape
    targets = (
        n_examples * np.eye(n_classes)[[label for *_, label in examples]] + 1
    ) / (n_examples + n_classes)

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return -np.sum(
            targets * (scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True))
        )

    return float(min(np.geomspace(0.05, 20, 121), key=log_loss))


def train_language_classifier(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageClassifier:
    """Fit a classifier using only the ``text`` and ``lang`` columns of ``docs``.

    Rows with a null language or no letters are skipped. Duplicate rows all count towards document
    frequencies, but the sample is deduplicated so they cannot displace other texts. If no usable rows
    remain, returns an empty model with no languages.
    """
    labelled = docs.select("lang", clean_text().alias("text"))
    labelled = labelled.where(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    stats = (
        _compute_language_stats(labelled).orderBy("lang").take(config.max_languages + 1)
    )
    if len(stats) > config.max_languages:
        raise ValueError(f"There are more than {config.max_languages} languages")
    if not stats:
        return LanguageClassifier(
            (), np.ones(FEATURES, np.float32), np.zeros((FEATURES, 0), np.float32), 1.0
        )

    idf = _compute_idf(labelled, sum(n_rows for _, n_rows, *_ in stats))
    rates = {
        lang: min(
            len(stats), config.max_examples / n_texts, config.sample_bytes / n_bytes
        )
        / len(stats)
        for lang, _, n_texts, n_bytes in stats
    }
    examples = _build_examples(
        _sample_texts(labelled, rates, config.max_examples), list(rates), idf
    )
    train, holdout = _stratified_split(examples)
    weights = _fit_ftrl(train, len(rates), config)
    return LanguageClassifier(
        tuple(rates), idf, weights, _fit_temperature(holdout, weights)
    )


def predict_language(
    spark: SparkSession, model: LanguageClassifier, text: Column | str = "text"
) -> Column:
    """Return a struct of the predicted language (``lang_pred``) and its calibrated probability (``score``).

    Ties resolve to the language that sorts first. Returns "und" with a score of 0 if the text is null
    or has no letters, or if the model has no languages.
    """
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    # Broadcast only the nonzero weight rows. All other features map to a shared row of zeros.
    is_active = model.weights.any(axis=1)
    table = np.vstack(
        [np.zeros_like(model.weights[:1]), model.weights[is_active] / model.temperature]
    )
    model_bc = spark.sparkContext.broadcast(
        (model.idf, np.cumsum(is_active, dtype=np.int32) * is_active, table)
    )
    labels = np.array(model.languages, dtype=object)

    def predict(batch: pa.Array) -> pa.StructArray:
        (idf, feature_to_row, weights), texts = model_bc.value, batch.to_pylist()
        starts, features, values = _tf_idf(texts, idf)
        row_indices = feature_to_row[features]
        logits = [
            values[a:b] @ weights.take(row_indices[a:b], axis=0)
            for a, b in pairwise([*starts, None])
        ]
        probs = _softmax(np.array(logits, dtype=np.float64))
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = pa.array(
            np.where(has_letters, labels[probs.argmax(axis=1)], UNDETERMINED),
            pa.string(),
        )
        return pa.StructArray.from_arrays(
            [predictions, probs.max(axis=1) * has_letters], ["lang_pred", "score"]
        )

    return map_slices(clean_text(text), predict, "lang_pred string, score double")


def filter_by_language(
    docs: DataFrame,
    model: LanguageClassifier,
    min_score: float = 0.65,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with at least ``min_score``, preserving all columns.

    ``languages`` defaults to all of the model's languages. Texts that are null or have no letters are
    dropped; if the model has no languages, all other rows are kept. Duplicate rows get the same result.
    """
    if not model.languages:
        return docs.where(clean_text().rlike(r"\p{L}"))
    prediction = predict_language(docs.sparkSession, model)
    allowed_languages = list(model.languages) if languages is None else languages
    return docs.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
