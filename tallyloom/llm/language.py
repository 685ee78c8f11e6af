"""Language identification by averaged subword embeddings and a linear softmax (Joulin et al., 2017).

The model is trained by stochastic gradient descent on a bounded sample. It has a fixed size, is serialized with the
tasks and scores each full text independently, so inference needs no shuffle.
"""

import zlib
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyloom.execution import spread
from tallyloom.functions.columns import ColumnLike
from tallyloom.llm.documents import null_to_empty
from tallyloom.operators.sampling import hash_uniform

UNDETERMINED = "und"
MAX_TRAINING_DOCUMENTS = 12_000
MIN_CONFIDENCE = 0.6

_BUCKET_BITS = 16
_DIMENSIONS = 16
_MAX_SUBWORD_BYTES = 4
_STEPS = 1500
_EXAMPLES_PER_STEP = 32
_SUBWORDS_PER_STEP = 48
_LEARNING_RATE = 0.5
_CALIBRATION_EVERY = 5
_CALIBRATION_LENGTHS = (4, 16, 64, 256)
_SUBWORDS_PER_LOOKUP = 1 << 13
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_NON_LETTER_TO_SPACE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
_LETTER = regex.compile(r"\p{L}")


def hash_subwords(text: str) -> np.ndarray:
    """Return the hash buckets of all 2- to 4-byte n-grams in the lowercased words, including word boundaries.

    Returns an empty array if the text contains no letters.
    """
    if not _LETTER.search(text):
        return np.empty(0, np.uint32)
    words = text.lower().encode().translate(_NON_LETTER_TO_SPACE_TABLE).split()
    data = np.frombuffer(b" %b " % b" ".join(words), np.uint8)
    ngrams = data.astype(np.uint32)
    within_word = np.ones(len(data) - 1, bool)
    subwords = []
    for size in range(2, _MAX_SUBWORD_BYTES + 1):
        ngrams = ngrams[:-1] << 8 | data[size - 1 :]
        subwords.append(ngrams[within_word])
        within_word = within_word[:-1] & (data[size - 1 : -1] != _SPACE)
    return np.concatenate(subwords) * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings, one weight vector per language, and softmax calibration parameters.

    The logits of a text with n subwords are multiplied by ``sharpness * n / (n + half_evidence)``, because the mean
    of a few embeddings is less reliable than that of many.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0

    def probabilities(
        self, mean_embeddings: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        """Return the calibrated probability of each language for each mean embedding."""
        logit_scale = (
            self.sharpness * n_subwords / np.maximum(n_subwords + self.half_evidence, 1)
        )
        return _softmax(mean_embeddings @ self.weights * logit_scale[:, None])

    def predict(
        self, text: ColumnLike, min_confidence: float = MIN_CONFIDENCE
    ) -> Column:
        """Return a struct of ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

        A text is rejected if its score is below ``min_confidence``; it still gets the most likely language, with ties
        broken by sort order. A text that is null or has no letters is ``und`` with score 0 and is rejected. A model
        trained without labels predicts ``und`` for every text and rejects only those that are null or have no letters.
        """

        @F.arrow_udf("lang_pred string, score double, rejected boolean")
        def identify(texts: pa.Array) -> pa.Array:
            means, counts = self._mean_embeddings(texts)
            langs = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            rejected = counts == 0
            if self.languages:
                has_subwords = counts > 0
                probabilities = self.probabilities(
                    means[has_subwords], counts[has_subwords]
                )
                langs[has_subwords] = np.array(self.languages, object)[
                    probabilities.argmax(axis=1)
                ]
                scores[has_subwords] = probabilities.max(axis=1)
                rejected |= scores < min_confidence
            fields = [
                pa.array(langs, pa.string()),
                pa.array(scores),
                pa.array(rejected),
            ]
            return pa.StructArray.from_arrays(
                fields, ["lang_pred", "score", "rejected"]
            )

        return identify(null_to_empty(text))

    def _mean_embeddings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sums = np.zeros((len(texts), _DIMENSIONS))
        counts = np.zeros(len(texts))
        ones = np.ones(_SUBWORDS_PER_LOOKUP, np.float32)
        for row, text in enumerate(texts):
            buckets = hash_subwords(text.as_py())
            counts[row] = len(buckets)
            for start in range(0, len(buckets), _SUBWORDS_PER_LOOKUP):
                chunk = buckets[start : start + _SUBWORDS_PER_LOOKUP]
                sums[row] += ones[: len(chunk)] @ self.embeddings.take(chunk, axis=0)
        return sums / np.maximum(counts, 1)[:, None], counts


def _pack_subword_counts(text: str) -> bytes:
    """Return the compressed bucket counts of a text. The number of buckets bounds the size, even for long texts."""
    buckets, counts = np.unique(hash_subwords(text), return_counts=True)
    encoded = np.append(np.diff(buckets, prepend=0), counts).astype(np.uint32)
    # Group bytes by significance: the high bytes are nearly all zero and compress best when contiguous.
    return zlib.compress(encoded.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _sample_subwords(
    packed: bytes, shape: tuple[int, ...], rng: np.random.Generator
) -> np.ndarray:
    encoded = (
        np.frombuffer(zlib.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view(np.uint32)
    )
    buckets, cum_counts = encoded.reshape(2, -1).cumsum(axis=1, dtype=np.int64)
    return buckets[
        cum_counts.searchsorted(rng.integers(cum_counts[-1], size=shape), "right")
    ].astype(np.uint16)


def _sample_examples(
    labelled_df: DataFrame, max_documents: int, seed: int
) -> list[Row]:
    """Collect a deterministic sample of distinct texts, roughly balanced by language, as packed subword ``counts``."""

    @F.arrow_udf("binary")
    def count_subwords(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_pack_subword_counts(text.as_py()) for text in texts], pa.binary()
        )

    df = labelled_df.select(
        F.col("lang").cast("string"), null_to_empty("text").alias("text")
    ).dropna()
    df = df.where(F.col("text").rlike(_LETTER.pattern)).withColumn(
        "lot", hash_uniform(["text"], seed)
    )
    lang_counts = df.select("lang", "lot").distinct().groupBy("lang").count()
    fraction = max_documents / F.count("*").over(Window.partitionBy()) / F.col("count")
    fractions = (
        lang_counts.orderBy(F.desc("count"), "lang")
        .limit(max_documents)
        .select("lang", fraction.alias("share"))
    )
    return sorted(
        df.join(F.broadcast(fractions), "lang")
        .withColumn("lot", F.col("lot") / F.col("share"))
        .where(F.col("lot") < 1)
        .distinct()
        .select("lang", "lot", count_subwords("text").alias("counts"))
        .orderBy("lot", "lang")
        .limit(max_documents)
        .collect()
    )


def _descend(
    model: LanguageModel,
    examples: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy in place with SGD. Each step subsamples subwords, for robustness to short texts."""
    indices = rng.integers(len(examples), size=_STEPS * _EXAMPLES_PER_STEP)
    samples = [
        _sample_subwords(packed, (n, _SUBWORDS_PER_STEP), rng)
        for packed, n in zip(examples, np.bincount(indices))
    ]
    inputs = np.concatenate(samples)[indices.argsort(kind="stable").argsort()]
    learning_rates = np.linspace(
        _LEARNING_RATE, 0, _STEPS, endpoint=False, dtype=np.float32
    )
    for lr, rows, buckets in zip(
        learning_rates, np.split(indices, _STEPS), np.split(inputs, _STEPS)
    ):
        means = model.embeddings[buckets].mean(axis=1)
        errors = _softmax(means @ model.weights)
        errors[np.arange(len(rows)), labels[rows]] -= 1
        updates = np.repeat(
            errors @ model.weights.T * (lr / _SUBWORDS_PER_STEP),
            _SUBWORDS_PER_STEP,
            axis=0,
        )
        flat_indices = buckets.astype(int).reshape(-1, 1) * _DIMENSIONS + np.arange(
            _DIMENSIONS
        )
        np.subtract.at(model.embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        model.weights[:] -= lr * means.T @ errors / len(rows)


def _calibrate(
    model: LanguageModel,
    examples: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> LanguageModel:
    """Grid-search the calibration with the lowest log loss on held-out examples, each sampled at several lengths."""
    lengths = _CALIBRATION_LENGTHS
    samples = [_sample_subwords(packed, (max(lengths),), rng) for packed in examples]
    means = np.array(
        [
            model.embeddings[buckets[:length]].mean(axis=0)
            for length in lengths
            for buckets in samples
        ]
    )
    counts = np.repeat(lengths, len(examples))
    targets = np.tile(labels, len(lengths))

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(means, counts)[np.arange(len(targets)), targets]
            + 1e-12
        ).mean()

    grid = product(np.geomspace(0.25, 4, 17), [0, 2, 4, 8, 16, 32, 64])
    return min(
        (
            replace(model, sharpness=scale, half_evidence=midpoint)
            for scale, midpoint in grid
        ),
        key=log_loss,
    )


def fit_language_model(
    labelled_df: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS, seed: int = 0
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with a null label or no letters.

    The sample holds at most ``max_documents`` full texts, stored as subword counts, regardless of table size.
    Every fifth example of each language is held out to calibrate the scores. Duplicate rows count once, and the
    result does not depend on the partitioning. If no row is usable, the model has no languages.
    """
    sample = _sample_examples(labelled_df, max_documents, seed)
    rng = np.random.default_rng(seed)
    languages, labels = np.unique(
        np.array([row.lang for row in sample], object), return_inverse=True
    )
    # Initialize embeddings to zero so that subwords unseen in training do not favour any language.
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(0, 0.5, (_DIMENSIONS, len(languages))).astype(np.float32)
    model = LanguageModel(languages.tolist(), embeddings, weights)
    if not model.languages:
        return model
    examples = np.array([row.counts for row in sample], object)
    is_holdout = (
        np.arange(len(labels)) - np.searchsorted(labels, labels) + 1
    ) % _CALIBRATION_EVERY == 0
    _descend(model, examples[~is_holdout], labels[~is_holdout], rng)
    return (
        _calibrate(model, examples[is_holdout], labels[is_holdout], rng)
        if is_holdout.any()
        else model
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Filter out rows whose ``text`` the model rejects, leaving all columns unchanged."""
    return spread(docs).where(~model.predict("text", min_confidence)["rejected"])
