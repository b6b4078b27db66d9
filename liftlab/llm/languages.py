"""Language identification with unigram models that marginalise over segmentations.

Each language has its own probabilities for the pieces of one fixed, public, byte-level vocabulary. A word's likelihood
is the sum over all of its segmentations, computed by the forward algorithm, and a text's is the product over its words.
The probabilities are trained by expectation-maximisation (EM), where each pass is an aggregation over word counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from liftlab.functions.expressions import aliased_columns
from liftlab.llm.documents import DOC_KEY, TEXT_OR_EMPTY, select_keyed_docs, drop_by_key
from liftlab.llm.kernels.lattice import (
    MIN_PROBABILITY,
    Lattice,
    Trie,
    dictionary_encode_words,
)
from liftlab.llm.tasks import (
    WorkerModelCache,
    read_ranks,
    slice_by_bytes,
    slice_text_batches,
)
from liftlab.llm.workspace import materialize
from liftlab.operators.skew import spread
from liftlab.scratch import checkpoint

UNDETERMINED = "und"

_SLICE_BYTES = 1 << 22
# Size budget for one lattice: bytes of distinct words times number of languages.
_LATTICE_CELLS = 1 << 21


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: the ``.tiktoken`` vocabulary, approximate sample size per language, and number of EM passes.

    ``smoothing`` is the fraction of each language's probability mass that is spread uniformly over all pieces. A
    pieces-by-languages table is broadcast to every worker, so more than ``most_languages`` distinct labels is an error.
    """

    vocabulary: str = "byte_bpe_multi_50k.tiktoken"
    documents_per_language: int = 2000
    passes: int = 3
    smoothing: float = 0.01
    most_languages: int = 512

    def __post_init__(self) -> None:
        if (
            min(self.documents_per_language, self.passes) < 1
            or not 0 <= self.smoothing < 1
        ):
            raise ValueError(
                "documents_per_language and passes must be positive, and smoothing from 0 to below 1"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the sorted languages, the vocabulary, and a pieces-by-languages probability table.

    A text's *surprise* is its negative log-likelihood per byte. ``usual_surprise`` holds the baseline for each
    language, measured on its training sample.
    """

    languages: list[str]
    pieces: list[bytes]
    probabilities: np.ndarray
    usual_surprise: np.ndarray


def _count_sampled_words(
    labelled_docs: DataFrame, doc_counts: list[tuple[str, int]], sample_size: int
) -> DataFrame:
    """Count each ``word`` per ``language`` index in a deterministic sample selected by text hash."""
    rows = [
        (name, index, sample_size / doc_count)
        for index, (name, doc_count) in enumerate(doc_counts)
    ]
    rates = labelled_docs.sparkSession.createDataFrame(
        pa.table(list(zip(*rows)), ["lang", "language", "rate"])
    )
    is_sampled = "shiftrightunsigned(xxhash64(text), 11) < rate * pow(2, 53)"
    sample = labelled_docs.join(broadcast(rates), "lang").filter(is_sampled)
    words = sample.select(
        "language", *aliased_columns(word=r"explode(split(text, '\\s+'))")
    )
    return checkpoint(spread(words.groupBy("language", "word").count(), "word"))


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in slice_text_batches(batches, _LATTICE_CELLS // 8, "word"):
        for language in batch["language"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _byte_lengths_with_space(words: pa.Array) -> np.ndarray:
    lengths = pc.binary_length(words).to_numpy()
    return lengths + (lengths > 0)


def _compute_expected_counts(
    word_counts: DataFrame, trie: WorkerModelCache[Trie], probs: np.ndarray
) -> np.ndarray:
    """Run one E-step: compute the expected count of each piece in each language under ``probs``."""
    broadcast_probs = word_counts.sparkSession.sparkContext.broadcast(probs)

    def count_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            expected = Lattice(batch["word"], trie.get()).expected_counts(
                broadcast_probs.value[:, language], batch["count"].to_numpy()
            )
            piece_ids = np.flatnonzero(expected)
            yield pa.record_batch(
                dict(
                    piece=piece_ids,
                    language=np.full(len(piece_ids), language),
                    uses=expected[piece_ids],
                )
            )

    partial_counts = word_counts.mapInArrow(
        count_pieces, "piece long, language long, uses double"
    )
    totals = (
        partial_counts.groupBy("piece", "language")
        .agg(*aliased_columns(uses="sum(uses)"))
        .toArrow()
    )
    counts = np.zeros(probs.shape)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    return counts


def _usual_surprise(
    word_counts: DataFrame, trie: WorkerModelCache[Trie], probs: np.ndarray
) -> np.ndarray:
    broadcast_probs = word_counts.sparkSession.sparkContext.broadcast(probs)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            log_probs = Lattice(batch["word"], trie.get()).log_likelihoods(
                broadcast_probs.value[:, language]
            )
            counts = batch["count"].to_numpy()
            totals = {
                "nats": -log_probs @ counts,
                "bytes": _byte_lengths_with_space(batch["word"]) @ counts,
            }
            yield pa.RecordBatch.from_pylist([{"language": language, **totals}])

    by_language = word_counts.mapInArrow(
        score_batches, "language long, nats double, bytes long"
    ).groupBy("language")
    surprises = dict(
        by_language.agg(*aliased_columns(surprise="sum(nats) / sum(bytes)")).collect()
    )
    return np.array(
        [surprises.get(language, np.inf) for language in range(probs.shape[1])]
    )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with no label or no words.

    Duplicate rows are counted each time. If there are no usable rows, the model has no languages.
    """
    pieces = sorted(
        {*read_ranks(config.vocabulary), *(bytes([byte]) for byte in range(256))}
        - {b""}
    )
    labelled_docs = docs.select(
        *aliased_columns(lang="string(lang)", text=TEXT_OR_EMPTY)
    ).filter(r"lang IS NOT NULL AND text RLIKE '\\S'")
    doc_counts = sorted(
        labelled_docs.groupBy("lang").count().take(config.most_languages + 1)
    )
    if len(doc_counts) > config.most_languages:
        raise ValueError(f"lang has more than {config.most_languages} values")

    probs = np.full((len(pieces), len(doc_counts)), 1 / len(pieces), np.float32)
    baseline_surprise = np.zeros(0)
    if doc_counts:
        word_counts = _count_sampled_words(
            labelled_docs, doc_counts, config.documents_per_language
        )
        trie = WorkerModelCache(docs.sparkSession, Trie, pieces)
        for _ in range(config.passes):
            counts = _compute_expected_counts(word_counts, trie, probs)
            discounted_probs = (
                (1 - config.smoothing) * counts / np.maximum(counts.sum(axis=0), 1)
            )
            probs = np.maximum(
                discounted_probs + config.smoothing / len(pieces), MIN_PROBABILITY
            ).astype(np.float32)
        baseline_surprise = _usual_surprise(word_counts, trie, probs)
    return LanguageModel(
        [name for name, _ in doc_counts], pieces, probs, baseline_surprise
    )


class _Scorer:
    def __init__(
        self,
        languages: list[str],
        pieces: list[bytes],
        probs: np.ndarray,
        usual_surprise: np.ndarray,
    ):
        self._names = pa.array([*languages, UNDETERMINED])
        self._trie = Trie(pieces)
        self._table = probs
        self._usual_surprise = usual_surprise

    def _log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return languages-by-texts log-likelihoods and bytes scored per text. Each distinct word is scored once."""
        words, word_ids, text_ids = dictionary_encode_words(texts)
        chunks = slice_by_bytes(words, words, _LATTICE_CELLS // self._table.shape[1])
        word_log_probs = np.hstack(
            [
                Lattice(chunk, self._trie).log_likelihoods(self._table)
                for chunk in chunks
            ]
        )
        *log_probs, byte_counts = (
            np.bincount(text_ids, values[word_ids], len(texts))
            for values in [*word_log_probs, _byte_lengths_with_space(words)]
        )
        return np.array(log_probs), byte_counts

    def predict(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Return each text's most likely language, its posterior under a uniform prior, and its relative surprise."""
        num_languages = self._table.shape[1]
        predictions, (scores, surprises) = np.full(len(texts), num_languages), np.zeros(
            (2, len(texts))
        )
        if num_languages:
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            log_probs, byte_counts = (
                values[..., has_letter] for values in self._log_likelihoods(texts)
            )
            predictions[has_letter], scores[has_letter] = log_probs.argmax(
                axis=0
            ), 1 / np.exp(log_probs - log_probs.max(axis=0)).sum(axis=0)
            surprises[has_letter] = (
                -log_probs.max(axis=0)
                / byte_counts
                / self._usual_surprise[predictions[has_letter]]
            )
        return {
            "lang_pred": self._names.take(predictions),
            "score": scores,
            "surprise": surprises,
        }


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    scorer_args = (
        model.languages,
        model.pieces,
        model.probabilities,
        model.usual_surprise,
    )
    scorer = WorkerModelCache(docs.sparkSession, _Scorer, *scorer_args)

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", *DOC_KEY)}
                | scorer.get().predict(batch["text"])
            )

    schema = "doc_id long, doc long, variant long, lang_pred string, score double, surprise double"
    return select_keyed_docs(docs).mapInArrow(predict_batches, schema)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the posterior probability) for each row, using its full text.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model has no languages.
    Ties go to the language that sorts first. Rows are scored independently, including duplicates and rows with a null
    id. Other columns are ignored, and empty input returns no rows.
    """
    return _predict_languages(docs, model).drop(*DOC_KEY, "surprise")


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    most_surprise: float = 2.0,
) -> DataFrame:
    """Drop rows that are ``und``, ambiguous, or in a language unknown to the model, preserving all columns.

    A text is ambiguous if its score is below ``min_score``, so by default a two-way tie is kept and a three-way tie is
    dropped. The score only compares the trained languages with each other. An unknown language is detected when a
    text's surprise exceeds ``most_surprise`` times the baseline of its most likely language.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(rf"{TEXT_OR_EMPTY} RLIKE '\\p{{L}}'")
    predictions = _predict_languages(docs, model)
    is_rejected = (
        (predictions.lang_pred == UNDETERMINED)
        | (predictions.score < min_score)
        | (predictions.surprise > most_surprise)
    )
    return drop_by_key(docs, materialize(predictions.filter(is_rejected)))
