"""Language identification using a string kernel and one-versus-rest kernel ridge regression.

The kernel counts the character n-grams, of all lengths up to ``max_ngram``, shared by two texts, normalised so that
self-similarity is 1 (Ionescu, Popescu and Cahill, "Can characters reveal your native language?", 2014). N-grams are
hashed to the columns of a presence matrix, so a single matrix product gives all kernel values for a batch. The
Nystroem approximation restricts the solution to the span of a few landmark texts, avoiding all-pairs comparisons in
both training and scoring.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import Batches, prepare_arrow_input, split_batches
from varve.llm.sampling import uniform_hash, sample_bottom_k
from varve.storage import StagingPath, get_shared_folder

UNDETERMINED = "und"
COLUMN_BITS = 16
MAX_BATCH_TEXTS = 64


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with bit-packed ``landmarks`` and a landmark-by-language matrix of ``coefficients``."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    coefficients: np.ndarray
    max_ngram: int


def train(
    documents: DataFrame,
    max_examples: int = 20_000,
    n_landmarks: int = 256,
    max_ngram: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on documents with a non-null ``lang`` and at least one letter in ``text``.

    Up to ``max_examples`` documents are sampled by a hash of their id, roughly balanced across languages. Texts are
    not truncated. The first ``n_landmarks`` examples in the sample become the landmarks.

    Raises:
        ValueError: If there are more languages than landmarks.
    """
    labelled = documents.filter("lang IS NOT NULL")
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(n_landmarks + 1).collect()
    )
    if len(lang_counts) > n_landmarks:
        raise ValueError(f"There are more languages than the {n_landmarks} landmarks")
    count_map = F.create_map(
        *(F.lit(item) for pair in lang_counts.items() for item in pair)
    ).cast("map<string, bigint>")
    candidates = labelled.select(
        "lang", "text", (uniform_hash() * count_map[F.col("lang")]).alias("drawn")
    )

    with StagingPath(get_shared_folder(documents.sparkSession), "examples-") as staging:
        examples = staging.hold(
            sample_bottom_k(candidates, max_examples, F.col("drawn")).filter(
                F.col("text").rlike(r"\p{L}")
            )
        )
        landmarks = _collect_packed_presence(
            sample_bottom_k(examples, n_landmarks, F.col("drawn")), max_ngram
        )
        labels, kernel = _compute_landmark_kernel(examples, landmarks, max_ngram)

    languages = tuple(sorted(set(labels)))
    targets = np.array(labels, object)[:, None] == np.array(languages, object)
    unit_landmarks = _unpack_and_normalise(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        (unit_landmarks @ unit_landmarks.T).astype(float)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = kernel @ whitening
    weights = np.linalg.solve(
        features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets
    )
    return LanguageModel(
        languages, landmarks, (whitening @ weights).astype(np.float32), max_ngram
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including duplicates and rows with a null id.

    The score, from 0 to 1, is the top language's share of all positive model outputs. Texts that are null or contain
    no letters are labelled ``und`` with score 0, as are all texts if the model has no languages. Ties go to the
    language that sorts first. Other columns are ignored, and empty input produces empty output.
    """

    def predict(batches: Batches) -> Iterator[pa.RecordBatch]:
        # The kernel is texts @ landmarks.T. Computing landmarks.T @ coefficients first is equivalent and much cheaper.
        weights = _unpack_and_normalise(model.landmarks).T @ model.coefficients
        labels = np.array([*model.languages, UNDETERMINED], object)
        for batch in split_batches(batches, max_rows=MAX_BATCH_TEXTS):
            texts = _decode_texts(batch)
            outputs = np.pad(
                build_ngram_presence(texts, model.max_ngram) @ weights,
                ((0, 0), (0, 1)),
                constant_values=-np.inf,
            )
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
            clipped_outputs = np.maximum(outputs, 0).astype(float)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels[
                        np.where(has_letter, outputs.argmax(axis=1), -1)
                    ],
                    "score": has_letter
                    * clipped_outputs.max(axis=1)
                    / np.maximum(clipped_outputs.sum(axis=1), 1e-12),
                }
            )

    texts = prepare_arrow_input(documents, "bigint(doc_id) AS doc_id")
    return texts.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def build_ngram_presence(texts: Sequence[str], max_ngram: int) -> np.ndarray:
    """Build a binary matrix of hashed character n-grams, with one row per lowercased, space-padded text."""
    matrix = np.zeros((len(texts), 1 << COLUMN_BITS), np.float32)
    for row, text in zip(matrix, texts):
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(min(max_ngram, len(code_points))):
            hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
            row[hashes >> 32 - COLUMN_BITS] = 1
    return matrix


def _collect_packed_presence(documents: DataFrame, max_ngram: int) -> np.ndarray:
    def pack_presence(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_rows=MAX_BATCH_TEXTS):
            rows = np.packbits(
                build_ngram_presence(_decode_texts(batch), max_ngram) > 0, axis=1
            )
            yield pa.record_batch({"bits": [row.tobytes() for row in rows]})

    rows = sorted(
        row.bits
        for row in prepare_arrow_input(documents)
        .mapInArrow(pack_presence, "bits binary")
        .collect()
    )
    return np.frombuffer(b"".join(rows), np.uint8).reshape(
        len(rows), 1 << COLUMN_BITS - 3
    )


def _compute_landmark_kernel(
    examples: DataFrame, landmarks: np.ndarray, max_ngram: int
) -> tuple[list[str], np.ndarray]:
    def compute_kernel(batches: Batches) -> Iterator[pa.RecordBatch]:
        unit_landmarks = _unpack_and_normalise(landmarks)
        for batch in split_batches(batches, max_rows=2 * MAX_BATCH_TEXTS):
            presence = build_ngram_presence(_decode_texts(batch), max_ngram)
            kernel = (
                presence
                @ unit_landmarks.T
                / np.sqrt(presence.sum(axis=1, keepdims=True))
            )
            yield pa.record_batch(
                {"lang": batch["lang"], "kernel": [row.tobytes() for row in kernel]}
            )

    kernel_df = prepare_arrow_input(examples, "lang").mapInArrow(
        compute_kernel, "lang string, kernel binary"
    )
    table = kernel_df.toArrow().sort_by("kernel")
    kernel = np.frombuffer(b"".join(table["kernel"].to_pylist()), np.float32).reshape(
        table.num_rows, len(landmarks)
    )
    return table["lang"].to_pylist(), kernel


def _unpack_and_normalise(packed: np.ndarray) -> np.ndarray:
    rows = np.unpackbits(packed, axis=1).astype(np.float32)
    rows /= np.sqrt(rows.sum(axis=1, keepdims=True))
    return rows


def _decode_texts(batch: pa.RecordBatch) -> list[str]:
    return [text.decode(errors="replace") for text in batch["text"].to_pylist()]
