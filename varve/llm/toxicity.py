"""A toxicity classifier trained by positive-unlabelled (PU) learning, which needs no labelled non-toxic examples.

Training minimises the non-negative risk of Kiryo et al., "Positive-unlabeled learning with non-negative risk
estimator" (2017). The negative-class risk is estimated as the risk on unlabelled text minus the contribution of its
toxic fraction. That estimate is kept non-negative, because a flexible model would overfit by driving it below zero.

Features are term frequencies of hashed words and word prefixes, so inflected forms share features. Feature selection
and extraction run in Spark; only a matrix of bounded size is collected for the optimiser.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import Batches, prepare_arrow_input, split_batches, text_bytes
from varve.llm.sampling import sample_bottom_k
from varve.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    splitmix64_mix,
    owners,
    concat_ranges,
    count_pairs,
)
from varve.storage import StagingPath, get_shared_folder

THRESHOLD = 0.3
FEATURE_BITS = 24
PREFIX_BYTES = (4, 5, 6, 7, 8)
SECTION_WORDS = 600

# Added to each feature's sum of squares, so that a word that occurs in only one or two toxic texts is not selected.
VARIANCE_FLOOR = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over the hashed ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a toxicity score from 0 to 1 for each UTF-8 text.

        A long text is split into equal sections and gets their maximum score, so benign content does not dilute it.
        """
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        section_counts = words.counts() // SECTION_WORDS + 1
        text_idx = owners(section_counts)
        section_sizes = (
            words.counts()[text_idx] + concat_ranges(section_counts)
        ) // section_counts[text_idx]
        section_idx, col_idx, values = _build_sparse_features(
            words, section_sizes, self.features
        )
        margins = (
            np.bincount(section_idx, values * self.weights[col_idx], len(section_sizes))
            + self.bias
        )
        return _sigmoid(
            np.maximum.reduceat(margins, np.cumsum(section_counts) - section_counts)
        )

    def score_column(self) -> Column:
        """Score the ``text`` column from 0 to 1. Null and empty texts score like any text with no model features."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [[], *(self.scores(batch["text"].to_pylist()) for batch in batches)]
                )
            )

        return score(text_bytes())


def train(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    max_examples: int = 20_000,
    max_features: int = 256,
) -> ToxicityModel:
    """Fit a model to confirmed toxic and unlabelled documents. ``prior`` is the toxic fraction of ``unlabelled_df``.

    At most ``max_examples`` documents are sampled from each input by a hash of their id, and their full texts are used.
    The model keeps the ``max_features`` features that are most significantly over-represented in toxic text. If there
    are none, for example because an input is empty, it scores every text as ``prior``.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior must lie between 0 and 1, not {prior}")
    toxic_sample, unlabelled_sample = (
        prepare_arrow_input(
            sample_bottom_k(df, max_examples), f"{is_toxic} AS is_toxic"
        )
        for df, is_toxic in ((toxic_df, True), (unlabelled_df, False))
    )
    with StagingPath(get_shared_folder(toxic_df.sparkSession), "examples-") as staging:
        examples = staging.hold(
            toxic_sample.union(unlabelled_sample).withColumn("family", _min_hash())
        )
        features = _select_toxic_features(examples, max_features)
        if not len(features):
            return ToxicityModel(features, np.zeros(0), _logit(prior))
        is_toxic, matrix = _collect_feature_matrix(examples, features)
    return ToxicityModel(
        features, *minimise_risk(matrix[is_toxic], matrix[~is_toxic], prior)
    )


def train_from_labels(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a model with the documents labelled 1 as positives and all documents as the unlabelled set.

    ``labels`` has ``doc_id`` and ``toxic``. The fraction of ones is the prior; zeros are used only to estimate it.
    Null labels are ignored, and an id with several labels is toxic if any of them is 1.
    """
    doc_labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic = 1)) AS toxic"))
    )
    prior = doc_labels.agg(F.avg("toxic")).first()[0] or 0.0
    texts = documents.select("doc_id", "text")
    positives = doc_labels.filter("toxic = 1").join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_ids = F.broadcast(sample_bottom_k(positives.select("doc_id"), max_examples))
    return train(
        texts.join(sampled_ids, "doc_id", "left_semi"), texts, prior, max_examples
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all their columns.

    The score depends only on a row's full text, so duplicates get the same result and a missing id does not matter.
    """
    return documents.filter(model.score_column() < threshold)


def minimise_risk(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    penalty: float = 0.0025,
    epochs: int = 400,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative risk under sigmoid loss, using full-batch Adam.

    The loss is bounded, so a slightly overestimated prior does not force non-toxic texts to score as toxic. Weights
    are constrained to be non-negative, since each feature was selected as evidence of toxicity.
    """
    params = np.append(np.zeros(positive.shape[1]), _logit(prior))
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    reg_strength = penalty * prior / len(positive)

    def compute_loss_and_gradient(matrix: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean loss against the negative label and its gradient. The positive-label loss is 1 - loss."""
        scores = _sigmoid(matrix @ params[:-1] + params[-1])
        margin_grads = scores * (1 - scores) / len(matrix)
        return scores.mean(), np.append(margin_grads @ matrix, margin_grads.sum())

    for step in range(1, epochs + 1):
        (pos_loss, pos_grad), (unl_loss, unl_grad) = compute_loss_and_gradient(
            positive
        ), compute_loss_and_gradient(unlabelled)
        neg_risk = unl_loss - prior * pos_loss
        neg_grad = unl_grad - prior * pos_grad
        gradient = neg_grad - prior * pos_grad if neg_risk >= 0 else -neg_grad
        gradient[:-1] += reg_strength * (1 + params[:-1] / 10)

        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        learning_rate = 0.1 * (1 - step / (epochs + 1))
        params -= (
            learning_rate
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])


def _build_sparse_features(
    words: TokenizedTexts, row_sizes: np.ndarray, selected: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Build a sparse feature matrix in coordinate (COO) format: row indices, feature ids and values.

    If the sorted array ``selected`` is given, only those features are kept, and their indices in it replace the ids.
    ``row_sizes`` is the number of words in each row. A value grows with the feature's frequency per hundred words and
    saturates, so that no single word dominates the score.
    """
    lengths = words.ends - words.starts
    word_rows = owners(row_sizes)
    prefixes = words.read(words.starts, 8)
    row_idx, hashes = [word_rows], [words.hashes()]
    for prefix_len in PREFIX_BYTES:
        long_enough = lengths >= prefix_len
        row_idx.append(word_rows[long_enough])
        hashes.append(
            splitmix64_mix((prefixes[long_enough] << 64 - 8 * prefix_len) + prefix_len)
        )
    row_idx = np.concatenate(row_idx)
    feature_ids = (np.concatenate(hashes) >> 64 - FEATURE_BITS).view(np.int64)
    if selected is not None:
        is_selected = np.zeros(1 << FEATURE_BITS, bool)
        is_selected[selected] = True
        mask = is_selected[feature_ids]
        row_idx = row_idx[mask]
        feature_ids = np.searchsorted(selected, feature_ids[mask])
    row_idx, feature_ids, counts = count_pairs(row_idx, feature_ids)
    return row_idx, feature_ids, np.tanh(100 * counts / (row_sizes[row_idx] + 200))


def _min_hash() -> Column:
    """Return the MinHash of the word trigrams of ``text``, which exact duplicates and most near-duplicates share."""
    trigram_hashes = "transform(words, (word, at) -> xxhash64(word, get(words, at + 1), get(words, at + 2)))"
    return F.expr(
        f"transform(array(split(string(text), ' ')), words -> array_min({trigram_hashes}))[0]"
    )


def _select_toxic_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features whose mean in toxic texts exceeds their mean in unlabelled texts by the most standard errors.

    Each group of near-duplicates has a total weight of one. Otherwise a heavily duplicated text would dominate.
    """
    group_weights = examples.groupBy("is_toxic", "family").agg(
        F.expr("1 / count(*) AS weight")
    )
    group_counts = dict(group_weights.groupBy("is_toxic").count().collect())
    if len(group_counts) < 2:
        return np.zeros(0, np.int64)

    def compute_partial_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"].to_pylist(), NOT_ALPHANUMERIC)
            row_idx, feature_ids, values = _build_sparse_features(words, words.counts())
            weighted = values * batch["weight"].to_numpy()[row_idx]
            class_scale = np.where(
                batch["is_toxic"].to_numpy(zero_copy_only=False),
                1 / group_counts[True],
                -1 / group_counts[False],
            )
            unique_ids, inverse = np.unique(feature_ids, return_inverse=True)
            mean_diff, sum_squares = (
                np.bincount(inverse, weighted * factor).astype(float)
                for factor in (class_scale[row_idx], values)
            )
            yield pa.record_batch(
                {"feature": unique_ids, "excess": mean_diff, "squares": sum_squares}
            )

    # Safe to broadcast: there is at most one group per example, and the number of examples is bounded.
    weighted_examples = examples.join(
        F.broadcast(group_weights), ["is_toxic", "family"]
    )
    partial_sums = weighted_examples.mapInArrow(
        compute_partial_sums, "feature bigint, excess double, squares double"
    )
    feature_score = F.expr(
        f"round(sum(excess) / sqrt(sum(squares) + {VARIANCE_FLOOR}), 10) AS merit"
    )
    candidates = partial_sums.groupBy("feature").agg(feature_score).filter("merit > 0")
    top_features = candidates.orderBy(F.desc("merit"), "feature").limit(max_features)
    return np.sort(np.array([row.feature for row in top_features.collect()], np.int64))


def _collect_feature_matrix(
    examples: DataFrame, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def densify(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"].to_pylist(), NOT_ALPHANUMERIC)
            row_idx, col_idx, values = _build_sparse_features(
                words, words.counts(), features
            )
            dense = np.zeros((batch.num_rows, len(features)), np.float16)
            dense[row_idx, col_idx] = values
            yield pa.record_batch(
                {
                    "is_toxic": batch["is_toxic"],
                    "values": [row.tobytes() for row in dense],
                }
            )

    table = (
        examples.mapInArrow(densify, "is_toxic boolean, values binary")
        .toArrow()
        .sort_by("values")
    )
    matrix = np.frombuffer(b"".join(table["values"].to_pylist()), np.float16).reshape(
        table.num_rows, len(features)
    )
    return table["is_toxic"].to_numpy(), matrix.astype(float)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _logit(probability: float) -> float:
    probability = min(max(probability, 1e-6), 1 - 1e-6)
    return float(np.log(probability / (1 - probability)))
