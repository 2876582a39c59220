"""Quality classifier trained with positive-unlabelled (PU) learning, without negative labels.

The corpus is modelled as a mixture of positive (high-quality) and negative text, with the trusted
documents as a sample of the positives. Given the class prior, the negative-class risk can be
estimated without negative examples and is constrained to be non-negative (Kiryo et al., 2017). The
prior is estimated from the fraction of the corpus that scores as high as the trusted documents
(Garg et al., 2021).

Scores depend only on the text, through language-agnostic surface features.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, pmod, xxhash64

from footfall.llm.batches import (
    limit_arrow_batch_size,
    to_list_array,
    run_start_mask,
    make_text_udf,
)
from footfall.llm.rows import InputRows, join_group_totals
from footfall.llm.words import WHITE_SPACE, TokenizedTexts, shingle_sets
from footfall.runtime import materialize, spread

BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#*$%&|<>@^~=+\\_`{}[]",
    "line_breaks": "\n",
}
FEATURES = (
    *BYTE_CLASSES,
    "length",
    "word_length",
    "short_words",
    "long_words",
    "vocabulary",
    "commonest_word",
    "repeated_pairs",
    "repeated_phrases",
)
# Hinge function knots, as deviations from the trusted median in units of the feature's scale.
KNOTS = (1.0, 3.0)
MIN_FEATURE_SCALE = 0.02
PRIOR_BINS, PRIOR_FOLDS = 50, 10


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Up to ``max_positives`` trusted documents are sampled by hash and broadcast. All unlabelled
    documents are used, hash-partitioned into shards of about ``shard_rows`` rows. In each of the
    ``rounds``, every shard runs ``steps`` optimizer steps from the shared weights and the results
    are averaged. Weight decay is stronger with fewer positives, as under a Gaussian prior with
    variance ``weight_variance``. Set ``prior`` to use a known class prior instead of estimating it.
    """

    max_positives: int = 20_000
    shard_rows: int = 20_000
    rounds: int = 3
    steps: int = 300
    batch_rows: int = 1024
    learning_rate: float = 0.03
    weight_decay: float = 1e-4
    weight_variance: float = 2.0
    prior: float | None = None
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Models positive log-odds as an intercept minus penalties for deviating from trusted text."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def design(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept and negated log1p hinge terms per knot and side."""
        deviations = (features - self.centre) / self.spread
        hinges = [
            np.maximum(sign * deviations - knot, 0)
            for sign in (1, -1)
            for knot in KNOTS
        ]
        return np.hstack([np.ones((len(features), 1)), -np.log1p(np.hstack(hinges))])

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (self.design(features) * self.weights).sum(axis=1)


def fit_quality_model(
    docs: DataFrame, trusted_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model on unlabelled ``docs``, with the ``doc_id`` values in ``trusted_df`` as positives.

    Documents are deduplicated by feature vector, so copies and duplicate rows carry no extra
    weight. Null ids are never trusted, and null text is treated as empty. If there are no trusted
    documents, as in an empty corpus, the model scores everything 0.5.
    """
    rows = InputRows(limit_arrow_batch_size(docs))
    trusted_rows = InputRows(trusted_df)
    features_udf = make_text_udf(
        lambda texts: [_matrix_to_lists(text_features(texts))], "own array<float>"
    )
    features_df = spread(rows.frame).select(
        rows["doc_id"].alias("doc_id"), features_udf(rows["text"]).own.alias("features")
    )
    trusted_ids_df = trusted_rows.frame.select(
        trusted_rows["doc_id"].alias("doc_id"), lit(True).alias("trusted")
    )
    examples_df = materialize(
        join_group_totals(features_df, trusted_ids_df.distinct(), "doc_id", "left")
        .groupBy("features")
        .agg(F.max("trusted").alias("trusted"))
        .withColumn("draw", xxhash64(lit(config.seed), "features"))
    )
    positives_df = (
        examples_df.filter("trusted").orderBy("draw").limit(config.max_positives)
    )
    positives = _lists_to_matrix(positives_df.toArrow()["features"].combine_chunks())
    model = _initial_model(positives)
    if not len(positives):
        return model

    n_examples = examples_df.count()
    prior = config.prior or _estimate_prior(examples_df, n_examples, model, positives)
    model = replace(model, prior=prior)
    broadcast_positives = docs.sparkSession.sparkContext.broadcast(positives)
    shard_id = pmod("draw", lit(math.ceil(n_examples / config.shard_rows)))
    shards = examples_df.select(shard_id.alias("shard"), "draw", "features").groupBy(
        "shard"
    )
    for round_index in range(config.rounds):
        model = _run_averaging_round(
            shards, broadcast_positives, model, config, round_index
        )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) to every row.

    Existing columns with these names are overwritten. Null text is scored as empty, long text is
    not truncated, and identical texts get identical scores. Empty input returns no rows.
    """
    rows = InputRows(limit_arrow_batch_size(docs))
    score_udf = make_text_udf(
        lambda texts: [_sigmoid(model.log_odds(text_features(texts)))], "score double"
    )
    scored_df = spread(rows.frame).withColumn("score", score_udf(rows["text"]).score)
    predictions_df = scored_df.withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )
    return rows.with_results(predictions_df, "score", "predicted")


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute ``FEATURES`` for each text. Ratios are square-rooted to stabilize their variance."""
    words = TokenizedTexts(texts, WHITE_SPACE)
    hashes, word_counts = words.hashes(), words.counts
    n_words = np.maximum(word_counts, 1)
    n_bytes = np.diff(words.text_bounds)

    def count_per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))

    class_lookup = np.zeros(256, np.uint8)
    for code, chars in enumerate(BYTE_CLASSES.values(), 1):
        class_lookup[list(chars.encode())] = code
    class_codes = np.frombuffer(
        words.data.tobytes().translate(class_lookup.tobytes()), np.uint8
    )
    ratios = {
        name: count_per_text(class_codes == code, words.text_bounds) / n_bytes
        for code, name in enumerate(BYTE_CLASSES, 1)
    }
    ratios["short_words"] = count_per_text(words.lengths <= 3, words.bounds) / n_words
    ratios["long_words"] = count_per_text(words.lengths >= 25, words.bounds) / n_words
    for name, width in (("repeated_pairs", 2), ("repeated_phrases", 5)):
        n_distinct = np.diff(shingle_sets(hashes, words.bounds, width)[1])
        ratios[name] = np.maximum(word_counts - width + 1 - n_distinct, 0) / n_words

    for text_hashes in np.split(hashes, words.bounds[1:-1]):
        text_hashes.sort()
    text_indices = words.owners()
    run_starts = np.flatnonzero(run_start_mask(hashes) | run_start_mask(text_indices))
    max_word_freq = np.zeros(len(word_counts), np.int64)
    np.maximum.at(
        max_word_freq, text_indices[run_starts], np.diff(run_starts, append=len(hashes))
    )
    ratios["commonest_word"] = max_word_freq / n_words

    features = {name: np.sqrt(ratio) for name, ratio in ratios.items()}
    features["length"] = np.log1p(word_counts)
    features["word_length"] = np.log(n_bytes / n_words)
    vocab_sizes = np.diff(np.searchsorted(run_starts, words.bounds))
    features["vocabulary"] = np.log1p(vocab_sizes) / np.log1p(n_words)
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)


def risk_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk on one mini-batch.

    Positives use the logistic loss, so the gradient does not vanish for badly misclassified trusted
    documents. Negatives use the bounded sigmoid loss, which limits the impact of an incorrect prior.

    The negative-class risk is the risk of classifying unlabelled text as positive, minus the
    contribution of the positives. An estimate below zero indicates overfitting, in which case the
    step only pushes that term back up.
    """

    def mean_prob_and_grad(design: np.ndarray) -> tuple[float, np.ndarray]:
        probs = _sigmoid(design @ weights)
        return probs.mean(), (probs * (1 - probs)) @ design / len(design)

    (pos_prob, pos_grad), (unlabelled_prob, unlabelled_grad) = mean_prob_and_grad(
        positives
    ), mean_prob_and_grad(unlabelled)
    neg_risk = unlabelled_prob - prior * pos_prob
    neg_grad = unlabelled_grad - prior * pos_grad
    if neg_risk < 0:
        return -neg_grad
    return neg_grad - prior * _sigmoid(-positives @ weights) @ positives / len(
        positives
    )


def _initial_model(positives: np.ndarray) -> QualityModel:
    """Initialize a model with uniform penalties and an intercept that accepts most trusted text."""
    n_features = len(FEATURES)
    weights = np.zeros(1 + 2 * len(KNOTS) * n_features)
    if not len(positives):
        return QualityModel(np.zeros(n_features), np.ones(n_features), weights, 1.0)
    low, median, high = np.quantile(positives, [0.16, 0.5, 0.84], axis=0)
    weights[1:] = 0.5
    model = QualityModel(
        median, np.maximum((high - low) / 2, MIN_FEATURE_SCALE), weights, 1.0
    )
    intercept = -np.quantile(model.log_odds(positives), 0.02)
    return replace(model, weights=np.append(intercept, weights[1:]))


def _estimate_prior(
    examples_df: DataFrame, n_examples: int, model: QualityModel, positives: np.ndarray
) -> float:
    """Estimate the class prior from the fractions of corpus and trusted text above a threshold.

    At a score threshold that only positives reach, the ratio of the two fractions equals the prior.
    The threshold is chosen to minimize the upper confidence bound on that ratio. Trusted text is
    scored out-of-fold, using the centre and spread of the other folds, to mimic unseen text.
    """
    folds = np.arange(len(positives)) % PRIOR_FOLDS
    trusted_scores = np.empty(len(positives))
    for fold in np.unique(folds):
        fold_model = replace(
            _initial_model(positives[folds != fold]), weights=model.weights
        )
        trusted_scores[folds == fold] = fold_model.log_odds(positives[folds == fold])
    bin_edges = np.quantile(
        trusted_scores, np.arange(PRIOR_BINS) / PRIOR_BINS, method="lower"
    )

    def assign_bins(features: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                bin_edges, model.log_odds(_lists_to_matrix(features)), "right"
            )
        )

    score_bin = arrow_udf(assign_bins, "bigint")("features")
    histogram = np.zeros(PRIOR_BINS + 1)
    for bin_index, n_rows in examples_df.groupBy(score_bin).count().collect():
        histogram[bin_index] = n_rows
    corpus_fraction = 1 - np.cumsum(histogram)[:-1] / n_examples
    trusted_fraction = (trusted_scores >= bin_edges[:, None]).mean(axis=1)
    margin = sum(
        math.sqrt(math.log(4 / 0.1) / (2 * n)) for n in (n_examples, len(positives))
    )
    best_bin = np.argmin((corpus_fraction + margin) / trusted_fraction)
    return float(min(corpus_fraction[best_bin] / trusted_fraction[best_bin], 1.0))


def _run_averaging_round(
    shards: GroupedData,
    positives: Broadcast,
    model: QualityModel,
    config: TrainingConfig,
    round_index: int,
) -> QualityModel:
    def train_shard(shard: pa.Table) -> pa.Table:
        unlabelled = _lists_to_matrix(
            shard.sort_by("draw")["features"].combine_chunks()
        )
        rng = np.random.default_rng(
            [config.seed, round_index, shard["shard"][0].as_py()]
        )
        weights = _optimize_adam(model, positives.value, unlabelled, config, rng)
        return pa.table({"at": np.arange(len(weights)), "weight": weights})

    shard_weights_df = shards.applyInArrow(train_shard, "at bigint, weight double")
    # Average as decimals so the result does not depend on the order in which shards finish.
    mean_weights_df = shard_weights_df.groupBy("at").agg(
        avg(col("weight").cast("decimal(20, 10)"))
    )
    return replace(
        model,
        weights=np.array(
            [float(mean) for _, mean in sorted(mean_weights_df.collect())]
        ),
    )


def _optimize_adam(
    model: QualityModel,
    positives: np.ndarray,
    unlabelled: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run Adam on mini-batches that cycle through both sets, clipping penalty weights at zero."""

    def iter_batches(features: np.ndarray) -> Iterator[np.ndarray]:
        design = model.design(features)
        batch_size = min(len(features), config.batch_rows)
        batch_indices = np.resize(
            rng.permutation(len(design)), (config.steps, batch_size)
        )
        return (design[indices] for indices in batch_indices)

    weights = model.weights.copy()
    decay = config.weight_decay + 1 / (config.weight_variance * len(positives))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step, batch in enumerate(
        zip(iter_batches(positives), iter_batches(unlabelled), strict=True), 1
    ):
        gradient = risk_gradient(weights, *batch, model.prior)
        gradient[1:] += decay * weights[1:]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        weights -= config.learning_rate * first_moment / (1 - 0.9**step) / scale
        weights[1:] = np.maximum(weights[1:], 0)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _matrix_to_lists(features: np.ndarray) -> pa.Array:
    return to_list_array(features.ravel(), np.arange(len(features) + 1) * len(FEATURES))


def _lists_to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))
