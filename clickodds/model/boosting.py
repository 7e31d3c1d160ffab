"""Gradient-boosted trees that predict a click's conversion probability, trained with MLlib.

MLlib starts boosting at log-odds no lower than -2, a probability of 12%, and needs about a hundred
rounds to reach a conversion rate of a few percent. This model therefore adds an intercept that
calibrates the mean prediction on the training rows to their conversion rate. The intercept is close
to zero once boosting has converged.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    when,
    xxhash64,
)

from clickodds.concurrency import WeightedSemaphore
from clickodds.functions.outcomes import clip_probability, is_converted
from clickodds.model.matrix import input_array, input_columns
from clickodds.operators.joins import semi_join_keys, anti_join_keys
from clickodds.schema import LABEL, SCORE, SchemaError
from clickodds.sources.files import Folder
from clickodds.sources.scratch import checkpoint
from clickodds.sources.stored import StoredOutput

# Rounds without improvement before stopping, and the factor by which rounds grow on each refit.
EARLY_STOPPING_PATIENCE = 50
ROUNDS_GROWTH_FACTOR = 4

# Each partition shuffles its histograms at every tree level, so use just enough partitions to keep
# the cores busy. A task also scans its whole partition at every level, so partition size is capped
# both in rows and in values (rows times columns).
MIN_PARTITION_ROWS = 4_000
MAX_PARTITION_ROWS = 2_000_000
MAX_PARTITION_VALUES = 7_000_000

# MLlib caches up to about 100 MB per partition and rereads evicted data from disk at every tree
# level, so fits run concurrently only while their total partitions per core stay within this limit.
CACHED_PARTITIONS_PER_CORE = 8
_CACHED_PARTITION_SEMAPHORE = WeightedSemaphore()

# Duplicate rows are distributed across partitions in chunks of this size.
DUPLICATES_PER_CHUNK = 1_000

_INPUTS = "_inputs"
_OUTCOME = "_outcome"
_WEIGHT = "_weight"
_MARGINS = "_margins"


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. A depth of 5 allows 32 leaves.

    `input_share` is the fraction of features sampled at each split.
    `stop_on_holdout` makes the scoring jobs truncate their final model at the best holdout round.
    `parallelism` is the number of training tasks, unless there are too few or too many rows. MLlib
    samples bin edges per task, so the model depends on this setting but not on the cluster size.
    """

    rounds: int = 3000
    learning_rate: float = 0.04
    depth: int = 5
    min_leaf_rows: int = 20
    bins: int = 255
    input_share: float = 0.3
    seed: int = 42
    stop_on_holdout: bool = False
    parallelism: int = 8


DEFAULT_SETTINGS = BoostingSettings()


@dataclass(frozen=True)
class ConversionModel:
    """A fitted tree ensemble with its ordered input column names and log-odds intercept."""

    inputs: tuple[str, ...]
    trees: GBTClassificationModel
    intercept: float = 0.0

    @property
    def rounds(self) -> int:
        return self.trees.getNumTrees

    def at_round(self, round_no: int) -> "ConversionModel":
        """Return the model truncated to its first `round_no` trees."""
        if not 1 <= round_no <= self.rounds:
            raise ValueError(f"round {round_no} is not between 1 and {self.rounds}")
        if round_no == self.rounds:
            return self
        trees = _get_trees(self.trees)[:round_no]
        weights = self.trees.treeWeights[:round_no]
        return replace(self, trees=_build_ensemble(self.trees.uid, trees, weights))

    def score(self, rows: DataFrame) -> DataFrame:
        """Append the conversion probability. Inputs are resolved by name and are all required."""
        return self._score_vectors(_add_input_vector(rows, self.inputs)).drop(_INPUTS)

    def loss_curve(
        self, labelled_df: DataFrame, positive_weight: float | None = None
    ) -> list[float]:
        """Compute the log loss after each round in one pass. An empty input gives an empty list."""
        if labelled_df.isEmpty():
            return []
        return self._loss_curve(_to_examples(labelled_df, self.inputs, positive_weight))

    def _loss_curve(self, examples: DataFrame) -> list[float]:
        # Prepend the intercept as a constant tree. MLlib halves log-odds and doubles losses.
        constant_tree = _build_constant_tree(examples.sparkSession)
        ensemble = _build_ensemble(
            self.trees.uid,
            [constant_tree._java_obj, *_get_trees(self.trees)],
            [self.intercept / 2, *self.trees.treeWeights],
        )
        return [loss / 2 for loss in ensemble.evaluateEachIteration(examples)[1:]]

    def importances(self) -> dict[str, float]:
        """Return each input's share of the total split gain. Later trees contribute little."""
        importances = self.trees.featureImportances.toArray()
        importances = np.pad(importances, (0, len(self.inputs) - len(importances)))
        return dict(zip(self.inputs, importances.tolist(), strict=True))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to `path`, replacing any existing model."""

        def write(folder: str) -> None:
            self.trees.write().session(spark).save(f"{folder}/trees")
            metadata = {"inputs": self.inputs, "intercept": self.intercept}
            Folder(spark, folder).create_json("model.json", metadata)

        StoredOutput(spark, path).publish(write)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ConversionModel":
        [folder] = StoredOutput(spark, path).folders()
        metadata = Folder(spark, folder).read_json("model.json")
        trees = GBTClassificationModel.read().session(spark).load(f"{folder}/trees")
        return cls(tuple(metadata["inputs"]), trees, metadata["intercept"])

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        settings: BoostingSettings = DEFAULT_SETTINGS,
        inputs: Sequence[str] | None = None,
        positive_weight: float | None = None,
    ) -> "ConversionModel":
        """Fit a model on `labelled_df`, which is scanned three times.

        If conversions are given a `positive_weight`, no intercept is fitted and the scores are the
        weighted ensemble's uncalibrated probabilities.
        """
        inputs = tuple(input_columns(labelled_df) if inputs is None else inputs)
        examples = _prepare_training_examples(
            labelled_df, inputs, settings, positive_weight
        )
        return cls._fit(
            examples, inputs, settings, weighted=positive_weight is not None
        )

    @classmethod
    def _fit(
        cls,
        examples: DataFrame,
        inputs: Sequence[str],
        settings: BoostingSettings,
        weighted: bool,
    ) -> "ConversionModel":
        classifier = GBTClassifier(
            featuresCol=_INPUTS,
            labelCol=_OUTCOME,
            weightCol=_WEIGHT,
            maxIter=settings.rounds,
            stepSize=settings.learning_rate,
            maxDepth=settings.depth,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.bins,
            featureSubsetStrategy=str(float(settings.input_share)),
            seed=settings.seed,
        )
        capacity = (
            CACHED_PARTITIONS_PER_CORE
            * examples.sparkSession.sparkContext.defaultParallelism
        )
        with _CACHED_PARTITION_SEMAPHORE.take(
            examples.rdd.getNumPartitions(), capacity
        ):
            model = cls(tuple(inputs), classifier.fit(examples))
        if weighted:
            return model
        return replace(
            model, intercept=_estimate_intercept(model._score_vectors(examples))
        )

    def _score_vectors(self, vectors: DataFrame) -> DataFrame:
        params = {
            self.trees.featuresCol: _INPUTS,
            self.trees.rawPredictionCol: _MARGINS,
        }
        params |= {self.trees.probabilityCol: "", self.trees.predictionCol: ""}
        log_odds = 2 * vector_to_array(_MARGINS)[1] + self.intercept
        probability = clip_probability(1 / (1 + exp(-log_odds)))
        return (
            self.trees.transform(vectors, params)
            .withColumn(SCORE, probability)
            .drop(_MARGINS)
        )


@dataclass(frozen=True)
class EarlyStoppingResult:
    """A model truncated at its best round, and the evaluation losses up to the stopping round."""

    model: ConversionModel
    losses: tuple[float, ...]

    @property
    def best_round(self) -> int:
        return self.model.rounds


def find_early_stopping_rounds(
    losses: Sequence[float], patience: int | None = None
) -> tuple[int, int]:
    """Return the best round and the stopping round, both 1-based.

    A round is an improvement only if its loss is strictly below all earlier ones. Training stops
    after `patience` consecutive rounds without improvement, or at the last round.
    """
    best_round = 1
    for round_no, loss in enumerate(losses, start=1):
        if loss < losses[best_round - 1]:
            best_round = round_no
        elif round_no - best_round == patience:
            return best_round, round_no
    return best_round, len(losses)


def fit_with_early_stopping(
    labelled_df: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    eval_df: DataFrame | None = None,
    patience: int = EARLY_STOPPING_PATIENCE,
    positive_weight: float | None = None,
) -> EarlyStoppingResult:
    """Fit on `labelled_df` and keep the best round on `eval_df`, by default the training rows.

    MLlib cannot resume training, but a longer fit reproduces the trees of a shorter one, so the
    model is refitted with more rounds until early stopping triggers. Training loss rarely stops
    decreasing, so without `eval_df` all rounds are trained in a single fit. `positive_weight` also
    applies to the evaluation loss.
    """
    if patience < 1:
        raise ValueError("patience must be at least one round")
    rounds = settings.rounds if eval_df is None else patience
    inputs = input_columns(labelled_df)
    weighted = positive_weight is not None
    examples = _prepare_training_examples(
        labelled_df, inputs, settings, positive_weight
    )
    while True:
        rounds = min(ROUNDS_GROWTH_FACTOR * rounds, settings.rounds)
        model = ConversionModel._fit(
            examples, inputs, replace(settings, rounds=rounds), weighted
        )
        if eval_df is None:
            losses = model._loss_curve(examples)
        else:
            losses = model.loss_curve(eval_df, positive_weight)
        if not losses:
            raise ValueError("there are no rows to monitor")
        best_round, stop_round = find_early_stopping_rounds(losses, patience)
        if stop_round - best_round == patience or rounds == settings.rounds:
            return EarlyStoppingResult(
                model.at_round(best_round), tuple(losses[:stop_round])
            )


def _add_input_vector(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    missing = sorted(set(inputs) - set(rows.columns))
    if missing:
        raise SchemaError(f"the table lacks model inputs: {', '.join(missing)}")
    vector = array_to_vector(input_array(inputs))
    return rows.select(
        "*", vector.alias(_INPUTS, metadata={"ml_attr": {"num_attrs": len(inputs)}})
    )


def _to_examples(
    labelled_df: DataFrame, inputs: Sequence[str], positive_weight: float | None
) -> DataFrame:
    return _add_input_vector(labelled_df, inputs).select(
        _INPUTS,
        is_converted().cast("double").alias(_OUTCOME),
        when(is_converted(), float(positive_weight or 1)).otherwise(1.0).alias(_WEIGHT),
    )


def _prepare_training_examples(
    labelled_df: DataFrame,
    inputs: Sequence[str],
    settings: BoostingSettings,
    positive_weight: float | None,
) -> DataFrame:
    rows = repartition_deterministically(
        labelled_df.select(*inputs, LABEL), settings.parallelism
    )
    # MLlib checkpoints every ten rounds, so losing an executor costs at most ten rounds.
    return checkpoint(_to_examples(rows, inputs, positive_weight))


def repartition_deterministically(rows: DataFrame, parallelism: int) -> DataFrame:
    """Repartition and sort rows so that the layout depends only on content and `parallelism`.

    Grouping by every column is slow, so only rows with a repeated hash are checked for duplicates.
    """
    hashed_df = rows.withColumn("_content", xxhash64(*rows.columns))
    hash_counts = checkpoint(hashed_df.groupBy("_content").count())
    is_repeated = col("count") > 1
    row_count, repeated_hash_count = hash_counts.agg(
        F.sum("count"), count_if(is_repeated)
    ).first()
    if not row_count:
        raise ValueError("there are no labelled rows to train on")
    min_partitions = math.ceil(row_count / MAX_PARTITION_ROWS)
    max_partitions = math.ceil(row_count / MIN_PARTITION_ROWS)
    min_partitions = max(
        min_partitions, math.ceil(row_count * len(rows.columns) / MAX_PARTITION_VALUES)
    )
    repeated_hashes = hash_counts.filter(is_repeated).select("_content")
    unique_df = anti_join_keys(
        hashed_df, repeated_hashes, repeated_hash_count
    ).withColumn("_copies", lit(1))
    return (
        semi_join_keys(hashed_df, repeated_hashes, repeated_hash_count)
        .groupBy(hashed_df.columns)
        .agg(count("*").alias("_copies"))
        .unionByName(unique_df)
        .withColumn(
            "_left", expr(f"explode(sequence(_copies, 1L, -{DUPLICATES_PER_CHUNK}L))")
        )
        .repartition(
            max(min_partitions, min(parallelism, max_partitions)), "_content", "_left"
        )
        .sortWithinPartitions("_content", *rows.columns)
        .withColumn(
            "_copy",
            expr(f"explode(sequence(1L, least(_left, {DUPLICATES_PER_CHUNK}L)))"),
        )
        .select(rows.columns)
    )


def _estimate_intercept(scored_df: DataFrame) -> float:
    """Return the log-odds offset from the mean score to the observed conversion rate.

    A pseudocount of 0.5 per class keeps the offset finite when one class is absent.
    """
    row_count, observed, predicted = scored_df.agg(
        count("*"), F.sum(_OUTCOME), F.sum(SCORE)
    ).first()

    def log_odds(positives: float) -> float:
        return math.log((positives + 0.5) / (row_count - positives + 0.5))

    return log_odds(observed) - log_odds(predicted)


def _get_trees(model: GBTClassificationModel) -> list[JavaObject]:
    return list(model._java_obj.trees())


def _build_ensemble(
    uid: str, trees: Sequence[JavaObject], weights: Sequence[float]
) -> GBTClassificationModel:
    """Build a model from `trees` using MLlib's public constructor, which PySpark does not wrap."""
    gateway = SparkContext._gateway
    ml = gateway.jvm.org.apache.spark.ml
    java_trees = gateway.new_array(
        ml.regression.DecisionTreeRegressionModel, len(trees)
    )
    java_weights = gateway.new_array(gateway.jvm.double, len(trees))
    for i, (tree, weight) in enumerate(zip(trees, weights, strict=True)):
        java_trees[i], java_weights[i] = tree, weight
    model = ml.classification.GBTClassificationModel(uid, java_trees, java_weights)
    column_params = {"featuresCol": _INPUTS, "labelCol": _OUTCOME, "weightCol": _WEIGHT}
    for param, column in column_params.items():
        model.set(model.getParam(param), column)
    return GBTClassificationModel(model)


def _build_constant_tree(spark: SparkSession) -> DecisionTreeRegressionModel:
    """Build a tree that always predicts 1."""
    one = lit(1.0)
    single_row_df = spark.range(0, 1, 1, 1).select(array_to_vector(array(one)), one)
    return DecisionTreeRegressor(maxDepth=0).fit(
        single_row_df.toDF("features", "label")
    )
