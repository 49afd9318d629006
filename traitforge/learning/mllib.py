"""Learner adapters for MLlib classifiers. The ``features`` column is an MLlib vector."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.learning.base import Examples, FeatureForm, get_passthrough_columns
from traitforge.learning.passes import repartition_for_training
from traitforge.learning.perceptron import StoppedPerceptron
from traitforge.learning.sampling import MAX_FIT_ROWS, downsample_examples
from traitforge.operators.reshape import union_all
from traitforge.operators.splits import SEED
from traitforge.runtime import parallel_map, get_shared_folder

# The largest maxIter that MLlib accepts, so the convergence tolerance decides when a fit stops.
UNLIMITED_ITERATIONS = 2**31 - 1
NETWORK_TOLERANCE = 1e-4
NETWORK_PATIENCE = 4
VALIDATION_SPLIT_DIVISOR = 5
# Spark allocates a full broadcast block (4 MB by default) for each of a fit's thousands of stages.
# That is a third of a small fit's runtime, so use this size unless the application sets its own.
BROADCAST_BLOCK_SIZE_CONF = "spark.broadcast.blockSize", "128k"


def configure_spark_for_training(spark: SparkSession) -> None:
    """Set up a checkpoint directory and a broadcast block size suited to jobs with many stages."""
    get_shared_folder(spark)
    spark.sparkContext._conf.setIfMissing(*BROADCAST_BLOCK_SIZE_CONF)


def training_table(
    rows: DataFrame, n_values: int, useful_tasks: float = math.inf
) -> DataFrame:
    """Repartition and checkpoint rows, sizing partitions for ``n_values`` total feature values.

    The partition count exceeds ``useful_tasks`` only when needed to fit in memory. Rows are
    partitioned and sorted by their non-``features`` columns, so the layout depends only on the
    data. If those columns uniquely identify each row, a seed gives the same model on any cluster.
    """
    configure_spark_for_training(rows.sparkSession)
    return repartition_for_training(rows, n_values, useful_tasks).checkpoint()


@dataclass(frozen=True)
class MllibModels:
    """Fitted classifiers keyed by held-out fold, with None where there was no training data."""

    fitted: Mapping[int, Transformer | None]
    n_classes: int

    def score(self, rows: DataFrame) -> DataFrame:
        return union_all(self._score_with(name, rows) for name in self.fitted)

    def _score_with(self, name: int, rows: DataFrame) -> DataFrame:
        scored_df = rows.filter(F.array_contains("models", name))
        model = self.fitted[name]
        probabilities = F.array_repeat(F.lit(1 / self.n_classes), self.n_classes)
        if model is not None:
            # Pad with zeros: a classifier may omit trailing classes absent from its training data.
            padded = F.concat(
                vector_to_array("probability"), F.lit([0.0] * self.n_classes)
            )
            scored_df = model.transform(scored_df)
            probabilities = F.slice(padded, 1, self.n_classes)
        return scored_df.select(
            *get_passthrough_columns(rows),
            F.lit(name).alias("model"),
            probabilities.alias("probabilities")
        )


@dataclass(frozen=True)
class MllibLearner:
    """Wraps any probabilistic classifier or pipeline that uses MLlib's default column names.

    ``settings`` is part of each fit's ledger key, so it must cover everything that affects the
    estimator. ``cost`` is the compute cost per feature value, relative to a linear model. Above
    ``max_fit_rows`` labelled rows, models are fitted on a seeded, stratified sample of that size.
    """

    estimator: Callable[[Examples], Estimator]
    settings: Mapping[str, Any]
    cost: int = 1
    max_fit_rows: int | None = MAX_FIT_ROWS
    seed: int = SEED

    form = FeatureForm.VECTOR

    def fit(self, examples: Examples, held_out: Sequence[int]) -> MllibModels:
        def load_or_fit_model(fold: int) -> Transformer | None:
            if not any(examples.training_sizes(fold)):
                return None
            return examples.ledger.recall(
                (self.settings, self.max_fit_rows, self.seed, fold),
                lambda: self._fit_without(examples, fold),
                lambda model, version: model.save(version.path("model")),
                lambda version: PipelineModel.load(version.path("model")),
            )

        models = parallel_map(examples.spark, load_or_fit_model, held_out)
        return MllibModels(dict(zip(held_out, models)), examples.n_classes)

    def _fit_without(self, examples: Examples, fold: int) -> PipelineModel:
        sample = downsample_examples(examples, self.max_fit_rows, self.seed)
        n_values = sum(sample.sizes.values()) * sample.n_features * self.cost
        labelled_df = sample.labelled.withColumn(
            "label", F.col("target").cast("double")
        )
        train_df = sample.once(
            ("with labels", n_values), lambda: training_table(labelled_df, n_values)
        )
        return Pipeline(stages=[self.estimator(sample)]).fit(
            train_df.filter(F.col("fold") != fold)
        )


def network(
    hidden_layers: Sequence[int],
    tolerance: float = NETWORK_TOLERANCE,
    seed: int = SEED,
    max_fit_rows: int | None = MAX_FIT_ROWS,
    patience: int | None = NETWORK_PATIENCE,
) -> MllibLearner:
    """Build a learner that trains a feed-forward neural network on standardised features.

    Training stops early after ``patience`` rounds without a better validation log loss. The
    validation split is a seeded 20% of the training rows, so the held-out fold does not leak in.
    If ``patience`` is None, the network trains to convergence on all training rows.
    """

    def build_estimator(examples: Examples) -> Estimator:
        scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
        layers = [examples.n_features, *hidden_layers, examples.n_classes]
        classifier = MultilayerPerceptronClassifier(
            featuresCol="scaled",
            layers=layers,
            maxIter=UNLIMITED_ITERATIONS,
            tol=tolerance,
            seed=seed,
        )
        if patience is not None:
            row_hash = F.xxhash64(
                F.lit(seed), F.lit("spared"), *get_passthrough_columns(examples.rows)
            )
            classifier = StoppedPerceptron(
                classifier, row_hash % VALIDATION_SPLIT_DIVISOR == 0, patience
            )
        return Pipeline(stages=[scaler, classifier])

    settings = {
        "network": list(hidden_layers),
        "tolerance": tolerance,
        "patience": patience,
    }
    return MllibLearner(
        build_estimator, settings, cost=10, max_fit_rows=max_fit_rows, seed=seed
    )
