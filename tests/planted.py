"""Synthetic three-class examples where each class has a higher rate for one of eight tokens."""

from dataclasses import replace

import numpy as np
from pyspark.ml.functions import array_to_vector

from traitforge.learning.base import Examples
from traitforge.runtime import create_small_table

N_ROWS, N_CLASSES, N_TOKENS = 150, 3, 8
RNG = np.random.default_rng(0)
TARGETS = RNG.choice(N_CLASSES, N_ROWS, p=[0.5, 0.3, 0.2])
COUNTS = RNG.poisson(0.4 + 1.5 * (np.arange(N_TOKENS) == TARGETS[:, None]))
FOLDS = np.arange(N_ROWS) % 2
ONE_HOT = np.eye(N_CLASSES)[TARGETS]


def make_examples(spark, features, element_type, targets=TARGETS):
    rows = zip(range(N_ROWS), targets.tolist(), FOLDS.tolist(), features)
    df = create_small_table(
        spark, rows, f"uid int, target int, fold int, features array<{element_type}>"
    )
    return Examples.store(df.coalesce(1), N_CLASSES, N_TOKENS)


def make_bag_examples(spark, targets=TARGETS):
    return make_examples(
        spark, [np.repeat(range(N_TOKENS), n) for n in COUNTS], "long", targets
    )


def make_vector_examples(spark, targets=TARGETS, n_classes=N_CLASSES):
    dense_examples = make_examples(spark, COUNTS.tolist(), "double", targets)
    vector_df = dense_examples.rows.withColumn("features", array_to_vector("features"))
    return replace(dense_examples, rows=vector_df, n_classes=n_classes)


def collect_column(df, column):
    return np.array([row[column] for row in df.orderBy("uid").collect()])
