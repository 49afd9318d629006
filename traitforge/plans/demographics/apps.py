"""Jobs that derive counts, multi-hot flags, ids, topics and embeddings from installed-app lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.functions.text import (
    split_non_empty,
    count_fields,
    split_fields,
    word_tokens,
)
from traitforge.learning.topics import topic_shares
from traitforge.learning.vectors import MIN_COUNT, saved_token_vectors
from traitforge.operators import categories, tokens
from traitforge.operators.embeddings import lookup_table
from traitforge.operators.skew import skew_aware_lookup
from traitforge.operators.splits import SEED
from traitforge.runtime import resolve_output_folder, ensure_parallelism
from traitforge.sources.store import save_json, save_table, load_or_compute_table
from traitforge.sources.tables import read_table

APP_SEPARATOR = "#"
SEQUENCE_LENGTH = 100
N_TOPICS = 10
VECTOR_DIMENSIONS = 128
SUBSAMPLING_THRESHOLD = 0.002


@job
def app_count_checkpoint(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Count each user's installed apps and save them as ``app_counts`` for later runs to reuse."""

    def count_apps() -> DataFrame:
        app_count = count_fields(F.col("apps"), APP_SEPARATOR).alias("app_number")
        return read_table(spark, input_dir, "user_apps").select("uid", app_count)

    return load_or_compute_table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/app_counts",
        count_apps,
        refresh,
    )


@job
def app_category_multihot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Multi-hot encode the categories of each user's installed apps.

    Also saves ``category_positions``, with each category's index and the number of categories.
    """
    catalogue = read_table(spark, input_dir, "app_categories")
    names = categories.fit_categories(catalogue, ["category"])["category"]
    category_index = {
        "size": len(names),
        "positions": {name: i for i, name in enumerate(names)},
    }
    save_json(
        spark,
        category_index,
        f"{resolve_output_folder(spark, output_dir)}/category_positions",
    )
    apps = split_fields(F.col("apps"), APP_SEPARATOR).alias("tokens")
    docs = ensure_parallelism(read_table(spark, input_dir, "user_apps")).select(
        "uid", apps
    )
    return tokens.category_flags(
        docs, "uid", catalogue.toDF("token", "category"), names
    )


@job
def app_token_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the sparse user-by-token count matrix over a shared alphabetical vocabulary.

    Also saves ``vocabulary``, so that any split or new data can be encoded with the same ids.
    """
    docs = read_word_lists(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    vocabulary = save_table(
        tokens.build_alphabetical_vocabulary(docs), f"{folder}/vocabulary"
    )
    counts = skew_aware_lookup(
        tokens.token_counts(docs), vocabulary.drop("n_times"), ["token"], "n_lists"
    )
    return counts.select("uid", "token", F.col("token_id").alias("token_no"), "n_times")


@job
def app_token_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign app ids from 1 by descending frequency; 0 is reserved for padding."""
    return tokens.build_frequency_vocabulary(read_app_lists(spark, input_dir))


@job
def padded_app_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each user's last 100 apps as a sequence of ids, left-padded with 0."""
    docs = read_app_lists(spark, input_dir).withColumn("n_tokens", F.size("tokens"))
    return tokens.padded_sequences(
        docs, tokens.build_frequency_vocabulary(docs), SEQUENCE_LENGTH
    )


@job
def user_app_topics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Compute each user's distribution over ten app topics and save it as ``app_topics``."""

    def fit_topics() -> DataFrame:
        docs = read_word_lists(spark, input_dir).withColumn(
            "n_tokens", F.size("tokens").cast("long")
        )
        return topic_shares(docs, N_TOPICS)

    return load_or_compute_table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/app_topics",
        fit_topics,
        refresh,
    )


@job
def frequent_app_subsampling(
    spark: SparkSession,
    input_dir: str,
    threshold: float = SUBSAMPLING_THRESHOLD,
    min_count: int = MIN_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Drop rare apps and subsample very frequent ones, deterministically for a given seed."""
    return tokens.subsample(
        read_app_lists(spark, input_dir), threshold, min_count, seed
    )


@job
def app_embeddings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
    partitions: int | None = None,
    subsampling: float | None = None,
) -> DataFrame:
    """Train skip-gram app embeddings and save the model and vectors as ``app_vectors``.

    The number of training tasks scales with the input unless ``partitions`` is set. Given a
    ``subsampling`` threshold, such as 0.002, the app lists are first subsampled as in
    ``frequent_app_subsampling``.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/app_vectors"
    docs = read_app_lists(spark, input_dir)
    return saved_token_vectors(
        docs, folder, VECTOR_DIMENSIONS, refresh, partitions, subsampling
    )


@job
def app_vector_lookup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Save the app embeddings as ``vector_lookup``, indexed by the ids in the padded sequences.

    This is the frozen embedding layer for a sequence model that is trained elsewhere.
    """
    folder = resolve_output_folder(spark, output_dir)
    vectors = app_embeddings(spark, input_dir, folder, refresh)
    return save_vector_lookup(
        app_token_index(spark, input_dir), vectors, VECTOR_DIMENSIONS, folder
    )


def save_vector_lookup(
    vocabulary: DataFrame,
    vectors: DataFrame,
    dimensions: int,
    output_dir: str | None = None,
) -> DataFrame:
    """Save embeddings by token id, with zero vectors for padding and missing embeddings."""
    folder = resolve_output_folder(vocabulary.sparkSession, output_dir)
    return save_table(
        lookup_table(vocabulary, vectors, dimensions), f"{folder}/vector_lookup"
    )


def read_word_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each user's apps as lowercase word tokens, for bag-of-words models."""
    words = word_tokens(F.col("apps")).alias("tokens")
    return ensure_parallelism(read_table(spark, input_dir, "user_apps")).select(
        "uid", words
    )


def read_app_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each user's app names verbatim, in installation order."""
    apps = split_non_empty(F.col("apps"), APP_SEPARATOR).alias("tokens")
    return ensure_parallelism(read_table(spark, input_dir, "user_apps")).select(
        "uid", apps
    )
