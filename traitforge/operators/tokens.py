"""Vocabularies, token counts, TF-IDF weights and id sequences for tokenized documents.

``docs`` has one row per key and a ``tokens`` array column. Vocabularies are joined as DataFrames
rather than held in memory, so they can be of any size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traitforge.functions.aggregates import total
from traitforge.functions.arrays import pad_left, tally
from traitforge.functions.values import position_in
from traitforge.operators.ordering import rank_rows
from traitforge.operators.skew import skew_aware_lookup
from traitforge.runtime import materialize

PADDING_ID = 0


def token_counts(docs: DataFrame) -> DataFrame:
    """Return one row per document and ``token`` with its count, ``n_times``, without a shuffle."""
    counts = docs.select(
        "*", F.inline(tally(F.col("tokens"))).alias("token", "n_times")
    )
    return counts.drop("tokens").withColumn("n_times", F.col("n_times").cast("long"))


def token_frequencies(docs: DataFrame) -> DataFrame:
    """Return each token's total count, ``n_times``, and document frequency, ``n_lists``."""
    by_token = token_counts(docs.select("tokens")).groupBy("token")
    return by_token.agg(
        F.sum("n_times").alias("n_times"), F.count("*").alias("n_lists")
    )


def vocabulary_size(docs: DataFrame) -> int:
    """Return the number of distinct tokens."""
    occurrences = docs.select(F.explode_outer("tokens").alias("token"))
    return occurrences.agg(F.count_distinct("token")).first()[0]


def build_alphabetical_vocabulary(docs: DataFrame) -> DataFrame:
    """Build a vocabulary with ``token_id`` starting at 0, in code point order."""
    return _assign_token_ids(rank_rows(token_frequencies(docs), ["token"]), first_id=0)


def build_frequency_vocabulary(docs: DataFrame) -> DataFrame:
    """Build a materialized vocabulary with ``token_id`` starting at 1, most frequent first."""
    ranked = rank_rows(token_frequencies(docs), [F.desc("n_times"), "token"])
    return materialize(_assign_token_ids(ranked, first_id=PADDING_ID + 1))


def encode(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace ``tokens`` with ``token_ids``, in order, dropping out-of-vocabulary tokens."""
    keys = [column for column in docs.columns if column != "tokens"]
    occurrences = docs.select(
        *keys, F.posexplode_outer("tokens").alias("position", "token")
    )
    encoded_token = F.when(F.isnotnull("token_id"), F.struct("position", "token_id"))
    return (
        skew_aware_lookup(occurrences, vocabulary, ["token"], load="n_times")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(encoded_token))["token_id"].alias("token_ids"))
    )


def bags(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the documents with zero-based token ids as ``features``, and the vocabulary size."""
    vocabulary = build_frequency_vocabulary(docs)
    encoded = encode(docs, vocabulary.withColumn("token_id", F.col("token_id") - 1))
    return encoded.withColumnRenamed("token_ids", "features"), vocabulary.count()


def padded_sequences(docs: DataFrame, vocabulary: DataFrame, length: int) -> DataFrame:
    """Encode the last ``length`` in-vocabulary tokens as left-padded ``token_ids``."""
    padded = pad_left(F.col("token_ids"), length, F.lit(PADDING_ID).cast("long"))
    return encode(docs, vocabulary).withColumn("token_ids", padded)


def subsample(
    docs: DataFrame, threshold: float, min_count: int, seed: int
) -> DataFrame:
    """Subsample frequent tokens, a standard preprocessing step for skip-gram training.

    Tokens with fewer than ``min_count`` occurrences are dropped. If t is ``threshold`` times the
    remaining token count, each of a token's c occurrences is kept with probability
    min(1, sqrt(t/c) + t/c). ``tokens`` is replaced by ``n_tokens`` (original length),
    ``expected_kept`` (sum of keep probabilities) and ``kept`` (sampled tokens, in order). Sampling
    depends on the seed, the other columns and the token position, not on row order or partitioning.
    """
    if threshold <= 0:
        raise ValueError("The threshold must be above 0.")
    counts = token_frequencies(docs).select("token", "n_times")
    frequent_tokens = materialize(counts.filter(F.col("n_times") >= min_count))
    ratio = (
        threshold * frequent_tokens.agg(total("n_times")).first()[0] / F.col("n_times")
    )
    keep_probability = F.least(F.lit(1.0), F.zeroifnull(F.sqrt(ratio) + ratio))

    keys = [column for column in docs.columns if column != "tokens"]
    occurrences = docs.select(
        *keys, F.posexplode_outer("tokens").alias("position", "token")
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys, "position"), 11) / 2**53
    )
    sampled = F.collect_list(
        F.when(uniform_draw < keep_probability, F.struct("position", "token"))
    )
    return (
        skew_aware_lookup(occurrences, frequent_tokens, ["token"], load="n_times")
        .groupBy(*keys)
        .agg(
            F.count("position").alias("n_tokens"),
            F.sum(keep_probability).alias("expected_kept"),
            F.sort_array(sampled)["token"].alias("kept"),
        )
    )


def category_flags(
    docs: DataFrame, key: str, catalogue: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Multi-hot encode each document's token categories as ``flags``, and add ``n_categories``.

    ``catalogue`` can have any number of ``category`` rows per ``token``. Each token's categories
    are packed into bitmasks to avoid join fan-out.
    """
    position = position_in(categories, F.col("category")) - 1
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), position % 64)
    mask_columns = [f"word_{i}" for i in range(len(categories) // 64 + 1)]
    token_masks = catalogue.groupBy("token").agg(
        *[
            F.bit_or(F.when(F.floor(position / 64) == i, bit)).alias(name)
            for i, name in enumerate(mask_columns)
        ]
    )
    occurrences = docs.select(key, F.explode_outer("tokens").alias("token"))
    doc_masks = (
        skew_aware_lookup(occurrences, token_masks, ["token"])
        .groupBy(key)
        .agg(*[F.zeroifnull(F.bit_or(name)).alias(name) for name in mask_columns])
    )
    flags = F.transform(
        F.array_repeat(F.lit(0), len(categories)),
        lambda _, i: F.getbit(F.array(*mask_columns)[F.shiftright(i, 6)], i % 64).cast(
            "int"
        ),
    )
    n_categories = sum(F.bit_count(name) for name in mask_columns)
    return doc_masks.select(
        key, flags.alias("flags"), n_categories.alias("n_categories")
    )


def tfidf_weights(docs: DataFrame, key: str) -> DataFrame:
    """Compute each token's smoothed TF-IDF ``weight``, L2-normalized per document."""
    norm = F.sqrt(F.sum(F.pow("weight", 2)).over(Window.partitionBy(key)))
    return _raw_tfidf(docs, key).withColumn("weight", F.col("weight") / norm)


def tfidf_sums(docs: DataFrame, key: str) -> DataFrame:
    """Return the sum of ``tfidf_weights`` for each non-empty document."""
    normalized_sum = F.sum("weight") / F.sqrt(F.sum(F.pow("weight", 2)))
    return _raw_tfidf(docs, key).groupBy(key).agg(normalized_sum.alias("tfidf_sum"))


def _assign_token_ids(ranked: DataFrame, first_id: int) -> DataFrame:
    token_id = (F.col("rank") - 1 + first_id).alias("token_id")
    return ranked.select("token", token_id, "n_times", "n_lists")


def _raw_tfidf(docs: DataFrame, key: str) -> DataFrame:
    by_token = docs.select(
        F.explode(F.array_distinct("tokens")).alias("token")
    ).groupBy("token")
    doc_frequencies = materialize(by_token.agg(F.count("*").alias("n_lists")))
    idf = F.log((1 + docs.count()) / (1 + F.col("n_lists"))) + 1
    counts = skew_aware_lookup(
        token_counts(docs.select(key, "tokens")), doc_frequencies, ["token"], "n_lists"
    )
    weight = F.col("n_times") * idf
    return counts.select(key, "token", "n_times", "n_lists", weight.alias("weight"))
