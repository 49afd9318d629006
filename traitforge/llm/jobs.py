"""Job entry points for the corpus operators. Each takes a SparkSession and an input directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source) and ``embeddings.parquet``
(vec_id, embedding). Jobs return per-row reports; use the underlying operators to get texts, spans
and files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.llm import bpe, periodic, personal_data, quality, secret_scan, spelling
from traitforge.llm.jaccard import JaccardJoin
from traitforge.llm.languages import MAX_TRAINING_TEXTS, LanguageModel
from traitforge.llm.licenses import LicenseScan
from traitforge.llm.mixing import Mixture, MixConfig
from traitforge.llm.neighbours import SearchConfig, nearest_neighbours
from traitforge.llm.sharding import Sharding, SlotMap
from traitforge.llm.spans import format_spans
from traitforge.llm.token_counts import UnigramModel, count_tokens
from traitforge.llm.word_shuffle import resolve_tokenizer_file
from traitforge.runtime import resolve_output_folder
from traitforge.sources.store import (
    save_table,
    get_or_build_stage,
    load_or_compute_table,
    list_versions,
)
from traitforge.sources.tables import table_path

DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all columns of the documents table in ``input_dir``."""
    return spark.read.parquet(table_path(input_dir, "documents"))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words are sampled from each document with source weights 5, 2 and 1."""
    return Mixture(read_documents(spark, input_dir), DEFAULT_MIX_CONFIG).ledger()


def quality_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy_version: int = quality.STANDARD_POLICY.version,
    refresh: bool = False,
) -> DataFrame:
    """Evaluate the quality rules on each document and report whether the policy keeps it.

    The rule ledger and per-rule ablations are saved. Later runs with the same output directory
    apply their policy to the saved ledger without rereading the texts.
    """
    output_path = resolve_output_folder(spark, output_dir)
    policy = quality.POLICIES[policy_version]
    docs = read_documents(spark, input_dir)
    ledger = load_or_compute_table(
        spark, f"{output_path}/ledger", lambda: quality.build_rule_ledger(docs), refresh
    )
    save_table(quality.compute_ablations(ledger, policy), f"{output_path}/ablations")
    base_failed = ~quality.BASE_POLICY.keeps(F.col("failure_bits"))
    results = quality.apply_policy(ledger, policy).withColumn(
        "base_failed", base_failed
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def license_scan(
    spark: SparkSession, input_dir: str, containment: float = 0.8
) -> DataFrame:
    """Label each document with the licenses detected by name or by notice text."""
    summary = LicenseScan(
        read_documents(spark, input_dir), containment=containment
    ).summary()
    array_cols = "base_labels", "labels"
    return summary.withColumns({name: F.array_join(name, ",") for name in array_cols})


def slot_sharding(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_shards: int = 16,
) -> DataFrame:
    """Assign documents to shards balanced by byte size; ``slot`` is the position within a shard.

    The slot map is saved. Later runs with the same output directory update it incrementally.
    """
    slot_map_path = f"{resolve_output_folder(spark, output_dir)}/slot_map"
    previous_map = (
        SlotMap.load(spark, slot_map_path)
        if list_versions(spark, slot_map_path)
        else None
    )
    sharding = Sharding(read_documents(spark, input_dir), n_shards, previous_map)
    sharding.slot_map.save(spark, slot_map_path)
    return sharding.placement().select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "is_scattered",
        F.lit(sharding.slot_map.version).alias("map_version"),
    )


def forest_neighbours(
    spark: SparkSession, input_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose ID is a multiple of ``query_step``."""
    vectors = spark.read.parquet(table_path(input_dir, "embeddings"))
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_step == 0), SearchConfig(k)
    )


def bpe_round_trip(
    spark: SparkSession,
    input_dir: str,
    tokenizer_dir: str | None = None,
    file: str = RANKS_FILE,
) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded bytes."""
    ranks = bpe.read_ranks(resolve_tokenizer_file(file, tokenizer_dir))
    return bpe.round_trip(read_documents(spark, input_dir), ranks, with_ids=False)


def unigram_token_counts(
    spark: SparkSession,
    input_dir: str,
    tokenizer_dir: str | None = None,
    file: str = SENTENCEPIECE_MODEL_FILE,
) -> DataFrame:
    """Count each document's tokens using a unigram model over a SentencePiece vocabulary."""
    model = UnigramModel.read(resolve_tokenizer_file(file, tokenizer_dir))
    return count_tokens(read_documents(spark, input_dir), model)


def jaccard_join(
    spark: SparkSession,
    input_dir: str,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Cluster exact and near-duplicates by word shingles, and count each document's matches.

    Also returns one matching document as ``partner_id``. Disabling ``count_links`` returns only
    components and partners, which avoids work that is quadratic in the near-duplicate group size.
    """
    join = JaccardJoin(read_documents(spark, input_dir), width, threshold)
    return join.links(with_partner=True) if count_links else join.groups()


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect secrets in each document: known formats and hard-to-guess credentials."""
    docs = read_documents(spark, input_dir)
    detections = secret_scan.find_secrets(docs, secret_scan.find_common_words(docs))
    return _build_span_report(detections, secret_scan.BASE_KINDS)


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect emails, IP addresses, card and phone numbers in each document, even if obfuscated."""
    detections = personal_data.find_personal_data(read_documents(spark, input_dir))
    return _build_span_report(detections, personal_data.KINDS)


def language_labels(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_training_texts: int = MAX_TRAINING_TEXTS,
    refresh: bool = False,
) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation.

    The model is trained on at most ``max_training_texts`` of the remaining documents and saved.
    Later runs with the same output directory reuse it unless ``refresh`` is set.
    """
    docs = read_documents(spark, input_dir)
    output_path = resolve_output_folder(spark, output_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    model_version = get_or_build_stage(
        spark,
        f"{output_path}/language_model",
        lambda version: LanguageModel.fit(
            docs.filter(~held_out), max_training_texts
        ).save(version),
        refresh,
    )
    predictions = LanguageModel.load(model_version).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def spelling_variants(
    spark: SparkSession,
    input_dir: str,
    min_length: int = spelling.MIN_LENGTH,
    min_count: int = spelling.MIN_COUNT,
    dominance: float = spelling.MIN_FREQUENCY_RATIO,
) -> DataFrame:
    """Map each word in the corpus to a much more frequent spelling at edit distance 1."""
    occurrences = spelling.extract_words(read_documents(spark, input_dir), min_length)
    return spelling.group_variants(occurrences, min_length, min_count, dominance)


def periodic_runs(
    spark: SparkSession, input_dir: str, min_length: int = periodic.MIN_RUN_WORDS
) -> DataFrame:
    """Return each document's periodic runs and its text with the repetitions removed."""
    return periodic.find_runs(read_documents(spark, input_dir), min_length)


JOBS = (
    bpe_round_trip,
    forest_neighbours,
    jaccard_join,
    language_labels,
    license_scan,
    periodic_runs,
    personal_data_spans,
    quality_rules,
    secret_spans,
    slot_sharding,
    source_mix,
    spelling_variants,
    unigram_token_counts,
)


def _build_span_report(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return base span counts by kind, a digest of the base spans, and all spans as a string."""
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return detections.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
