"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages
except the last preserve the document schema. Each result is materialized to shared storage, so
losing an executor never triggers recomputation of an earlier stage.

Every stage processes texts of any length without truncation, accepts nulls in any column, passes
through extra columns regardless of their names, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from traitforge.llm import bpe
from traitforge.llm.jaccard import JaccardJoin
from traitforge.llm.jobs import RANKS_FILE, DEFAULT_MIX_CONFIG, read_documents
from traitforge.llm.mixing import Mixture
from traitforge.llm.quality import filter_by_ledger
from traitforge.llm.secret_scan import find_common_words, mask_secrets
from traitforge.llm.word_shuffle import resolve_tokenizer_file
from traitforge.runtime import materialize, resolve_output_folder, own_scratch


def drop_low_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter documents with the default quality policy, dropping null and empty texts.

    Saves the ``ledger`` and ``ablations`` tables so that other policies can be evaluated without
    rescanning the texts.
    """
    return filter_by_ledger(docs, resolve_output_folder(spark, output_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster.

    Duplicate rows are kept once. Rows with a null id or no words cannot be matched and are retained.
    """
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secret values. No rows are dropped, and texts without secrets are unchanged."""
    return mask_secrets(docs, find_common_words(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights, treating null as a source.

    Null and empty texts count as zero words and are sampled at the same rate as adjacent rows.
    """
    return Mixture(docs, DEFAULT_MIX_CONFIG).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and a digest of the decoded bytes for each row, including duplicates.

    A null text is treated as empty and produces no token ids.
    """
    return bpe.round_trip(docs, bpe.read_ranks(resolve_tokenizer_file(RANKS_FILE)))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_copies),
    ("secret_scans", hide_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing the quality ledger to ``output_dir``.

    A stage's intermediate tables are removed as soon as the next stage's result is written.
    """
    docs = read_documents(spark, sf_dir)
    cleanup_previous = None
    for _, stage in STAGES:
        options = {"output_dir": output_dir} if stage is drop_low_quality else {}
        with own_scratch(spark) as cleanup:
            docs = materialize(
                stage(spark, docs, sf_dir, **options), release_shuffles=True
            )
        if cleanup_previous:
            cleanup_previous()
        cleanup_previous = cleanup
    return docs
