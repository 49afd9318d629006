"""Text quality rules, with results recorded in a ledger of metrics and failure bits.

Texts are read once. Each rule maps to one bit of ``failure_bits`` and a policy is a pair of
bitmasks, so other policies and rule ablations can be evaluated from the ledger alone.

Each row is evaluated independently, with no shuffle, so duplicate rows and null ids each get a
ledger row. Null text is treated as empty and fails ``too_few_words``. Metrics cover the full text.
Filtering preserves other columns regardless of name, and empty input produces no rows.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.functions.values import bind, typed_literal
from traitforge.llm.columns import WORD, count_matches, split_words, text_or_empty
from traitforge.runtime import materialize
from traitforge.sources.store import save_table

WINDOW_WORDS = 5
SYMBOL = r"[#*$%&|<>]"
CAPITAL = r"\p{Lu}"
NON_LETTER = r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"

# Failure predicates over the text metrics m. A rule's position sets its bit, so add new rules last.
RULES = {
    "too_few_words": lambda m: m.n_words < 10,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 25 * m.n_words,
    "shouting": lambda m: 100 * m.n_capitals > 60 * m.n_letters,
    "stuttering": lambda m: 100 * m.n_stutters > 40 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "few_letters": lambda m: 100 * m.n_letters < 40 * m.word_chars,
    "odd_word_length": lambda m: ~m.word_chars.between(2 * m.n_words, 20 * m.n_words),
}


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps a text that fails no ``fatal`` rule and at most ``tolerated`` of the ``warnings``."""

    version: int
    fatal: Sequence[str]
    warnings: Sequence[str] = ()
    tolerated: int = 0

    def keeps(self, bits: Column) -> Column:
        n_warnings = F.bit_count(bits.bitwiseAND(rule_mask(self.warnings)))
        return (bits.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_few_words", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "shouting", "stuttering"),
    warnings=("repeated_lines", "few_letters", "odd_word_length"),
    tolerated=1,
)
POLICIES = {policy.version: policy for policy in (BASE_POLICY, STANDARD_POLICY)}


def build_rule_ledger(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns, all text metrics and ``failure_bits`` for each row."""

    def add_failure_bits(measured: Column) -> Column:
        return measured.withField("failure_bits", _failure_bits(measured))

    # A generator stops the optimiser from recomputing the metrics for each column or later filter.
    return docs.select(
        *keep,
        F.inline(
            F.transform(
                F.array(compute_text_metrics(text_or_empty())), add_failure_bits
            )
        ),
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the ledger."""
    passes_policy = policy.keeps(F.col("failure_bits"))
    return ledger.withColumns(
        {"kept": passes_policy, "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all their columns."""
    return docs.filter(
        bind(bind(compute_text_metrics(text_or_empty()), _failure_bits), policy.keeps)
    )


def filter_by_ledger(
    docs: DataFrame, output_dir: str, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Filter like ``filter_by_policy``, but first save the ``ledger`` and ``ablations`` tables.

    Each document is materialized alongside its ledger entry, so filtering needs no join.
    """
    nested_docs = docs.select("doc_id", "text", F.struct("*").alias("document"))
    entries = materialize(build_rule_ledger(nested_docs, keep=("doc_id", "document")))
    ledger = save_table(entries.drop("document"), f"{output_dir}/ledger")
    save_table(compute_ablations(ledger, policy), f"{output_dir}/ablations")
    return apply_policy(entries, policy).filter("kept").select("document.*")


def compute_ablations(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the effect of removing each rule from the policy, grouped by the ``by`` columns.

    ``n_regained`` and ``words_regained`` count the extra documents and words that would pass
    without the rule. ``always_with`` and ``ever_with`` are the bitwise AND and OR of
    ``failure_bits`` over the documents that fail it. An empty ledger produces no rows.
    """
    failure_counts = ledger.groupBy(*by, "failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    masks = typed_literal(
        {name: rule_mask([name]) for name in RULES}, "map<string, bigint>"
    )
    bits, mask = F.col("failure_bits"), F.col("mask")
    fails_rule = bits.bitwiseAND(mask) != 0
    is_regained = ~policy.keeps(bits) & policy.keeps(
        bits.bitwiseAND(F.bitwise_not(mask))
    )
    return (
        failure_counts.select("*", F.explode(masks).alias("rule", "mask"))
        .groupBy(*by, "rule")
        .agg(
            F.sum(F.when(fails_rule, F.col("n_docs")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(is_regained, F.col("n_docs")).otherwise(0)).alias(
                "n_regained"
            ),
            F.sum(F.when(is_regained, F.col("n_words")).otherwise(0)).alias(
                "words_regained"
            ),
            F.bit_and(F.when(fails_rule, bits)).alias("always_with"),
            F.bit_or(F.when(fails_rule, bits)).alias("ever_with"),
        )
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules.

    Only lines containing a word are counted, and a line is a duplicate if it equals an earlier
    one. ``n_stutters`` counts words that are identical to the preceding word.
    """

    def build_metrics(parts: Column) -> Column:
        words = parts.words
        lines = parts.lines
        residual_chars = parts.signs
        word_chars = F.length(F.concat_ws("", words))
        metrics = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches(residual_chars, SYMBOL),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeats(words),
            "n_lines": F.size(lines),
            "n_letters": word_chars - count_matches(residual_chars, NON_LETTER),
            "n_capitals": count_matches(residual_chars, CAPITAL),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in metrics.items()]
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    # Strip a-z and spaces first: they make up most of a text and match none of the counted patterns.
    residual_chars = F.regexp_replace(text, "[a-z ]+", "")
    parts = {"words": split_words(text), "lines": lines, "signs": residual_chars}
    return bind(
        F.struct(*[part.alias(name) for name, part in parts.items()]), build_metrics
    )


def _failure_bits(measured: Column) -> Column:
    flags = [predicate(measured).cast("long") for predicate in RULES.values()]
    return reduce(
        lambda a, b: a.bitwiseOR(b), map(F.shiftleft, flags, range(len(flags)))
    )


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    The n-gram strings are only built and compared if two n-grams have the same hash.
    """

    def get_ngram(start: Column) -> list[Column]:
        # The trailing n-grams are truncated, so they never match another.
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def build_ngram_struct(_: Column, start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.window.isin(
                F.get(sorted_ngrams, i - 1).window, F.get(sorted_ngrams, i + 1).window
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda a, b: a + b
        )

    hashes = F.transform(words, lambda _, start: F.xxhash64(*get_ngram(start)))
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(words)
    starts = bind(
        F.sort_array(F.transform(words, build_ngram_struct)), find_duplicate_starts
    )
    return F.when(all_distinct, 0).otherwise(bind(starts, count_covered_words))
