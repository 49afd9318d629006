"""License detection by exact phrase matching and a set-similarity join against notice templates.

Text is split into blocks at blank lines and at line breaks that follow the end of a sentence, so
hard-wrapped sentences stay intact. A block matches a template if it contains at least a given
fraction of the template's distinct words. The join is exact; its filters only prune pairs that
cannot match:

- Prefix filter: with words sorted by ascending corpus frequency, a match must contain one of the
  template's prefix words, because the remaining words are too few to reach the threshold.
- Length filter: a block must contain enough template words to reach the threshold.
- Positional filter: enough of the block's words must follow the first shared word.

Texts are read once and never shuffled. Collected and broadcast data is bounded by the size of the
templates. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.functions.values import bind, typed_literal
from traitforge.llm.columns import ascii_lower, literal_table, matches, text_or_empty
from traitforge.llm.license_texts import PHRASES, TEMPLATES, VARIANTS, LicenseTemplate
from traitforge.runtime import collect_bounded, materialize

LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_END = r"[.!?\n][ \t\r]*\n"

_INDEX_FIELDS = (
    "token: int, template_no: int, label: string, template: array<int>, marks: array<int>, "
    "needed: int"
)


class LicenseScan:
    """Detects license names and notices in documents.

    Each row is scanned independently and in full, so duplicate rows and null IDs each get a result.
    Null text is treated as empty: no words, no labels and a score of 0. Extra columns are dropped
    regardless of name, and empty input returns no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        phrases: Mapping[str, str] = PHRASES,
        containment: float = 0.8,
        variants: Mapping[str, str] = VARIANTS,
    ):
        self._docs = docs
        self._templates = templates
        self._phrases = phrases
        self._variants = dict(variants)
        self._sets = [set(words_of(template.text)) for template in templates]
        if not (0 < containment <= 1 and self._sets and all(self._sets)):
            raise ValueError(
                "Templates need words, and the containment must be in (0, 1]."
            )
        self._needed = [
            math.ceil(Fraction(str(containment)) * len(s)) for s in self._sets
        ]
        keywords = [words_of(template.marks) for template in templates]
        self._vocabulary = sorted(set().union(*self._sets, *keywords))

    def block_matches(self) -> DataFrame:
        """Return all block-template pairs that meet the threshold: ``doc_id``, ``block_no``,
        ``template_no``, ``label``, ``containment`` and ``has_marks`` (all keywords are present).
        """
        return self._matches.drop("row")

    def summary(self) -> DataFrame:
        """Return phrase match positions and license labels for each row.

        ``n_base`` counts phrase matches, and ``first_word`` and ``last_word`` are the start offsets
        of the first and last match. ``base_labels`` holds the phrase labels. ``labels`` adds those
        of templates that match with all their keywords, and ``score`` is the highest containment
        among those templates. If a block matches one of the ``variants``, template labels for the
        parent license are suppressed in that block.
        """
        by_block = (
            self._matches.filter("has_marks")
            .repartition("row")
            .groupBy("row", "block_no")
        )
        max_containment = F.max("containment").alias("score")
        blocks = by_block.agg(F.collect_set("label").alias("met"), max_containment)
        parent_labels = typed_literal(self._variants, "map<string, string>")
        specific_labels = F.array_except(
            "met", F.transform("met", lambda label: parent_labels[label])
        )
        by_row = blocks.select(
            "row", "score", F.explode(specific_labels).alias("label")
        ).groupBy("row")
        template_labels = by_row.agg(
            F.collect_set("label").alias("quoted"), F.max("score").alias("score")
        )
        phrase_labels = F.array_distinct("places.label")
        starts = F.col("places.start")
        labels = F.array_union(phrase_labels, F.coalesce("quoted", phrase_labels))
        return self._scanned.join(template_labels, "row", "left").select(
            "doc_id",
            "n_words",
            F.size(starts).cast("long").alias("n_base"),
            F.array_min(starts).alias("first_word"),
            F.array_max(starts).alias("last_word"),
            F.sort_array(phrase_labels).alias("base_labels"),
            F.sort_array(labels).alias("labels"),
            F.zeroifnull("score").alias("score"),
        )

    @cached_property
    def _scanned(self) -> DataFrame:
        """Each row's phrase matches (``places``) and its ``blocks`` as sets of template words."""

        def extract_template_words(block: Column) -> Column:
            return F.array_distinct(
                F.filter(block, lambda word: word.isin(self._vocabulary))
            )

        def scan_blocks(blocks: Column) -> Column:
            return bind(
                F.flatten(blocks),
                lambda words: F.struct(
                    F.size(words).cast("long").alias("n_words"),
                    _find_phrase_matches(words, self._phrases).alias("places"),
                    F.transform(blocks, extract_template_words).alias("blocks"),
                ),
            )

        block_texts = F.split(ascii_lower(text_or_empty()), BLOCK_END)
        blocks = F.transform(block_texts, lambda text: matches(text, LICENSE_WORD))
        scanned = self._docs.select(
            "doc_id", F.inline(F.transform(F.array(blocks), scan_blocks))
        )
        return materialize(scanned.withColumn("row", F.monotonically_increasing_id()))

    @cached_property
    def _matches(self) -> DataFrame:
        blocks = self._scanned.select(
            "row", "doc_id", F.posexplode("blocks").alias("block_no", "words")
        )
        sorted_words = self._rarest_first(blocks)
        entries = self._prefix_entries(sorted_words)
        index = F.broadcast(literal_table(blocks.sparkSession, entries, _INDEX_FIELDS))

        min_words = min(self._needed)
        indexed_words = sorted({sorted_words[entry["token"]] for entry in entries})
        candidate_blocks = blocks.filter(F.size("words") >= min_words).filter(
            F.exists("words", lambda word: word.isin(indexed_words))
        )
        ranks = typed_literal(
            {word: rank for rank, word in enumerate(sorted_words)}, "map<string, int>"
        )
        encoded = candidate_blocks.withColumn(
            "block", F.sort_array(F.transform("words", lambda w: ranks[w]))
        )
        prefix = F.slice("block", 1, F.size("block") - min_words + 1)
        probes = encoded.select("*", F.posexplode(prefix).alias("position", "token"))

        min_overlap = F.col("needed")
        overlap = F.array_intersect("block", "template")
        candidates = probes.join(index, "token").filter(
            (F.size("block") >= min_overlap)
            & (F.size("block") - F.col("position") >= min_overlap)
        )
        # The join emits a pair once per shared prefix word. Deduplicate by keeping the first.
        is_match = (F.array_min(overlap) == F.col("token")) & (
            F.size(overlap) >= min_overlap
        )
        return candidates.filter(is_match).select(
            "row",
            "doc_id",
            "block_no",
            "template_no",
            "label",
            (F.size(overlap) / F.size("template")).alias("containment"),
            (F.size(F.array_except("marks", "block")) == 0).alias("has_marks"),
        )

    def _rarest_first(self, blocks: DataFrame) -> list[str]:
        """Return the template words sorted by ascending block frequency across the corpus."""
        counts = blocks.select(F.explode("words").alias("word")).groupBy("word").count()
        frequency = dict(
            collect_bounded(counts, len(self._vocabulary), "template words")
        )
        return sorted(self._vocabulary, key=lambda word: frequency.get(word, 0))

    def _prefix_entries(self, sorted_words: Sequence[str]) -> list[dict]:
        ranks = {word: rank for rank, word in enumerate(sorted_words)}
        entries = []
        for i, template in enumerate(self._templates):
            tokens, min_overlap = (
                sorted(ranks[word] for word in self._sets[i]),
                self._needed[i],
            )
            template_fields = {
                "template_no": i,
                "label": template.label,
                "template": tokens,
                "marks": [ranks[word] for word in words_of(template.marks)],
                "needed": min_overlap,
            }
            entries += [
                {"token": token, **template_fields}
                for token in tokens[: len(tokens) - min_overlap + 1]
            ]
        return entries


def words_of(text: str) -> list[str]:
    """Tokenize a phrase or template using the same rules as for documents."""
    return re.findall(LICENSE_WORD, text.encode().lower().decode())


def _find_phrase_matches(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the ``label`` and ``start`` word offset of every exact phrase match."""
    empty_array = typed_literal([], "array<struct<label: string, start: bigint>>")

    def find_occurrences(phrase: list[str], label: str) -> Column:
        def match_at(word: Column, i: Column) -> Column:
            is_match = (word == phrase[0]) & (
                F.slice(words, i + 1, len(phrase)) == F.lit(phrase)
            )
            occurrence = F.struct(
                F.lit(label).alias("label"), i.cast("long").alias("start")
            )
            return F.when(is_match, occurrence)

        occurrences = F.array_compact(F.transform(words, match_at))
        return F.when(F.array_contains(words, phrase[0]), occurrences).otherwise(
            empty_array
        )

    return F.concat(
        empty_array,
        *[find_occurrences(words_of(text), label) for text, label in phrases.items()]
    )
