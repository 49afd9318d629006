"""Group rare spelling variants under their canonical form.

Word pairs at edit distance 1 are found by a breadth-first traversal of the vocabulary trie, for all
words at once. The frontier is a DataFrame of search states: a ``word`` has been consumed up to
``position`` and has reached ``node`` with 0 or 1 ``edits``. Each iteration joins the frontier with
that level's edges, and a state that reaches a leaf with one edit yields a neighbour.

The trie is path-compressed: a node is identified by its prefix, and an edge covers all letters up
to the next branch. The number of levels therefore depends on the branches along a path, not on word
length. A word that is a prefix of other words reaches its leaf through an empty edge. Words diverge
only at nodes, so edits are only tried there. Each pair is found once: by a deletion from the longer
word or, for equal lengths, by a substitution in the lexicographically smaller one.

Nodes near the root are skewed join keys, so their edges (one per letter) are broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.llm.columns import ascii_lower, matches
from traitforge.operators.reshape import union_all
from traitforge.operators.skew import SkewedFrame
from traitforge.runtime import materialize, ensure_parallelism

# The letters of Basic Latin and the upper part of Latin-1.
LETTER = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 6
MIN_COUNT = 5
MIN_FREQUENCY_RATIO = 5


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    A-Z is lowercased. Null and empty texts yield no words, long texts are not truncated, and
    duplicate rows are each processed.
    """
    runs = F.explode(matches(F.col("text"), f"{LETTER}{{{min_length},}}")).alias("run")
    run = F.col("run")
    # Translating characters is slow, so only do it for the few words with uppercase letters.
    word = F.when(F.lower(run) == run, run).otherwise(ascii_lower(run)).alias("word")
    return (
        ensure_parallelism(docs.select("doc_id", "text"))
        .select("doc_id", runs)
        .select("doc_id", word)
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance_ratio: float = MIN_FREQUENCY_RATIO,
) -> DataFrame:
    """Return the canonical form, root and counts for each distinct ``word``.

    Only words meeting ``min_length`` and ``min_count`` are included. A word's ``form`` is the most
    frequent of its ``n_near`` neighbours (the lexicographically smallest on ties), provided its
    count ``form_n`` is at least ``dominance_ratio`` times the word's count ``n``. ``root`` is the
    last word in the chain of forms. Null words are dropped, other columns are ignored regardless of
    their names, and empty input produces no rows.
    """
    if dominance_ratio <= 1:
        raise ValueError(
            "The dominance must be above 1, or forms could lead in a circle."
        )
    eligible_words = occurrences.select("word").filter(F.length("word") >= min_length)
    counts = eligible_words.groupBy("word").agg(F.count("*").alias("n"))
    words = materialize(counts.filter(F.col("n") >= min_count), release_shuffles=True)

    pairs = find_one_edit_pairs(words)
    neighbours = pairs.union(pairs.select("other", "word")).join(
        words.toDF("other", "n"), "other"
    )
    most_frequent = F.min(F.struct((-F.col("n")).alias("rarity"), "other")).alias(
        "best"
    )
    neighbour_stats = neighbours.groupBy("word").agg(
        F.count("*").alias("n_near"), most_frequent
    )
    is_dominant = -F.col("best.rarity") >= dominance_ratio * F.col("n")
    forms = materialize(
        words.join(neighbour_stats, "word", "left").select(
            "word",
            F.when(is_dominant, F.col("best.other")).alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(is_dominant, -F.col("best.rarity")).alias("form_n"),
        )
    )
    return forms.join(_resolve_roots(forms), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return each pair of words one insertion, deletion or substitution apart, exactly once.

    The output columns are ``word`` and ``other``, and edit distance is measured in code points.
    ``words`` must be deduplicated on ``word``.
    """
    initial_state = {"position": F.lit(0), "node": F.lit(""), "edits": F.lit(0)}
    frontier = materialize(
        ensure_parallelism(words.select("word").dropna()).withColumns(initial_state)
    )
    pair_dfs = []
    while not pair_dfs or not frontier.isEmpty():
        level = materialize(
            _advance_frontier(frontier, _outgoing_edges(frontier)),
            release_shuffles=True,
        )
        pair_dfs.append(
            level.filter("is_leaf").select("word", F.col("node").alias("other"))
        )
        frontier = level.filter("NOT is_leaf").drop("is_leaf")
    return materialize(union_all(pair_dfs))


def _outgoing_edges(frontier: DataFrame) -> DataFrame:
    """Build each frontier node's outgoing edges from its zero-edit states (its subtree's words)."""
    subtrees = frontier.filter("edits = 0").groupBy(
        "node", _peek_letter().alias("letter")
    )
    bounds = subtrees.agg(F.min("word").alias("first"), F.max("word").alias("last"))
    child = F.left("first", _common_prefix_length(F.col("first"), F.col("last")))
    label = F.substr(child, F.length("node") + 1).alias("label")
    edges = bounds.select(
        "node", "letter", label, F.expr("first = last").alias("is_leaf")
    )
    return materialize(edges.coalesce(max(1, len(frontier.inputFiles()))))


def _advance_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each state by one edge, excluding self-matches."""
    char, position = _peek_letter(), F.col("position")
    exact = frontier.filter("edits = 0")
    is_substitution = (char != "") & (F.col("letter") > char)
    exact_next = (
        SkewedFrame(exact, ["node"])
        .join(edges)
        .filter((F.col("letter") == char) | is_substitution)
    )

    # In a run of identical letters, delete only the last, since that is where the words diverge.
    deletable = exact.filter(char != _peek_letter(1))
    deletions = deletable.withColumns({"position": position + 1, "edits": F.lit(1)})
    edited = (
        frontier.filter("edits = 1").unionByName(deletions).withColumn("letter", char)
    )
    edited_next = SkewedFrame(edited, ["node", "letter"]).join(edges)

    transitions = exact_next.withColumn(
        "edits", is_substitution.cast("int")
    ).unionByName(edited_next)
    length = F.length("label")
    matches_label = F.substr("word", position + 2, length - 1) == F.substr(
        "label", F.lit(2)
    )
    is_neighbour = (F.col("edits") == 1) & (position + length == F.length("word"))
    return transitions.filter(
        matches_label & (is_neighbour | ~F.col("is_leaf"))
    ).select(
        "word",
        (position + length).alias("position"),
        F.concat("node", "label").alias("node"),
        "edits",
        "is_leaf",
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form by propagating roots level by level.

    Counts shrink by at least the dominance ratio per level, so few iterations are needed. To avoid
    skew, the join key is the form, which only that word's neighbours can reference, rather than the
    root, which a very large number of words may share.
    """
    variants = forms.filter(F.isnotnull("form")).select("word", "form")
    frontier = forms.filter(F.isnull("form")).select(
        "word", F.col("word").alias("root")
    )
    levels = []
    while not levels or not frontier.isEmpty():
        frontier = materialize(
            variants.join(frontier.toDF("form", "root"), "form").drop("form")
        )
        levels.append(frontier)
    return union_all(levels)


def _peek_letter(offset: int = 0) -> Column:
    """Return the letter at ``offset`` from the current position, or "" past the end of the word."""
    return F.substr("word", F.col("position") + 1 + offset, F.lit(1))


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix, using a bitwise binary search."""

    def extend_prefix(acc: Column, bit: Column) -> Column:
        length = acc + F.call_function("shiftleft", F.lit(1), bit)
        is_shared = (length <= F.length(left)) & (
            F.left(left, length) == F.left(right, length)
        )
        return F.when(is_shared, length).otherwise(acc)

    bits = F.sequence(F.log2(F.length(left) + 1).cast("int"), F.lit(0))
    return F.when(left == right, F.length(left)).otherwise(
        F.aggregate(bits, F.lit(0), extend_prefix)
    )
