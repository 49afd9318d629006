"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Prune sets that share too few shingles with the rest of the corpus, and deduplicate equal sets.
2. Sort the remaining sets by MinHash to co-locate similar sets, and partition them into *cells* of
   bounded size.
3. Apply a prefix filter: a set probes a cell only if their prefixes (the rarest shingles) overlap.
   No other cell can contain a match.
4. Each task indexes one cell and answers a bounded number of probes using set-relation skipping.
   It returns one match per set and a spanning forest instead of all pairs. The forests are then
   merged into connected components.

No component has to fit in a single task, and work is linear in the number of exact duplicates.
"""

from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.llm.batches import lengths_to_offsets
from traitforge.llm.shingles import ShingleSets
from traitforge.llm.skip_index import SkipIndex
from traitforge.operators.ordering import running_totals
from traitforge.operators.skew import SkewedFrame, skew_aware_lookup
from traitforge.operators.traversal import connected_components
from traitforge.runtime import materialize

# Load is measured in tokens. A fixed overhead per set also bounds the number of very small sets.
SET_OVERHEAD = 64
CELL_LOAD = 2**19
VISITOR_LOAD = 2**20
# Target number of cells per salt bucket when joining cells on a shared token.
CELLS_PER_SALT = 64


class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets meet a Jaccard similarity threshold.

    Null texts and texts without words have empty sets and never match. Rows with the same ID are
    treated as one document with the union of their shingles, and rows with a null ID are ignored.
    Texts are never truncated. Extra columns may have any name, and empty input returns no rows.
    """

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.8):
        if not (width >= 1 and 0 < threshold <= 1):
            raise ValueError(
                "Shingles need a word, and the threshold must be in (0, 1]."
            )
        self._docs, self._width = docs, width
        self._threshold = Fraction(threshold).limit_denominator(10**6)

    def links(self, with_partner: bool = False) -> DataFrame:
        """Return each document's ``n_shingles``, ``component_id`` (the smallest ID in its connected
        component) and ``n_links`` (the number of matching documents). If ``with_partner`` is set,
        also return one matching document as ``partner_id``.

        Counting must evaluate every pair of near-duplicates that differ in their shared shingles.
        Task sizes stay bounded, but total work is quadratic in the group size. Use ``groups`` to
        avoid this cost.
        """
        probes = self._visits(self._placed.withColumn("party", F.col("cell")))
        matches = self._search(probes, at_home=True)
        link_counts = matches.groupBy("doc_id").agg(
            F.sum("n_links").alias("n_links"), F.min("partner").alias("partner")
        )
        n_links = F.zeroifnull("n_links") + F.zeroifnull(F.col("n_copies") - 1)
        set_results = self._connect(matches).join(link_counts, "doc_id", "left")
        partner_cols = [_partner_id()] if with_partner else []
        return self._per_document(set_results, *partner_cols, n_links.alias("n_links"))

    def groups(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id`` as in ``links``, plus
        ``partner_id`` (one matching document, or null if there is none).

        The first pass probes each set's own cell and the first cell with the same MinHash, which
        connects most of a large group. The second pass only probes across components, from the
        smaller component to the larger.
        """
        hubs = self._placed.groupBy("anchor").agg(
            F.min("cell").alias("host"), F.count("*").alias("n_sets")
        )
        hub_probes = skew_aware_lookup(
            self._placed, materialize(hubs), ["anchor"], load="n_sets"
        )
        first_pass = self._search(
            hub_probes.filter("host < cell").select("doc_id", "size", "host"), True
        )

        initial_components = materialize(self._connect(first_pass))
        sizes = materialize(
            initial_components.groupBy("component_id").agg(F.count("*").alias("n_sets"))
        )
        order_key = F.struct((-F.col("n_sets")).alias("larger_first"), "component_id")
        keyed_sets = skew_aware_lookup(
            initial_components, sizes, ["component_id"], load="n_sets"
        ).withColumn("party", order_key)
        second_pass = self._search(self._visits(keyed_sets), at_home=False)
        initial_edges = initial_components.selectExpr("doc_id", "component_id AS root")
        components = self._connect(
            initial_edges.union(second_pass.select("doc_id", "root"))
        )
        partners = (
            first_pass.union(second_pass)
            .groupBy("doc_id")
            .agg(F.min("partner").alias("partner"))
        )
        set_results = components.join(partners, "doc_id", "left")
        return self._per_document(set_results, _partner_id())

    def deduplicated(self) -> DataFrame:
        """Keep the rows with the smallest ID in each component, deduplicated by ID and text. All
        columns, unmatched documents and rows with a null ID are preserved."""
        repeated_ids = self._sets.filter("n_rows > 1").select("doc_id")
        ids_to_drop = materialize(
            self.groups().filter("component_id < doc_id").select("doc_id")
        )
        result = self._docs.join(ids_to_drop, "doc_id", "anti")
        if not repeated_ids.isEmpty():
            distinct_rows = result.join(repeated_ids, "doc_id", "semi").dropDuplicates(
                ["doc_id", "text"]
            )
            result = result.join(repeated_ids, "doc_id", "anti").union(distinct_rows)
        return result

    @cached_property
    def _sets(self) -> DataFrame:
        """The shingle set of each document. ``tokens`` is null for sets that cannot match."""
        is_candidate = (F.col("size") > 0) & (self._prefix_length() > 0)
        shared_shingles = ShingleSets(self._docs, self._width).shared()
        sets = shared_shingles.withColumn(
            "tokens", F.when(is_candidate, F.sort_array("tokens"))
        )
        return materialize(sets, release_shuffles=True)

    @cached_property
    def _members(self) -> DataFrame:
        """The candidate sets, each with a ``fingerprint`` used as the deduplication key.

        Sets with the same size and tokens match the same other sets, so they are treated as
        duplicates if they also match each other. MinHashes skip the prefix, because that is where
        a near-duplicate's edits appear.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        overlap = F.size("tokens").cast("long")
        below_threshold = (
            overlap * denominator < (2 * F.col("size") - overlap) * numerator
        )
        discriminator = F.when(below_threshold, F.col("doc_id"))
        hash_cols = [
            F.xxhash64(F.lit(name), "size", "tokens", discriminator).alias(name)
            for name in "ab"
        ]
        suffix = F.slice("tokens", self._prefix_length(), F.size("tokens"))

        def min_hash(name: str) -> Column:
            hashes = F.transform(suffix, lambda token: F.xxhash64(F.lit(name), token))
            return F.array_min(hashes).alias(name)

        fingerprint = F.struct(*hash_cols).alias("fingerprint")
        candidates = self._sets.filter(F.isnotnull("tokens"))
        return materialize(
            candidates.select(
                "doc_id", "size", fingerprint, min_hash("anchor"), min_hash("branch")
            )
        )

    @cached_property
    def _placed(self) -> DataFrame:
        """The distinct sets, each with its smallest ``doc_id``, ``n_copies``, ``rank`` and ``cell``."""
        distinct_sets = self._members.groupBy(
            "fingerprint", "size", "anchor", "branch"
        ).agg(
            F.min("doc_id").alias("doc_id"),
            F.max("doc_id").alias("last_copy"),
            F.count("*").alias("n_copies"),
        )
        sort_cols = ["anchor", "branch", "size", "doc_id"]
        load = F.col("size") + SET_OVERHEAD
        ranked = running_totals(distinct_sets, sort_cols, {"load": load})
        cell_assignments = ranked.selectExpr(
            *distinct_sets.drop("branch").columns,
            "cum_load AS rank",
            f"cum_load DIV {CELL_LOAD} AS cell",
        )
        return materialize(cell_assignments)

    def _prefix_length(self) -> Column:
        """Return the number of leading tokens that could be the first token shared with a match."""
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlap = F.expr(
            f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
        )
        return (F.size("tokens") - min_overlap + 1).cast("int")

    def _visits(self, keyed_sets: DataFrame) -> DataFrame:
        """Return the ``host`` cells each set must probe: those where a set with a lower ``party``
        key shares a prefix token. The join is between cells rather than individual sets, and
        every collected list is bounded by a cell's load."""
        prefix = F.slice("tokens", 1, self._prefix_length()).alias("prefix")
        prefixes = self._sets.filter(F.isnotnull("tokens")).select("doc_id", prefix)
        entries = keyed_sets.join(prefixes, "doc_id").withColumn(
            "token", F.explode("prefix")
        )
        postings = entries.groupBy("token", "cell").agg(
            F.collect_list(F.struct("doc_id", "size", "party")).alias("sets"),
            F.min("party").alias("first"),
            F.max("party").alias("last"),
        )
        postings = materialize(postings, release_shuffles=True)
        token_stats = postings.groupBy("token").agg(
            F.min("first").alias("earliest"),
            F.max("last").alias("latest"),
            F.ceil(F.count("*") / CELLS_PER_SALT).alias("n_salts"),
        )
        shared_tokens = materialize(
            token_stats.filter("latest > earliest").drop("latest")
        )
        postings = SkewedFrame(postings, ["token"]).join(shared_tokens)
        # Sets with a token's lowest party key never probe on it, however many cells they span.
        salt = F.pmod(F.xxhash64("cell"), "n_salts")
        probe_side = (
            postings.filter("last > earliest").drop("first").withColumn("salt", salt)
        )
        index_side = postings.selectExpr(
            "token",
            "first",
            "cell AS host",
            "explode(sequence(0L, n_salts - 1)) AS salt",
        )
        probe_sets = F.filter("sets", lambda member: member.party > F.col("first"))
        return (
            probe_side.join(index_side, ["token", "salt"])
            .filter("last > first")
            .groupBy("cell", "host")
            .agg(F.array_distinct(F.flatten(F.collect_set(probe_sets))).alias("sets"))
            .select(F.inline("sets"), "host")
            .drop("party")
        )

    def _search(self, probes: DataFrame, at_home: bool) -> DataFrame:
        """Match probe sets against each cell. If ``at_home`` is set, also self-join each cell.

        A cell with many probes is replicated across several tasks. For each matched set, a task
        returns the match count ``n_links``, one ``partner``, and the ``root`` of its local
        connected component.
        """
        probes = materialize(
            probes.withColumnRenamed("host", "cell"), release_shuffles=True
        )
        n_salts = F.ceil(F.sum(F.col("size") + SET_OVERHEAD) / VISITOR_LOAD).alias(
            "n_shifts"
        )
        cell_stats = materialize(
            probes.groupBy("cell").agg(n_salts, F.count("*").alias("n_visits"))
        )
        probe_side = skew_aware_lookup(
            probes, cell_stats, ["cell"], load="n_visits"
        ).selectExpr(
            "doc_id",
            "cell",
            "pmod(xxhash64(doc_id), n_shifts) AS shift",
            "true AS is_guest",
        )
        index_side = self._placed.join(
            cell_stats, "cell", "left" if at_home else "inner"
        ).selectExpr(
            "doc_id",
            "cell",
            "explode(sequence(0L, nvl(n_shifts, 1) - 1)) AS shift",
            "false",
        )
        sets = self._placed.select("doc_id", "rank", "n_copies").join(
            self._sets, "doc_id"
        )
        threshold = self._threshold

        def search_cell(rows: pa.Table) -> pa.Table:
            return _find_cell_matches(
                rows, threshold, at_home and rows["shift"][0].as_py() == 0
            )

        salted_cells = (
            probe_side.union(index_side).join(sets, "doc_id").groupBy("cell", "shift")
        )
        matches = salted_cells.applyInArrow(
            search_cell, "doc_id long, root long, n_links long, partner long"
        )
        return materialize(matches, release_shuffles=True)

    def _connect(self, forests: DataFrame) -> DataFrame:
        """Merge the spanning forests and return the distinct sets with their ``component_id``."""
        edges = materialize(
            forests.selectExpr("doc_id AS uid", "root AS device").distinct()
        )
        components = connected_components(edges).toDF("doc_id", "component_id")
        labelled_sets = self._placed.join(components, "doc_id", "left")
        return labelled_sets.withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )

    def _per_document(self, set_results: DataFrame, *extra_cols: Column) -> DataFrame:
        lookup = set_results.drop("size", "anchor", "rank", "cell")
        lookup = materialize(lookup.withColumnRenamed("doc_id", "first_copy"))
        fingerprints = self._members.select("doc_id", "fingerprint")
        doc_results = skew_aware_lookup(
            fingerprints, lookup, ["fingerprint"], load="n_copies"
        )
        return self._sets.join(doc_results, "doc_id", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
            *extra_cols,
        )


def _partner_id() -> Column:
    """Return the ID of a duplicate document, falling back to the match found by the search."""
    duplicate_ids = [
        F.nullif(name, F.col("doc_id")) for name in ("first_copy", "last_copy")
    ]
    return F.coalesce(*duplicate_ids, "partner").alias("partner_id")


def _find_cell_matches(rows: pa.Table, threshold: Fraction, at_home: bool) -> pa.Table:
    # Sort by rank so that most sets follow a similar set whose results they can reuse.
    rows = rows.sort_by([("is_guest", "ascending"), ("rank", "ascending")])
    ids, sizes, n_copies = (
        rows[name].to_numpy() for name in ("doc_id", "size", "n_copies")
    )
    n_indexed = len(rows) - pc.sum(rows["is_guest"]).as_py()
    offsets = lengths_to_offsets(pc.list_value_length(rows["tokens"]).to_numpy())
    flat_tokens = pc.list_flatten(rows["tokens"])
    vocabulary = flat_tokens.unique().sort()
    tokens = pc.index_in(flat_tokens, vocabulary).to_numpy()
    indexed_sets = (
        sizes[:n_indexed],
        offsets[: n_indexed + 1],
        tokens[: offsets[n_indexed]],
    )
    index = SkipIndex(*indexed_sets, len(vocabulary), threshold)

    roots = np.arange(len(rows))
    n_links = np.zeros(len(rows), np.int64)
    partners = np.arange(len(rows))
    for row in range(0 if at_home else n_indexed, len(rows)):
        matches = index.links(tokens[offsets[row] : offsets[row + 1]], int(sizes[row]))
        # Exclude self-matches, which occur when a set probes its own cell.
        matches = matches[(matches < row) & (ids[matches] != ids[row])]
        if len(matches):
            n_links[row] += n_copies[matches].sum()
            n_links[matches] += n_copies[row]
            partners[row], partners[matches] = matches[0], row
            is_matched_root = np.bincount(roots[matches], minlength=len(rows)) > 0
            roots[is_matched_root[roots]] = roots[row] = is_matched_root.argmax()
    result = {
        "doc_id": ids,
        "root": ids[roots],
        "n_links": n_links,
        "partner": ids[partners],
    }
    return pa.table(result).filter(n_links > 0)
