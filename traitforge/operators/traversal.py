"""Connected components, shortest paths and label propagation on the user-device graph.

All functions take materialized, deduplicated ``edges`` with the columns ``uid`` and ``device``.
A device's users are never joined pairwise, so the cost stays linear in the number of edges.
State is checkpointed to shared storage between iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitforge.functions.aggregates import total, weighted_mean
from traitforge.operators.reshape import union_all
from traitforge.operators.skew import SkewedFrame, skew_aware_lookup
from traitforge.runtime import fits_broadcast, materialize

# Label propagation truncates its lineage after this many iterations.
CHECKPOINT_INTERVAL = 2
# Frontiers are compacted into one table once this many have accumulated.
MAX_FRONTIERS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root user to ``group_uid``, the root (smallest uid) of their component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a
    star around its root. A chain of n users takes about log2(n) iterations.
    """
    devices = materialize(_shared_devices(edges))
    stars = skew_aware_lookup(edges, devices, ["device"], load="n_users").filter(
        "uid > first_uid"
    )
    user_edges = materialize(
        stars.selectExpr("uid AS high", "first_uid AS low").distinct()
    )
    while True:
        symmetric_edges = user_edges.toDF("uid", "other").union(
            user_edges.select("low", "high")
        )
        nodes = _smallest_neighbours(symmetric_edges)
        if nodes.filter("smallest < uid AND degree > 1").isEmpty():
            return user_edges.toDF("uid", "group_uid")
        user_edges = _small_star(_large_star(user_edges, nodes))


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest source, ``nearest_uid``, and its distance, ``hops``, for each user
    reachable from ``sources``. Ties go to the smallest source uid.

    Users whose best path improved propagate it to their neighbours until convergence, and only
    that frontier is written. Shortcut edges let a chain of n devices converge in about log2(n)
    iterations, even with leaf users or redundant parallel links. Where paths keep branching, each
    hop takes one iteration.
    """
    devices = materialize(_shared_devices(edges))
    shared_edges = skew_aware_lookup(edges, devices, ["device"], load="n_users").filter(
        "n_users > 1"
    )
    shared_edges = materialize(shared_edges.select("uid", "device"))
    by_user = SkewedFrame(shared_edges, ["uid"])
    by_device = SkewedFrame(shared_edges, ["device"])
    pruned_edges = _prune_redundant_nodes(
        _prune_redundant_nodes(shared_edges, "device"), "uid"
    )
    shortcuts = SkewedFrame(_chain_shortcuts(_shared_devices(pruned_edges)), ["uid"])

    frontiers = [materialize(sources.selectExpr("uid", "0L AS hops", "uid AS source"))]
    while not (frontier := frontiers[-1]).isEmpty():
        device_paths = _select_shortest_paths(by_user.join(frontier), "device")
        neighbour_paths = by_device.join_computed(device_paths).selectExpr(
            "uid", "hops + 1 AS hops", "source"
        )
        shortcut_paths = shortcuts.join(frontier).selectExpr(
            "target", "hops + length", "source"
        )
        candidates = neighbour_paths.union(shortcut_paths)
        visited = union_all(frontiers)
        if len(frontiers) >= MAX_FRONTIERS:
            frontiers = [visited := materialize(_select_shortest_paths(visited, "uid"))]
        if not fits_broadcast(visited):
            # Once the visited set is large, it is cheaper to shuffle only users with a candidate.
            candidates = materialize(_select_shortest_paths(candidates, "uid"))
            visited = visited.join(candidates, "uid", "semi")
        all_paths = visited.selectExpr("*", "false AS is_new").union(
            candidates.selectExpr("*", "true")
        )
        best_paths = _select_shortest_paths(all_paths, "uid", "is_new")
        frontiers.append(materialize(best_paths.filter("is_new").drop("is_new")))
    shortest_paths = _select_shortest_paths(union_all(frontiers), "uid")
    return shortest_paths.selectExpr(
        "uid", "int(hops) AS hops", "source AS nearest_uid"
    )


def propagate_labels(
    edges: DataFrame, labels: DataFrame, start: float, n_iterations: int
) -> DataFrame:
    """Propagate ``labels`` and return a ``score`` for each unlabelled user who shares a device.

    ``labels`` has the columns ``uid`` and ``label``, and stays fixed. All other users are
    initialized to ``start``, and keep that score if they share no device. Each iteration averages
    user scores per device, then device scores per user.
    """
    edges_with_labels = materialize(skew_aware_lookup(edges, labels, ["uid"]))
    # Labelled users contribute a constant to each device, so only unlabelled users are iterated.
    label_totals = materialize(
        edges_with_labels.groupBy("device").agg(
            total("label").cast("double").alias("score"), F.count("*").alias("n_users")
        )
    )
    active_edges = materialize(
        _propagation_edges(edges_with_labels.filter(F.isnull("label")), label_totals)
    )
    devices = materialize(
        label_totals.join(active_edges.select("device").distinct(), "device")
    )
    by_user = SkewedFrame(active_edges.drop("weight"), ["uid"])
    by_device = SkewedFrame(active_edges, ["device"])
    user_score = weighted_mean(F.col("score"), F.col("weight")).alias("score")

    scores = (
        active_edges.select("uid").distinct().withColumn("score", F.lit(float(start)))
    )
    for iteration in range(n_iterations):
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        contributions = union_all([devices, by_user.join_computed(scores).drop("uid")])
        device_scores = contributions.groupBy("device").agg(
            (F.sum("score") / F.sum("n_users")).alias("score")
        )
        scores = by_device.join_computed(device_scores).groupBy("uid").agg(user_score)
    return scores


def _propagation_edges(edges: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the edges of users who share a device, with a ``weight`` column.

    A user's private devices all have that user's score, so they collapse into one weighted edge.
    """
    shared_device = F.when(F.col("n_users") > 1, F.col("device")).alias("shared")
    weighted_edges = materialize(
        skew_aware_lookup(edges, devices, ["device"], load="n_users")
        .groupBy("uid", shared_device)
        .agg(F.min("device").alias("device"), F.count("*").alias("weight"))
    )
    is_shared = F.isnotnull("shared")
    connected_users = weighted_edges.filter(is_shared).select("uid").distinct()
    private_edges = weighted_edges.filter(~is_shared).join(connected_users, "uid")
    return weighted_edges.filter(is_shared).unionByName(private_edges).drop("shared")


def _shared_devices(edges: DataFrame) -> DataFrame:
    return (
        edges.groupBy("device")
        .agg(
            F.count("*").alias("n_users"),
            F.min("uid").alias("first_uid"),
            F.max("uid").alias("last_uid"),
        )
        .filter("n_users > 1")
    )


def _smallest_neighbours(directed_edges: DataFrame) -> DataFrame:
    smallest = F.least(F.min("other"), F.col("uid")).alias("smallest")
    return materialize(
        directed_edges.groupBy("uid").agg(smallest, F.count("*").alias("degree"))
    )


def _large_star(user_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each user's larger neighbours to the smallest of that user and their neighbours."""
    joined = skew_aware_lookup(
        user_edges.withColumnRenamed("low", "uid"), nodes, ["uid"], load="degree"
    )
    return joined.selectExpr("high AS uid", "smallest AS other")


def _small_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each user and their smaller neighbours to the smallest of those neighbours."""
    joined = skew_aware_lookup(
        directed_edges, _smallest_neighbours(directed_edges), ["uid"], load="degree"
    )
    user_edges = joined.selectExpr(
        "if(other = smallest, uid, other) AS high", "smallest AS low"
    )
    return materialize(user_edges.distinct())


def _select_shortest_paths(paths: DataFrame, key: str, *tie_breakers: str) -> DataFrame:
    """Select the path with the fewest ``hops`` per key, breaking ties by smallest ``source``."""
    shortest = F.min(F.struct("hops", "source", *tie_breakers)).alias("path")
    return paths.groupBy(key).agg(shortest).select(key, "path.*")


def _prune_redundant_nodes(edges: DataFrame, node_column: str) -> DataFrame:
    """Drop leaf nodes in ``node_column`` and deduplicate nodes with identical neighbour sets.

    Distances between the remaining nodes are preserved. A hash collision between two neighbour
    sets only loses a shortcut and does not affect correctness.
    """
    (neighbour_column,) = {"uid", "device"} - {node_column}
    nodes = edges.groupBy(node_column).agg(
        F.count("*").alias("load"),
        F.bit_xor(F.xxhash64(neighbour_column)).alias("neighbours"),
    )
    representatives = (
        nodes.filter("load > 1")
        .groupBy("neighbours")
        .agg(F.min(node_column).alias(node_column))
        .select(node_column)
    )
    return materialize(
        SkewedFrame(edges, [node_column], nodes).join_computed(representatives)
    )


def _chain_shortcuts(devices: DataFrame) -> DataFrame:
    """Build shortcuts of ``length`` 2, 3, 5, 9, ... from ``uid`` to ``target`` by path doubling.

    Paths follow two-user devices and only pass through users with exactly two such neighbours, so
    they never branch, and each doubling yields at most one path per directed edge.
    """
    pairs = devices.filter("n_users = 2").select("first_uid", "last_uid").distinct()
    directed_edges = pairs.toDF("uid", "other").union(
        pairs.select("last_uid", "first_uid")
    )
    interior_nodes = (
        directed_edges.groupBy("uid")
        .agg(
            F.min("other").alias("one"),
            F.max("other").alias("two"),
            F.count("*").alias("n"),
        )
        .filter("n = 2")
        .selectExpr("uid", "stack(2, one, two, two, one) AS (before, after)")
    )
    # A walk that starts on edge (a, b) reaches edge (c, d) after `stride` steps.
    walks = materialize(
        interior_nodes.selectExpr("before AS a", "uid AS b", "uid AS c", "after AS d")
    )
    levels, stride = [], 1
    while True:
        levels.append(
            walks.selectExpr("a AS uid", "d AS target", f"{stride + 1}L AS length")
        )
        # Stop when too few walks remain to double again. This also ensures termination on cycles.
        if walks.count() <= 2 * stride:
            return union_all(levels)
        extensions = walks.toDF("c", "d", "e", "f")
        walks = materialize(
            walks.join(extensions, ["c", "d"]).selectExpr("a", "b", "e AS c", "f AS d")
        )
        stride *= 2
