"""Tests that compare device graph traversal with a pure-Python reference implementation."""

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tests.support import assert_same_rows, read_records, run_concurrently, write_tables
from traitforge.operators import traversal
from traitforge.plans.risk import rings
from traitforge.plans.risk.columns import (
    DEVICE_IDS,
    PLACEHOLDER_DEVICE_CODE,
    PLACEHOLDER_MAC,
)
from traitforge.runtime import materialize, create_small_table


class ReferenceDeviceGraph:
    def __init__(self, folder):
        self.of_user, self.users_of = {}, defaultdict(set)
        for row in read_records(folder, "operation_log") + read_records(
            folder, "transaction_log"
        ):
            user_devices = self.of_user.setdefault(row["uid"], set())
            for column in DEVICE_IDS:
                if row[column] not in (None, PLACEHOLDER_MAC, PLACEHOLDER_DEVICE_CODE):
                    user_devices.add((column, row[column]))
                    self.users_of[column, row[column]].add(row["uid"])
        risk_users = read_records(folder, "risk_users")
        self.tags = {
            row["uid"]: row["tag"] for row in risk_users if row["tag"] in (0, 1)
        }

    def distances(self, source_uid):
        hops, queue = {source_uid: 0}, [source_uid]
        for uid in queue:
            for neighbour in (
                set().union(*map(self.users_of.get, self.of_user[uid])) - hops.keys()
            ):
                hops[neighbour] = hops[uid] + 1
                queue.append(neighbour)
        return hops


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a synthetic graph: a chain ending in a clique, a cycle, a pair and isolated users."""
    uids = random.Random(3).sample(range(-20, 80), 45)
    chain = uids[:20]
    clique = uids[19:32]
    cycle = uids[32:39]
    others = uids[39:]
    operations, transactions = [], []
    for users in (chain, [*cycle, cycle[0]]):
        for src, dst in zip(users, users[1:]):
            operations.append({"uid": src, "split": "train", "mac1": f"m{src}"})
            transactions.append({"uid": dst, "split": "test", "mac1": f"m{src}"})
    operations += [
        {"uid": uid, "split": "test", "device_code1": "pool"} for uid in clique * 2
    ]
    operations += [
        {"uid": uid, "split": "test", "device_code2": "pool"} for uid in others[:2]
    ]
    transactions += [
        {"uid": uid, "split": "test", "mac1": PLACEHOLDER_MAC} for uid in uids
    ]
    tags = {
        chain[0]: 1,
        chain[6]: 1,
        chain[9]: 0,
        cycle[2]: 1,
        clique[3]: 0,
        others[4]: 1,
        500: 1,
    }
    return write_tables(
        tmp_path_factory.mktemp("rings"),
        operation_log=operations,
        transaction_log=transactions,
        risk_users=[
            {"uid": uid, "split": "train", "tag": tag}
            for uid, tag in (tags | {cycle[0]: 2}).items()
        ],
    )


@pytest.fixture(scope="module")
def results(strained, folder):
    jobs = (
        rings.shared_device_groups,
        rings.hops_to_tagged_user,
        rings.tag_spread_scores,
    )
    return run_concurrently(
        {job.__name__: lambda job=job: job(strained, folder) for job in jobs}
    )


def test_connected_components_match_reference(results, folder):
    graph = ReferenceDeviceGraph(folder)
    components = {uid: graph.distances(uid) for uid in graph.of_user}
    expected = [
        (
            uid,
            min(component),
            len(component),
            Counter(map(graph.tags.get, component))[1],
        )
        for uid, component in components.items()
    ]
    assert_same_rows(results["shared_device_groups"].result(), expected)


def test_hops_to_tagged_user_match_reference(results, folder):
    graph, expected = ReferenceDeviceGraph(folder), []
    for uid in graph.of_user:
        paths = [
            (hops, other_uid)
            for other_uid, hops in graph.distances(uid).items()
            if graph.tags.get(other_uid)
        ]
        expected.append((uid, *min(paths, default=(None, None))))
    assert_same_rows(results["hops_to_tagged_user"].result(), expected)


def test_label_propagation_matches_reference(results, folder):
    graph = ReferenceDeviceGraph(folder)
    scores = {
        uid: graph.tags.get(uid, fmean(graph.tags.values())) for uid in graph.of_user
    }
    for _ in range(10):
        device_means = {
            device: fmean(map(scores.get, users))
            for device, users in graph.users_of.items()
        }
        for uid, user_devices in graph.of_user.items():
            if user_devices and uid not in graph.tags:
                scores[uid] = fmean(map(device_means.get, user_devices))
    expected = [(uid, uid in graph.tags, float(score)) for uid, score in scores.items()]
    assert_same_rows(results["tag_spread_scores"].result(), expected)


CHAINS = {
    "pairs": lambda n: [(n, f"d{n}"), (n + 1, f"d{n}")],
    "three users per device": lambda n: [
        (uid, f"d{n}") for uid in (n, n + 1, 1000 + n)
    ],
    "pools with two ids per device": lambda n: [
        (uid, f"{prefix}{n}")
        for uid in (n, n + 1, 2000 + n, 2001 + n, 1000 + n)
        for prefix in "dm"
    ],
}


@pytest.mark.parametrize("shape", CHAINS)
def test_long_chain_converges_in_few_iterations(spark, monkeypatch, shape):
    edges = [edge for n in range(300) for edge in CHAINS[shape](n)]
    materialize_calls = []
    edges_df = materialize(create_small_table(spark, edges, "uid long, device string"))
    monkeypatch.setattr(
        traversal,
        "materialize",
        lambda df: materialize_calls.append(1) or materialize(df),
    )
    expected_hops = {0: 0}
    for depth in range(1, 301):
        visited_devices = {device for uid, device in edges if uid in expected_hops}
        expected_hops = {
            uid: depth for uid, device in edges if device in visited_devices
        } | expected_hops
    result_df = traversal.find_nearest_sources(
        edges_df, create_small_table(spark, [(0,)], "uid long")
    )
    assert_same_rows(result_df, [(uid, hops, 0) for uid, hops in expected_hops.items()])
    assert len(materialize_calls) < 30
