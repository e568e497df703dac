import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.support import create_df, collect_rows
from viewtide.llm.simhash import SimHashConfig, find_hamming_edges
from viewtide.llm.vantage import VantagePointTree


def generate_chained_fingerprints(seed, count):
    """Generate one dense cluster plus chains of fingerprints, each within Hamming distance 5 of an earlier one."""
    rng = random.Random(seed)
    fingerprints = list(range(300))
    while len(fingerprints) < count:
        parent = rng.choice([rng.getrandbits(64), *fingerprints[-5:]])
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return sorted(set(fingerprints))


def test_vp_tree_colocates_all_near_duplicate_pairs_and_prunes_most_others():
    fingerprints = generate_chained_fingerprints(1, 1500)
    points = np.array(fingerprints, np.uint64)
    leaves = list(
        VantagePointTree(points, leaf_size=8).route(
            points, np.ones(len(points), bool), reach=3
        )
    )
    candidate_pairs = {
        frozenset((left, right))
        for _, members, num_primary in leaves
        for left in members
        for right in members[:num_primary]
    }

    assert sorted(
        member for _, members, num_primary in leaves for member in members[:num_primary]
    ) == list(range(len(points)))
    assert max(num_primary for *_, num_primary in leaves) <= 8
    assert candidate_pairs >= set(
        map(
            frozenset,
            brute_force.find_near_duplicate_pairs(dict(enumerate(fingerprints))),
        )
    )
    assert len(candidate_pairs) < 0.2 * len(points) ** 2 / 2


@pytest.mark.parametrize(("max_distance", "shard_size"), [(3, 40), (4, 400), (1, 40)])
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, max_distance, shard_size
):
    unsigned = generate_chained_fingerprints(max_distance, 1500)
    fingerprints = dict(
        zip(np.array(unsigned, np.uint64).view(np.int64).tolist(), unsigned)
    )
    config = SimHashConfig(max_distance=max_distance, shard_size=shard_size)
    edges = collect_rows(
        find_hamming_edges(
            create_df(spark, "fingerprint long", zip(fingerprints)), config
        )
    )
    pairs = brute_force.find_near_duplicate_pairs(fingerprints, max_distance)
    assert brute_force.connected_components(
        fingerprints, edges
    ) == brute_force.connected_components(fingerprints, pairs)


def test_shards_stay_balanced_when_many_fingerprints_share_low_32_bits():
    points = np.random.default_rng(0).integers(0, 2**64, 90_000, dtype=np.uint64)
    points[:30_000] &= 0xFFFFFFFF00000000
    shards = VantagePointTree(points[::50], leaf_size=16, mask=0xFFFFFFFF).route(
        points, np.ones(len(points), bool), reach=3
    )
    assert max(num_primary for *_, num_primary in shards) < 2000


def test_fingerprint_resolves_tied_bits_to_zero():
    first, second = (
        SimHashConfig().fingerprint(shingle) for shingle in (b"a b c", b"b c d")
    )
    assert SimHashConfig().fingerprint(b"A\tb  c\nD") == first & second
