import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from skytally.llm.simhash import (
    SimHashConfig,
    build_covering_masks,
    find_near_duplicates,
    fingerprint,
    cluster_fingerprints,
)
from tests.llm.corpora import make_corpus, generate_text, table

ALL_BITS = 2**64 - 1


def reference_fingerprint(words):
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, radius=2):
    groups = []
    for fp in set(fingerprints):
        matches = [
            g
            for g in groups
            if any(((fp ^ x) & ALL_BITS).bit_count() <= radius for x in g)
        ]
        groups = [g for g in groups if g not in matches] + [
            frozenset({fp}.union(*matches))
        ]
    return set(groups)


@pytest.mark.parametrize(
    "text, words",
    [
        (" \n", []),
        ("One", ["one"]),
        ("ÉA\x0bb c", ["Éa", "b c"]),
        ("a b c d", list("abcd")),
        ("a a a a b", list("aaaab")),
    ],
)
def test_fingerprint_matches_reference(text, words):
    assert fingerprint(text.encode(), 3) & ALL_BITS == reference_fingerprint(words)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    for fixed_mask in (0, build_covering_masks(0, radius)[-1]):
        masks = build_covering_masks(fixed_mask, radius)
        free_bits = [
            1 << position for position in range(64) if not fixed_mask >> position & 1
        ]
        for bits in combinations(free_bits, radius):
            assert any(not mask & sum(bits) for mask in masks)


def test_oversized_buckets_preserve_clusters(spark):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(200):
        flipped_bits = rng.sample(range(64), rng.choice([1, 2, 2, 3]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = [fp - 2**63 for fp in fingerprints]
    nodes = table(spark, "node long", zip(fingerprints)).select("node")
    groups = defaultdict(set)
    for node, component in cluster_fingerprints(
        nodes, SimHashConfig(bucket_size=8)
    ).collect():
        groups[component].add(node)
    expected = {group for group in brute_force_groups(fingerprints) if len(group) > 1}
    assert set(map(frozenset, groups.values())) == expected


def test_near_duplicate_groups_match_brute_force(spark):
    base_text = generate_text(1, 400)
    rows = [(n, f"{base_text} edit{n}") for n in range(10, 30)] + [
        (n, generate_text(n, 50)) for n in range(5)
    ]
    rows += [
        (40, None),
        (41, ""),
        (None, " "),
        (50, "twice"),
        (50, "twice"),
        (50, "another one"),
    ]
    rows += [(60, generate_text(2, 100_000)), (61, generate_text(2, 100_001))]
    fingerprints = [fingerprint((text or "").encode(), 3) for _, text in rows]
    expected = Counter()
    for group in brute_force_groups(fingerprints):
        members = [(row[0], fp) for row, fp in zip(rows, fingerprints) if fp in group]
        min_id = min(doc_id for doc_id, _ in members if doc_id is not None)
        expected.update(
            (*member, min_id, len(members), member[0] == min_id) for member in members
        )
    actual = find_near_duplicates(make_corpus(spark, rows)).collect()
    assert Counter(tuple(row[:5]) for row in actual) == expected
    assert len({row.fingerprint for row in actual if row.component_id == 10}) > 1
