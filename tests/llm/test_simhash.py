"""Fingerprints and their groups against brute-force versions."""

import random

import numpy as np
import pytest
import xxhash

from logfan.llm.simhash import close_codes, near_duplicate_groups


def brute_fingerprint(text):
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    shingles = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_against_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for k in range(120):
        words = [f"W{rng.randrange(500)}é" for _ in range(rng.choice([0, 1, 2, 3, 40, 200]))]
        if k % 3 == 0 and k:
            words = (rows[rng.randrange(k)][1] or "").split()
            if len(words) > 10:
                words[rng.randrange(len(words))] = "changed"
        rows.append((k, rng.choice([" ", "\n\t"]).join(words), "clash"))
    rows += [(500, None, None), (501, " \n ", None), (502, rows[7][1], None)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, code string")).collect()
    prints = {d: brute_fingerprint(t) for d, t, _ in rows}
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert all(len(r.fingerprint) == 16 for r in found)
    assert {r.doc_id: r.component_id for r in found} == brute_groups(prints)


@pytest.mark.parametrize("parts", [1, 2, 3, 4])
def test_close_codes_lose_no_pair(spark, parts):
    rng = np.random.default_rng(parts)
    codes = rng.integers(0, 2**63, 60, dtype=np.uint64)
    codes[:20] = codes[0] & np.uint64(0xFFFFFFFF) | codes[:20] & np.uint64(0xFFFFFFFF00000000)  # one crowded half
    near = [int(c) ^ sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for c in codes for k in (1, 3, 4)]
    codes = sorted({*map(int, codes), *near})
    df = spark.createDataFrame([(c - (c >> 63 << 64),) for c in codes], "code long")
    found = {frozenset((r.a % 2**64, r.b % 2**64)) for r in close_codes(df, 3, parts).collect()}
    assert found == {frozenset((a, b)) for a in codes for b in codes if a < b and (a ^ b).bit_count() <= 3}


def test_search_stacks_no_python_steps(spark):
    """Each step of a stack would hold a worker of its own for every running task."""
    plan = close_codes(spark.createDataFrame([(k,) for k in range(50)], "code long"))._jdf.queryExecution().optimizedPlan().toString()
    steps = [line for line in plan.splitlines() if "Project" not in line]
    assert "MapInArrow" in plan
    assert not any("MapInArrow" in upper and "MapInArrow" in lower for upper, lower in zip(steps, steps[1:], strict=False))


def test_empty_table_and_null_ids(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = near_duplicate_groups(spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "x y z")], "doc_id long, text string"))
    assert sorted(map(str, (r.component_id for r in rows.collect()))) == ["4", "None", "None"]


def test_copies_with_a_changed_word_are_found(spark):
    """Made-up texts and a copy of each with one word more: several fingerprints link most of them."""
    rng = random.Random(3)
    texts = [[f"w{rng.randrange(3000)}" for _ in range(150)] for _ in range(200)]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    rows += [(1000 + k, " ".join([*t[:70], "new", *t[70:]])) for k, t in enumerate(texts)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), fingerprints=6).collect()
    group = {r.doc_id: r.component_id for r in found}
    assert all(group[k] == k for k in range(200))
    assert sum(group[1000 + k] == k for k in range(200)) >= 180
