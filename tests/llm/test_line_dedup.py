"""Repeated and nearly repeated lines against a brute-force version."""

import random

import pytest

from logfan.llm.line_dedup import common_end, drop_repeated_lines


def near(a, b):
    """At most one word changed, added or dropped."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    if len(a) < len(b):
        a, b = b, a
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def brute(rows, min_words):
    earlier, out = [], {}
    for d, text in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            w = line.split()
            if w and any(w == e or (min(len(w), len(e)) >= min_words and near(w, e)) for e in earlier):
                earlier.append(w)
                continue
            if w:
                earlier.append(w)
            kept.append(line)
        out[d] = "\n".join(kept)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_lines_against_brute_force(spark, seed):
    rng = random.Random(seed)
    lines = [[f"w{rng.randrange(40)}" for _ in range(rng.choice([1, 2, 7, 8, 9, 12, 13, 18, 27, 41]))] for _ in range(60)]
    rows = [(900, None, 1, "x"), (901, "", 1, None), (902, "\n \n", None, ""), (903, "one", 2, "")]
    for k in range(50):
        some = []
        for line in rng.sample(lines, 4):
            line, at = list(line), rng.randrange(len(line))
            edit = rng.randrange(6)
            if edit == 0:
                line[at] = "changed"
            elif edit == 1:
                line.insert(at, "added")
            elif edit == 2 and len(line) > 1:
                del line[at]
            some.append(rng.choice([" ", "  "]).join(line))
        rows.append((k, "\n".join(some), k, "y"))
    df = spark.createDataFrame(rows, "doc_id long, text string, start int, rest string")
    found = drop_repeated_lines(df).collect()
    assert {r["rest"].doc_id: r.text.rstrip("\n") for r in found} == {d: t.rstrip("\n") for d, t in brute([r[:2] for r in rows], 8).items()}
    assert {(r["rest"].doc_id, r["rest"].start, r["rest"].rest) for r in found} == {(r[0], r[2], r[3]) for r in rows}


def test_common_ends_leave_room_for_one_edit():
    for n in range(8, 3000):
        size = int(common_end(n))
        assert 1 <= size and 2 * size <= n


def test_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "d")], "doc_id long, text string")
    assert sorted(r.text for r in drop_repeated_lines(df).collect()) == ["a b c", "a b c", "d"]
    assert drop_repeated_lines(df.limit(0)).count() == 0
