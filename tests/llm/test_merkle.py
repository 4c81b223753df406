import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from bagspark.llm.merkle import digest, manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes, fanout):
    """The root over ``nodes`` and, for each, the pairs of siblings on its way up."""
    steps, where, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(level) > 1:
        for i, at in enumerate(where):
            run = at // fanout * fanout
            steps[i].append(("".join(level[run:at]), "".join(level[at + 1:run + fanout])))
        level = [sha(*level[i:i + fanout]) for i in range(0, len(level), fanout)]
        where = [at // fanout for at in where]
    return level[0], steps


def expected(rows, fanout):
    """Per row of (id, group, text, received): what the manifest says, computed level by level in Python."""
    low = lambda v: (v is not None, v if v is not None else 0)
    ordered = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), low(r[0]), leaf(r[0], r[2])))
    groups = [list(g) for _, g in itertools.groupby(ordered, key=lambda r: r[1])]
    trees = [climb([leaf(r[0], r[2]) for r in g], fanout) for g in groups]
    root, upper = climb([t[0] for t in trees], fanout)
    for group, (subroot, steps), above in zip(groups, trees, upper, strict=True):
        for row, own in zip(group, steps, strict=True):
            folded = leaf(row[0], row[3]) if row[3] is not None else leaf(row[0], row[2])
            for before, after in own + above:
                folded = sha(before, folded, after)
            yield row[0], leaf(row[0], row[2]), subroot, root, own + above, folded, folded == root


def proven(spark, rows, fanout):
    df = spark.createDataFrame(rows, "id long, team string, text string, received string").withColumn("tree", F.lit("clash")).repartition(3)
    received = F.when(F.col("received").isNotNull(), digest(F.col("id"), F.col("received")))
    found = manifest(df, "team", "id", digest(F.col("id"), F.col("text")), received, fanout)
    return sorted(((r.id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof], r.folded_root, r.verified) for r in found.collect()), key=str)


@pytest.mark.parametrize("fanout", [2, 16])
def test_equals_hashing_level_by_level(spark, fanout):
    rows = [(i, "hot", f"text {i}", None if i % 3 else f"text {i}") for i in range(70)]
    rows += [(100 + i, f"s{i % 19}", "é" * i, "changed" if i % 4 == 0 else None) for i in range(40)]
    rows += [(500, None, "null group", None), (501, "", None, None), (502, "alone", "", "x"), (None, "alone", "no id", None), (503, "=", "-", None)]
    assert proven(spark, rows, fanout) == sorted(expected(rows, fanout), key=str)


def test_repeated_rows(spark):
    rows = [(1, "a", "same", None)] * 3 + [(1, "a", "other", None), (2, None, None, None), (2, None, None, None)]
    assert proven(spark, rows, 2) == sorted(expected(rows, 2), key=str)


def test_one_row_is_its_own_root(spark):
    [(_, own, subroot, root, proof, folded, verified)] = proven(spark, [(1, "a", "t", None)], 16)
    assert own == subroot == root == folded and proof == [] and verified


def test_empty_table(spark):
    assert proven(spark, [], 16) == []
