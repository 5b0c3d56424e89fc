"""The Merkle manifest against a plain recursive version; all rows are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starflow.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    texts = [None if v is None else str(v) for v in row[:5]]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def plain_tree(nodes):
    """The root, and per leaf the list of (left, right) siblings."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            other = nodes[p ^ 1] if p ^ 1 < len(nodes) else ""
            paths[i].append((other, "") if p & 1 else ("", other))
        at = [p >> 1 for p in at]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows, changed):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    runs = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs]
    trees = [plain_tree([leaf(r) for r in run]) for run in runs]
    root, above = plain_tree([subroot for subroot, _ in trees])
    out = []
    for run, (subroot, paths), upper in zip(runs, trees, above):
        for row, path in zip(run, paths):
            path = path + upper
            folded = leaf((*row[:3], row[3] + 1, row[4]) if row[0] in changed and row[3] is not None else row)
            for left, right in path:
                folded = digest(left, folded, right)
            out.append((row[0], leaf(row), subroot, root, digest(*[a + b for a, b in path]), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_proofs_equal_the_plain_version(spark, levels):
    rows = [(i * 3 % 101, None if i % 9 == 0 else f"s{i % 4}", [None, "de", "en", "Ü", "en"][i % 5], None if i % 7 == 0 else i,
             [None, "", "text", "naïve 東京"][i % 4], "clash") for i in range(70)]
    rows += [(500, "s", "zz", 1, "a language of one document", "clash"), rows[2], rows[2], (None, None, None, None, None, None)]
    changed = [3, 6, 9, 12]
    fields = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in merkle.FIELDS]
    received = F.when(F.col("doc_id").isin(changed), merkle.row_digest(fields))
    got = merkle.prove_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), received, levels)
    got = sorted(map(tuple, got.collect()), key=str)
    assert got == expected(rows, changed)
    assert sum(not r[-1] for r in got) == sum(r[0] in changed and r[3] is not None for r in rows)


def test_one_row_and_none(spark):
    one = [(1, "s", "en", 2, "ab", None)]
    assert [tuple(r) for r in merkle.prove_documents(spark.createDataFrame(one, SCHEMA)).collect()] == expected(one, [])
    assert merkle.prove_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_missing_nodes_of_scattered_leaves():
    size = 13
    held = {0, 1, 6, 12}
    leaves = [digest(str(i)) for i in range(size)]
    levels, nodes = [leaves], leaves
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    wanted = merkle.missing_nodes(held, size)
    assert wanted == [(0, 7), (1, 1), (1, 2), (2, 2)]
    fetched = {(level, p): levels[level][p] for level, p in wanted}
    assert merkle.derived_levels({p: leaves[p] for p in held}, fetched, size)[-1] == {0: nodes[0]}
