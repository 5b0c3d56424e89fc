"""A Merkle manifest of a document table, and proofs that rows belong to it.

Every document is a leaf.  The leaves of a language, by ascending doc_id, form
a tree: two neighbours make a node, and a last node without a neighbour makes
one alone, until one node is left, the language's root.  These roots, by
language, form a tree in the same way; its root stands for the whole table.

A proof lists the siblings on the way from a leaf to that root.  Asking for
each proof on its own would fetch the upper nodes once per document.  Instead,
each block of leaves works out which nodes all of its proofs need and can't be
computed from the block itself, fetches that union in one join, computes the
nodes in between, and expands the proof of each leaf.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.ordering import numbered_within
from starflow.llm.tables import stored
from starflow.operators.keys import broadcast_if_small

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels that one task adds to a tree at a time; a block has 2 ** LEVELS leaves.
LEVELS = 12
#: Tree number of the tree over the languages' roots.
TOP = -1

_NODES = "tree long, level int, position long, size long, digest string"
_WANTED = "tree long, block long, of_tree long, level int, position long"
_PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the
    value, and a null as a dash, so that no two rows read alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def _join(left: str, right: str = "") -> str:
    return sha256((left + right).encode()).hexdigest()


# --------------------------------------------------------------------- trees


def _grow(levels: int):
    def grow(table: pa.Table) -> pa.Table:
        """The nodes above one aligned block of neighbouring nodes."""
        table = table.sort_by("position")
        tree, level, size = (table.column(c)[0].as_py() for c in ("tree", "level", "size"))
        first, nodes, made = table.column("position")[0].as_py(), table.column("digest").to_pylist(), []
        for _ in range(levels):
            if size == 1:
                break
            nodes = [_join(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
            first, level, size = first // 2, level + 1, (size + 1) // 2
            made += [(tree, level, first + i, size, node) for i, node in enumerate(nodes)]
        return pa.table([list(c) for c in zip(*made)] if made else [[]] * 5, schema=_arrow(_NODES))
    return grow


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in ddl.split(","))])


def tree_nodes(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, position, size, digest),
    the leaves included as level 0; ``size`` is the number of nodes of a
    tree's level.  Each round adds ``levels`` levels."""
    below = leaves.select("tree", F.lit(0).alias("level"), "position", "size", "digest")
    nodes, level = below, 0
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        block = F.shiftright("position", levels).alias("block")
        made = stored(below.where("size > 1").groupBy("tree", block).applyInArrow(_grow(levels), _NODES), "merkle-nodes")
        nodes, level, largest = nodes.unionByName(made), level + levels, -(-largest // (1 << levels))
        below = made.where(F.col("level") == level)
    return nodes


def tree_roots(nodes: DataFrame) -> DataFrame:
    """The last node of each tree."""
    return nodes.where("position = 0").groupBy("tree").agg(F.max_by("digest", "level").alias("digest"))


# -------------------------------------------------------------------- proofs


def missing_nodes(held: Iterable[int], size: int) -> list[tuple[int, int]]:
    """(level, position) of the fewest nodes that, together with the leaves
    ``held``, give the root of a tree of ``size`` leaves."""
    here, level, missing = set(held), 0, []
    while size > 1:
        missing += [(level, p ^ 1) for p in sorted(here) if p ^ 1 not in here and p ^ 1 < size]
        here, size, level = {p >> 1 for p in here}, (size + 1) >> 1, level + 1
    return missing


def derived_levels(held: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> list[dict[int, str]]:
    """Level by level, all nodes that the held leaves and the fetched nodes
    give; the last level is the root."""
    levels, here = [], dict(held)
    while size > 1:
        level = len(levels)
        both = here | {p ^ 1: fetched[level, p ^ 1] for p in here if (level, p ^ 1) in fetched}
        levels.append(both)
        here = {p >> 1: _join(both[p & ~1], both.get(p | 1, "")) for p in here}
        size = (size + 1) >> 1
    return [*levels, here]


def path_of(levels: list[dict[int, str]], position: int) -> list[tuple[str, str]]:
    """The siblings of a leaf and of the nodes above it, each as (left, right)
    with the missing side, or both, empty."""
    path = []
    for nodes in levels[:-1]:
        sibling = nodes.get(position ^ 1, "")
        path.append((sibling, "") if position & 1 else ("", sibling))
        position >>= 1
    return path


def _wanted(n_trees: int):
    def wanted(key: tuple, table: pa.Table) -> pa.Table:
        tree, block = (k.as_py() for k in key)
        coordinates = [(tree, *c) for c in missing_nodes(table.column("position").to_pylist(), table.column("size")[0].as_py())]
        coordinates += [(TOP, *c) for c in missing_nodes([tree], n_trees)]
        return pa.table([list(c) for c in zip(*[(tree, block, *c) for c in coordinates])] or [[]] * 5, schema=_arrow(_WANTED))
    return wanted


def _expand(n_trees: int, root: str):
    def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        rows = leaves.select(["doc_id", "position", "digest", "received"]).to_pylist()
        tree, size = leaves.column("tree")[0].as_py(), leaves.column("size")[0].as_py()
        nodes = {}
        for n in fetched.to_pylist():
            nodes.setdefault(n["of_tree"], {})[n["level"], n["position"]] = n["digest"]
        levels = derived_levels({r["position"]: r["digest"] for r in rows}, nodes.get(tree, {}), size)
        subroot = levels[-1][0]
        above = path_of(derived_levels({tree: subroot}, nodes.get(TOP, {}), n_trees), tree)
        out = []
        for r in rows:
            path, folded = path_of(levels, r["position"]) + above, r["received"]
            for left, right in path:
                folded = _join(left + folded, right)
            proof = _join("".join(left + right for left, right in path))
            out.append((r["doc_id"], r["digest"], subroot, root, proof, folded, folded == root))
        return pa.table([list(c) for c in zip(*out)], schema=_arrow(_PROOFS))
    return expand


def prove_documents(docs: DataFrame, received: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and check what was received against it.

    ``received`` is the digest (see :func:`row_digest`) of each row as it
    arrived, by default that of the row itself.  Returns per row: doc_id, its
    ``leaf``, its language's ``subroot``, the ``root``, the digest of its proof,
    the root that the received row and the proof give, and whether that is the
    manifest's.

    Nulls in any column are values like others; a null language has its own
    tree.  Rows repeated under one doc_id are leaves of their own, ordered by
    digest.  An empty table gives an empty result, and columns other than
    FIELDS are ignored.
    """
    leaf = row_digest([F.col(c) for c in FIELDS])
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").alias("_lang"), leaf.alias("digest"),
                              F.coalesce(received, leaf).alias("received") if received is not None else leaf.alias("received")),
                  "merkle-leaves")
    placed = numbered_within(rows, "_lang", ["doc_id", "digest"])
    sizes = rows.groupBy("_lang").agg(F.count(F.lit(1)).alias("size")).withColumn("_all", F.lit(0))
    trees = stored(numbered_within(sizes, "_all", ["_lang"], "tree").select(F.col("_lang").alias("_of"), "size", "tree"), "merkle-trees")
    n_trees = trees.count()
    leaves = stored(placed.join(broadcast_if_small(trees, rows=n_trees), F.col("_lang").eqNullSafe(F.col("_of")))
                    .drop("_lang", "_of"), "merkle-leaves")
    nodes = tree_nodes(leaves, levels)
    subroots = tree_roots(nodes).select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("position"),
                                        F.lit(n_trees).cast("long").alias("size"), "digest")
    upper = tree_nodes(stored(subroots, "merkle-subroots"), levels)
    root = tree_roots(upper).first()
    block = F.shiftright("position", levels).alias("block")
    wanted = leaves.select("tree", block, "position", "size").groupBy("tree", "block").applyInArrow(_wanted(n_trees), _WANTED)
    known = nodes.unionByName(upper).select(F.col("tree").alias("of_tree"), "level", "position", "digest")
    fetched = wanted.join(known, ["of_tree", "level", "position"])
    return (leaves.withColumn("block", block).groupBy("tree", "block")
            .cogroup(fetched.groupBy("tree", "block"))
            .applyInArrow(_expand(n_trees, root["digest"] if root else ""), _PROOFS))
