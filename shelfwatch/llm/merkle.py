"""Merkle manifests of document sets: one digest per source and one for all, with a proof for each row.

The leaves of a source, in order, are the first nodes of its tree; every FANOUT consecutive nodes
have a parent, up to a single one.  Trees are processed forward in time: a queue ordered by node
number brings each node the digests of its children, and a sweep in reverse brings each node the
digests beside its path to the root.  Large trees are cut into blocks, subtrees of a fixed height
which separate tasks process; Spark's sorted exchanges are the queue between blocks, so that memory
depends on the size of a block, not of a source.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.storage import stored
from shelfwatch.operators.ordering import with_position

FANOUT = 3
# Levels of a block above its own nodes.
BLOCK_HEIGHT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
PROOF = "array<struct<before string, after string>>"


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 over the fields, each ``-`` if null, else its length in UTF-8 bytes, ``:`` and its text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields or FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def digest(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


class _Tree:
    """Numbers of the nodes over ``leaves`` leaves, level by level from the leaves on."""

    def __init__(self, leaves: int, height: int | None):
        sizes = [leaves]
        while len(sizes) <= height if height is not None else sizes[-1] > 1:
            sizes.append(-(-sizes[-1] // FANOUT))
        self.parent: list[int] = []
        first = 0
        for size in sizes[:-1]:
            self.parent += [first + size + k // FANOUT for k in range(size)]
            first += size
        self.root = len(self.parent)


def sweep_up(leaves: list[str], tree: _Tree) -> list[str]:
    """Digest of every node; a node takes its children's from the queue when its turn comes."""
    found, queue = list(leaves), []
    for node in range(tree.root + 1):
        if node >= len(leaves):
            children = []
            while queue and queue[0][0] == node:
                children.append(heapq.heappop(queue)[2])
            found.append(digest(children))
        if node < tree.root:
            heapq.heappush(queue, (tree.parent[node], node, found[node]))
    return found


def sweep_down(found: list[str], tree: _Tree, leaves: int, above: list[dict]) -> list[list[dict]]:
    """Proof of every leaf; a node takes its own from the queue and hands it on, one step longer."""
    children: list[list[int]] = [[] for _ in found]
    for node, parent in enumerate(tree.parent):
        children[parent].append(node)
    queue, proofs = [(-tree.root, above)], [above] * leaves
    for node in range(tree.root, -1, -1):
        _, proof = heapq.heappop(queue)
        if node < leaves:
            proofs[node] = proof
        for k, child in enumerate(children[node]):
            beside = [found[c] for c in children[node]]
            step = {"before": "".join(beside[:k]), "after": "".join(beside[k + 1:])}
            heapq.heappush(queue, (-child, [step, *proof]))
    return proofs


def _block_tree(block: pa.Table, height: int) -> tuple[list[str], _Tree]:
    """Digests of a block's nodes in order, and the tree over them.

    Blocks of a larger tree all reach the same height; a tree of one block ends at its single node.
    """
    alone = block["size"][0].as_py() <= FANOUT ** height
    return block["digest"].to_pylist(), _Tree(len(block), None if alone else height)


def _raise_block(block: pa.Table, height: int) -> pa.Table:
    block = block.sort_by("place")
    leaves, tree = _block_tree(block, height)
    full = FANOUT ** height
    return pa.table({"tree": block["tree"][:1], "place": [block["place"][0].as_py() // full],
                     "size": [-(-block["size"][0].as_py() // full)], "digest": [sweep_up(leaves, tree)[-1]]})


def _prove_block(block: pa.Table, above: pa.Table, height: int) -> pa.Table:
    block = block.sort_by("place")
    if not len(block):
        return block.append_column("proof", pa.array([], pa.list_(STEP)))
    leaves, tree = _block_tree(block, height)
    proofs = sweep_down(sweep_up(leaves, tree), tree, len(leaves), above["proof"][0].as_py())
    return block.append_column("proof", pa.array(proofs, pa.list_(STEP)))


def _climb(nodes: DataFrame, largest: int, height: int) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of blocks of these, and so on up to the trees' roots.

    ``nodes`` has the number of its tree, its place there from 0, the tree's size and a digest.
    """
    levels, full = [nodes], FANOUT ** height
    while largest > 1 or len(levels) == 1:
        block = F.floor(F.col("place") / full)
        roots = (levels[-1].select("tree", "place", "size", "digest").groupBy("tree", block)
                 .applyInArrow(lambda block: _raise_block(block, height), "tree bigint, place bigint, size bigint, digest string"))
        levels.append(stored(roots, "merkle-level"))
        largest = -(-largest // full)
    return levels


def _descend(levels: list[DataFrame], proofs: DataFrame, height: int) -> DataFrame:
    """Proofs of the lowest level's nodes from those of the trees' roots (tree, proof)."""
    above = levels[-1].select("tree", "place").join(proofs, "tree")
    for level in reversed(levels[:-1]):
        block = F.floor(F.col("place") / FANOUT ** height)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in level.schema) + f", proof {PROOF}"
        above = (level.groupBy("tree", block.alias("_block"))
                 .cogroup(above.select("tree", "place", "proof").groupBy("tree", "place"))
                 .applyInArrow(lambda block, above: _prove_block(block, above, height), schema))
    return above


def manifest(leaves: DataFrame, carried: tuple[str, ...] = (), height: int = BLOCK_HEIGHT) -> DataFrame:
    """Subroot, root and proof of every leaf.

    ``leaves`` has doc_id, source and the digest ``leaf``; the columns named in ``carried`` stay with
    their row, all others are dropped.  Leaves of a source go by doc_id, null first, then by digest;
    sources go by their UTF-8 bytes, null first.  A step of ``proof`` holds the digests before and
    after the node on each level, from the leaf through the source's tree to the root, so that
    ``folded_root`` leads from leaf to root.  Repeated rows are leaves of their own.  Without rows
    the result is empty.
    """
    rows = leaves.select(F.struct("doc_id", "source", "leaf", *carried).alias("row"))
    order = [F.asc_nulls_first("row.source"), F.asc_nulls_first("row.doc_id"), F.asc_nulls_first("row.leaf")]
    placed = with_position(stored(rows, "merkle-leaves"), order)
    sizes = placed.groupBy(F.col("row.source").alias("source")).agg(
        F.min("position").alias("first"), F.count("*").alias("size"))
    trees = stored(with_position(sizes, [F.asc_nulls_first("source")], "tree"), "merkle-trees")
    bounds = trees.agg(F.max("size").alias("size"), F.count("*").alias("trees")).first()
    nodes = placed.join(trees, F.col("row.source").eqNullSafe(F.col("source"))).select(
        "tree", (F.col("position") - F.col("first")).alias("place"), "size", F.col("row.leaf").alias("digest"), "row")
    in_source = _climb(nodes, bounds["size"] or 0, height)
    subroots = in_source[-1].select(F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("place"),
                                    F.lit(bounds["trees"]).alias("size"), "digest")
    over_sources = _climb(subroots, bounds["trees"], height)
    root = over_sources[-1].select("digest").first()
    top = over_sources[-1].select("tree", F.array().cast(PROOF).alias("proof"))
    source_proofs = stored(_descend(over_sources, top, height).select(
        (F.col("place") + 1).alias("tree"), F.col("digest").alias("subroot"), "proof"), "merkle-sources")
    in_source[0] = nodes.join(source_proofs.select("tree", "subroot"), "tree")
    return _descend(in_source, source_proofs.select("tree", "proof"), height).select(
        "row.*", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "proof")


def folded_root(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf leads to by its proof; another leaf than the manifest's gives another root."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_digest(proof: str | Column = "proof") -> Column:
    """SHA-256 over all digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)
