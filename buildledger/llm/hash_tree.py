"""A Merkle manifest of a dataset: one hash that fixes every row, and proof for each row that it belongs to it.

Rows are the leaves of a tree for each group, ordered by id, and the groups' subroots are the leaves of one more
tree.  A parent keeps the state of its hash from before each child.  To fold a changed leaf up to the root, each
level goes on from the state before that child, with the replacement and the siblings to its right only.

Trees are built in blocks of neighbouring leaves, each small enough for one task, and the blocks' roots in
blocks again, so no task ever holds a whole tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from buildledger.llm.common import prepare
from buildledger.operators.positions import with_positions

FANOUT = 2
# Levels of the tree that one task builds at once: 1,024 leaves.
BLOCK_LEVELS = 10
# The siblings beside a branch, level by level from below: the digests on its left and those on its right.
BESIDE = "array<struct<left:string,right:string>>"


class Parent:
    """A node over a run of children, with the hash state from before each of them."""

    def __init__(self, children: list[str]):
        self.children, self.states, state = children, [], sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, slot: int, replacement: str) -> str:
        """The digest if the child in ``slot`` were ``replacement``."""
        return resume(self.states[slot], replacement, "".join(self.children[slot + 1:]))


def resume(state, replacement: str, right: str) -> str:
    state = state.copy()
    state.update((replacement + right).encode())
    return state.hexdigest()


def grow(digests: list[str], levels: int, fanout: int = FANOUT) -> list[list[Parent]]:
    """The parents of each level above ``digests``, the lowest first.  Every run has one, even a run of one child."""
    tree = []
    for _ in range(levels):
        tree.append([Parent(digests[k:k + fanout]) for k in range(0, len(digests), fanout)])
        digests = [parent.digest for parent in tree[-1]]
    return tree


def siblings(tree: list[list[Parent]], leaf: int, fanout: int = FANOUT) -> Iterator[tuple[str, str]]:
    """For each level from the leaf up, the digests to the left and to the right of the leaf's branch."""
    for level in tree:
        leaf, slot = divmod(leaf, fanout)
        children = level[leaf].children
        yield "".join(children[:slot]), "".join(children[slot + 1:])


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each as its length in bytes, a colon and its text, or ``-`` if missing."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _levels(leaves: Column, fanout: int) -> Column:
    """Levels above so many leaves until one node remains."""
    full = [fanout ** k for k in range(62) if fanout ** k < 1 << 62]
    return F.size(F.filter(F.array(*map(F.lit, full)), lambda n: n < leaves))


def _blocks(nodes: DataFrame, block_levels: int, fanout: int, *kept: str) -> DataFrame:
    """``tree``, ``block``, ``levels`` and ``nodes``: neighbouring nodes (``nth``, ``digest`` and ``kept``) together, in order.

    ``levels`` are those above the nodes, of which a block covers the lowest ``block_levels``.
    """
    return (nodes.groupBy("tree", F.expr(f"nth div {fanout ** block_levels}").alias("block"), "levels")
            .agg(F.sort_array(F.collect_list(F.struct("nth", "digest", *kept))).alias("nodes"))
            .withColumn("own_levels", F.least("levels", F.lit(block_levels))))


def _block_roots(blocks: DataFrame, fanout: int) -> DataFrame:
    @F.pandas_udf("string")
    def root(digests: pd.Series, levels: pd.Series) -> pd.Series:
        return pd.Series([grow(list(d), n, fanout)[-1][0].digest if n else d[0] for d, n in zip(digests, levels)])

    return blocks.select("tree", F.col("block").alias("nth"), (F.col("levels") - F.col("own_levels")).alias("levels"),
                         root("nodes.digest", "own_levels").alias("digest")).checkpoint()


def _branches(nodes: DataFrame, block_levels: int, fanout: int) -> DataFrame:
    """``tree``, ``nth``, ``beside`` (the siblings at each level from the node to the root of its tree) and that ``top``."""
    @F.pandas_udf(f"array<{BESIDE}>")
    def within(digests: pd.Series, levels: pd.Series) -> pd.Series:
        trees = [(len(d), grow(list(d), n, fanout)) for d, n in zip(digests, levels)]
        return pd.Series([[[{"left": a, "right": b} for a, b in siblings(tree, k, fanout)] for k in range(size)] for size, tree in trees])

    blocks = _blocks(nodes, block_levels, fanout).checkpoint()
    roots = _block_roots(blocks, fanout)
    if roots.where("levels > 0").isEmpty():
        above = roots.select("tree", F.col("nth").alias("block"), F.array().cast(BESIDE).alias("above"), F.col("digest").alias("top"))
    else:
        above = _branches(roots, block_levels, fanout).select("tree", F.col("nth").alias("block"), F.col("beside").alias("above"), "top")
    own = F.inline(F.arrays_zip(F.col("nodes.nth").alias("nth"), within("nodes.digest", "own_levels").alias("own")))
    return (blocks.join(above, ["tree", "block"]).select("tree", "above", "top", own)
            .select("tree", "nth", F.concat("own", "above").alias("beside"), "top").checkpoint())


def prove_rows(rows: DataFrame, block_levels: int = BLOCK_LEVELS, fanout: int = FANOUT) -> DataFrame:
    """Every row's place in the manifest of ``rows``, and the root that its claim leads to.

    ``rows`` has ``doc_id``, ``group``, ``leaf`` (the digest that the manifest records) and ``claim`` (the digest of
    the row to be checked).  Leaves ascend by ``doc_id`` within their group, and groups by name, missing ones first.
    While several nodes remain on a level, every ``fanout`` of them get a parent.  Returned are ``doc_id``, ``leaf``,
    ``subroot``, ``root``, ``proof_sha256`` (the hash of all siblings from the leaf up), ``folded_root`` (from the claim
    and the kept states) and ``verified``, whether that is the root.  Repeated rows are leaves of their own, other
    columns are ignored, and an empty table gives an empty result.
    """
    prepare(rows.sparkSession)
    placed = with_positions(rows.select("doc_id", "group", "leaf", "claim"), [F.col(c) for c in ["group", "doc_id", "leaf", "claim"]], "position")
    # A group is told by the place of its first row, as its name may be missing.
    groups = placed.groupBy(F.col("group").alias("name")).agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("leaves"))
    leaves = placed.join(groups, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("position") - F.col("tree")).alias("nth"), _levels(F.col("leaves"), fanout).alias("levels"),
        F.col("leaf").alias("digest"), "claim", "doc_id")
    blocks = _blocks(leaves, block_levels, fanout, "claim", "doc_id").checkpoint()
    above = _branches(_block_roots(blocks, fanout), block_levels, fanout)

    subroots = with_positions(above.select("tree", F.col("top").alias("digest")).distinct(), [F.col("tree")], "position")
    over = _branches(subroots.select(F.lit(0).alias("tree"), (F.col("position") - 1).alias("nth"), "digest",
                                     _levels(F.lit(subroots.count()), fanout).alias("levels")), block_levels, fanout)
    over = subroots.join(over.select((F.col("nth") + 1).alias("position"), F.col("beside").alias("over"), F.col("top").alias("root")), "position")
    branches = (above.join(over.select("tree", "over", "root"), "tree")
                .select("tree", F.col("nth").alias("block"), F.concat("beside", "over").alias("beside"), F.col("top").alias("subroot"), "root"))
    folded = blocks.join(branches, ["tree", "block"]).select("nodes", "own_levels", "beside", "subroot", "root")
    return folded.mapInPandas(lambda batches: _fold(batches, fanout), "doc_id long, leaf string, subroot string, root string, "
                              "proof_sha256 string, folded_root string, verified boolean")


def _fold(batches: Iterator[pd.DataFrame], fanout: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for nodes, levels, beside, subroot, root in batch.itertuples(index=False):
            leaves = pd.DataFrame(list(nodes))
            tree = grow(leaves["digest"].tolist(), levels, fanout)
            # All leaves of the block share the way from its root up, so its states are made once.
            shared = [(sha256(step["left"].encode()), step["right"]) for step in beside]
            shared_siblings = "".join(step["left"] + step["right"] for step in beside).encode()
            proofs, roots = [], []
            for leaf, digest in enumerate(leaves["claim"]):
                proofs.append(sha256("".join(a + b for a, b in siblings(tree, leaf, fanout)).encode() + shared_siblings).hexdigest())
                for level in tree:
                    leaf, slot = divmod(leaf, fanout)
                    digest = level[leaf].fold(slot, digest)
                for state, right in shared:
                    digest = resume(state, digest, right)
                roots.append(digest)
            yield pd.DataFrame({"doc_id": leaves["doc_id"].astype("Int64"), "leaf": leaves["digest"], "subroot": subroot, "root": root,
                                "proof_sha256": proofs, "folded_root": roots, "verified": [r == root for r in roots]})
