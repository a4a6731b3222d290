"""Merkle manifest of a corpus with per-document inclusion proofs, implemented in Spark SQL.

Each language has its own tree of documents, and a top-level tree combines their subroots. A tree's
nodes are partitioned into aligned blocks, and a block stores each of its levels as one string of
concatenated hex digests. A parent is therefore the hash of a fixed-width substring, and a node's
siblings are the substrings on either side of it. Block roots become the nodes of the next tier,
until each tree is reduced to a single root.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    count_if,
    element_at,
    expr,
    floor,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    transform,
)

from proteotally.operators.bloom import BloomFilter
from proteotally.operators.ranking import add_running_totals
from proteotally.operators.skew import skew_aware_lookup_join
from proteotally.workspace import materialize, temporary_stages

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST_WIDTH = 64
# Maximum nodes per block. This bounds the size of every aggregation group and row.
BLOCK_NODES = 256


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash the fields with SHA-256, encoding each as ``<byte count>:<text>``, or ``-`` if null."""
    string_cols = [F.col(name).cast("string") for name in fields]
    prefixed_cols = [
        concat(octet_length(col).cast("string"), lit(":"), col) for col in string_cols
    ]
    return sha2(concat(*[coalesce(col, lit("-")) for col in prefixed_cols]), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf and its ``before`` and ``after`` siblings per level."""
    return aggregate(
        proof, leaf, lambda node, step: sha2(concat(step.before, node, step.after), 256)
    )


@dataclass(frozen=True)
class Manifest:
    """Each document's leaf digest and position, plus leaf-tier blocks and their paths to the root.

    Stores about three digests per document. Proofs are extracted from the blocks on demand.
    """

    leaves: DataFrame
    blocks: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Manifest":
        return cls(
            spark.read.parquet(f"{folder}/leaves"),
            spark.read.parquet(f"{folder}/blocks"),
        )

    def write(self, folder: str) -> None:
        """Write the manifest to a new folder as Parquet."""
        self.leaves.write.parquet(f"{folder}/leaves", compression="zstd")
        self.blocks.write.parquet(f"{folder}/blocks", compression="zstd")

    def root(self) -> str | None:
        """Return the Merkle root of the corpus, or None if it is empty."""
        row = self.blocks.select("root").first()
        return row and row.root

    def proofs(self) -> DataFrame:
        """Return ``doc_id, leaf, subroot, root, proof`` for each row recorded in the manifest."""
        return self._with_proof(self.leaves).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, documents: DataFrame) -> DataFrame:
        """Return the :meth:`proofs` columns plus ``folded_root`` and ``verified`` for each row.

        The root is recomputed from the row's digest and the proof recorded for its id. If the id
        has several leaves, the first with a matching digest is used, falling back to the first
        leaf. Unknown ids get nulls and fail verification. Duplicate rows are preserved, id matching
        is null-safe, and extra columns are ignored.
        """
        join_key = coalesce(F.col("doc_id").cast("string"), lit("")).alias("id")
        digests = materialize(
            documents.select("doc_id", join_key, leaf_digest().alias("digest"))
        )
        first_leaf = F.min(struct("tree", "position", "leaf", "block"))
        leaf_by_digest = self.leaves.groupBy(F.col("leaf").alias("digest")).agg(
            first_leaf.alias("equal")
        )
        leaf_by_id = self.leaves.groupBy(join_key).agg(first_leaf.alias("first"))
        joined = materialize(
            skew_aware_lookup_join(digests, leaf_by_digest, ["digest"], "left")
        )
        joined = materialize(
            skew_aware_lookup_join(joined, leaf_by_id, ["id"], "left")
            .withColumn("entry", coalesce("equal", "first"))
            .select("doc_id", "digest", "entry.*")
        )
        unmatched = joined.filter("leaf IS NULL").select("doc_id")
        matched = self._with_proof(joined).select(
            *self.proofs().columns,
            compute_root_from_proof("digest", "proof").alias("folded_root"),
        )
        return matched.unionByName(unmatched, allowMissingColumns=True).withColumn(
            "verified", expr("coalesce(folded_root = root, false)")
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return ``doc_id, change`` for each id that was ``added``, ``removed`` or ``changed``.

        Unlike :meth:`verify`, this also detects deletions. An id is changed if its rows differ in
        any field or in count, and null is treated as a regular id. Blocks with the same content
        and position in both manifests are skipped, and no document text is read.
        """
        block_digest = expr("sha2(levels[0], 256) AS digest")
        block_counts = (
            previous.blocks.unionByName(self.blocks)
            .groupBy("tree", "block", block_digest)
            .count()
        )
        changed_blocks = materialize(
            block_counts.filter("count = 1").select("tree", "block")
        )
        leaves = previous.leaves.withColumn("is_new", lit(False))
        leaves = leaves.unionByName(self.leaves.withColumn("is_new", lit(True)))
        # A duplicated id may also have rows in unchanged blocks, which are needed to distinguish
        # "changed" from "added".
        candidate_ids = materialize(
            leaves.join(changed_blocks, ["tree", "block"]).select("doc_id").distinct()
        )
        leaf_counts = (
            BloomFilter(candidate_ids, "doc_id")
            .passed(leaves)
            .groupBy("doc_id", "leaf")
            .agg(
                expr("count_if(NOT is_new) AS n_old"), count_if("is_new").alias("n_new")
            )
        )
        change_sql = """CASE WHEN sum(n_old) = 0 THEN 'added' WHEN sum(n_new) = 0 THEN 'removed'
            WHEN any(n_old != n_new) THEN 'changed' END AS change"""
        return (
            leaf_counts.groupBy("doc_id")
            .agg(expr(change_sql))
            .filter("change IS NOT NULL")
        )

    def _with_proof(self, leaves: DataFrame) -> DataFrame:
        return leaves.join(self.blocks, ["tree", "block"]).withColumn("proof", _path())


def build_manifest(documents: DataFrame, arity: int = 2) -> Manifest:
    """Build a Merkle manifest over the ``LEAF_FIELDS`` columns, ignoring all others.

    Within each ``lang``, leaves are sorted by ``doc_id`` (nulls first) and then by digest;
    duplicate rows produce duplicate leaves. Each group of ``arity`` consecutive nodes, including a
    partial final group, is hashed into a parent until one node remains. Subroots are combined the
    same way, sorted bytewise by language with null first. Text of any length is read once and
    never shuffled. Empty input yields an empty manifest.
    """
    if not 2 <= arity <= BLOCK_NODES:
        raise ValueError(f"arity must be between 2 and {BLOCK_NODES}")
    tree_key = expr("coalesce('+' || lang, '')").alias("tree")
    with temporary_stages():
        digests = materialize(
            documents.select("doc_id", tree_key, leaf_digest().alias("node"))
        )
        leaves = materialize(
            _assign_positions(digests, ["doc_id", "node"], arity), lasting=True
        )
        tiers = _build_tiers(leaves, arity)
        subroots = tiers[-1].selectExpr(
            "tree AS lang", "'' AS tree", "block_root AS node"
        )
        subroots = materialize(_assign_positions(subroots, ["lang"], arity))
        top_tiers = _build_tiers(subroots, arity)
        root_block = top_tiers[-1].selectExpr(
            "*", "array() AS above", "block_root AS root"
        )
        subroot_paths = subroots.join(
            _propagate_proof_paths(root_block, top_tiers[:-1], arity), ["tree", "block"]
        ).select(F.col("lang").alias("tree"), _path().alias("above"), "root")
        subroot_blocks = (
            tiers[-1]
            .join(subroot_paths, "tree")
            .withColumn("subroot", F.col("block_root"))
        )
        blocks = materialize(
            _propagate_proof_paths(subroot_blocks, tiers[:-1], arity), lasting=True
        )
    leaves = leaves.selectExpr("doc_id", "node AS leaf", "tree", "block", "position")
    return Manifest(leaves, blocks.drop("n_nodes", "block_root"))


def _subtree_sizes(arity: int) -> list[int]:
    """Return the number of bottom-level nodes covered by one node at each level of a block."""
    powers = (arity**level for level in range(BLOCK_NODES.bit_length()))
    return [size for size in powers if size <= BLOCK_NODES]


def _assign_positions(
    nodes: DataFrame, order_by: Sequence[str], arity: int
) -> DataFrame:
    """Add each node's ``position`` in its tree, its ``block``, and the tree's ``n_nodes``."""
    return add_running_totals(nodes, ["tree"], order_by, lit(1)).selectExpr(
        *nodes.columns,
        "rank AS position",
        f"rank DIV {_subtree_sizes(arity)[-1]} AS block",
        "group_total AS n_nodes",
    )


def _build_tiers(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """Group nodes into blocks, recursing on the block roots until each tree has a single block."""
    *subtree_sizes, block_size = _subtree_sizes(arity)
    group_width = arity * DIGEST_WIDTH
    parents_sql = f"""array_join(transform(
        sequence(1, length(element_at(levels, -1)), {group_width}),
        start -> sha2(substring(element_at(levels, -1), start, {group_width}), 256)), '')"""
    # Hash a level whenever the whole tree has multiple nodes on it, even if this block has one.
    levels_sql = f"""aggregate(
        filter(array({", ".join(map(str, subtree_sizes))}), span -> span < n_nodes),
        array(lowest),
        (levels, span) -> concat(levels, array({parents_sql})))"""
    blocks = materialize(
        nodes.groupBy("tree", "block", "n_nodes")
        .agg(
            expr(
                "array_join(sort_array(collect_list((position, node))).node, '') AS lowest"
            )
        )
        .selectExpr("* EXCEPT (lowest)", f"{arity} AS arity", f"{levels_sql} AS levels")
        .withColumn("block_root", element_at("levels", -1))
    )
    if blocks.filter("block > 0").isEmpty():
        return [blocks]
    block_roots = blocks.selectExpr(
        "tree",
        "block AS position",
        f"block DIV {block_size} AS block",
        f"(n_nodes + {block_size - 1}) DIV {block_size} AS n_nodes",
        "block_root AS node",
    )
    return [blocks, *_build_tiers(block_roots, arity)]


def _propagate_proof_paths(
    parent_blocks: DataFrame, tiers: list[DataFrame], arity: int
) -> DataFrame:
    """Return the lowest tier's blocks with their proof path (``above``) and root columns."""
    root_cols = [name for name in ("subroot", "root") if name in parent_blocks.columns]
    for blocks in reversed(tiers):
        positions = blocks.selectExpr(
            "tree",
            "block AS position",
            f"block DIV {_subtree_sizes(arity)[-1]} AS block",
        )
        paths = positions.join(parent_blocks, ["tree", "block"]).select(
            "tree", F.col("position").alias("block"), _path().alias("above"), *root_cols
        )
        parent_blocks = blocks.join(paths, ["tree", "block"])
    return parent_blocks


def _path() -> Column:
    """Build the proof for the node at ``position``: its siblings in ``levels``, then ``above``."""
    arity = F.col("arity")
    offset_in_block = F.col("position") % F.pow(arity, F.size("levels") - 1).cast(
        "bigint"
    )

    def get_siblings(level: Column, height: Column) -> Column:
        def slice_digests(start: Column, count: Column) -> Column:
            return substring(level, start * DIGEST_WIDTH + 1, count * DIGEST_WIDTH)

        node_index = floor(offset_in_block / F.pow(arity, height)).cast("int")
        child_index = node_index % arity
        before = slice_digests(node_index - child_index, child_index)
        after = slice_digests(node_index + 1, arity - child_index - 1)
        return struct(before.alias("before"), after.alias("after"))

    return concat(
        transform(F.slice("levels", 1, F.size("levels") - 1), get_siblings), "above"
    )
