"""Blocking for similarity joins: co-locate items that share posting lists without listing pairs.

An item's *home* is its longest posting list, so similar items usually have the same home. Items
with the same home form a *group*, which is split into *blocks* of bounded size. A *cell* is a pair
of blocks, and an item is replicated to the cells that pair its own block with each block it shares
lists with. Any two items are therefore compared in at most one cell, however many lists they
share, and every cell fits in a single task, however skewed the lists are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from proteotally.operators.bloom import BloomFilter
from proteotally.operators.components import connected_components
from proteotally.workspace import release_materialized, materialize

BLOCK_ITEMS = 128
BLOCK_SIZE = 256_000

CELL_KEYS = ("left_group", "left_part", "right_group", "right_part")
# An item's join side within a cell. When a block is paired with itself, items are on both sides.
LEFT, BOTH, RIGHT = -1, 0, 1


class InvertedLists:
    """An inverted index over ``postings``, restricted to lists with at least two items.

    A posting ``id, key, size, need`` adds an item of the given ``size`` to the list for ``key``.
    The item can only match items that share at least ``need`` of its lists.
    """

    def __init__(self, postings: DataFrame):
        postings = materialize(postings)
        list_stats = materialize(
            postings.groupBy("key")
            .agg(count("*").alias("length"), _required_block_count().alias("blocks"))
            .filter("length > 1")
        )
        self.is_crowded = not list_stats.filter("blocks > 1").isEmpty()
        self.postings = materialize(postings.join(list_stats, "key"))
        self.items = materialize(
            self.postings.groupBy("id")
            .agg(
                F.max(struct("length", "key", "blocks")).alias("longest"),
                F.max("size").alias("size"),
                (count("*") >= F.min("need")).alias("may_match"),
            )
            .filter("may_match")
            .selectExpr(
                "id", "size", "longest.key AS home", "longest.blocks > 1 AS crowded"
            )
        )
        release_materialized(postings, list_stats)

    def crowd_cells(self) -> DataFrame:
        """Return cells that hash each item into one block of each of its two longest skewed lists.

        A list is skewed if it spans multiple blocks. The two assignments are independent, so edges
        found within these blocks connect most of a large component in linear work. A list's
        smallest item is replicated to all of its blocks, because pages that are too dissimilar to
        match each other may all match their bare template.
        """
        length_window = Window.partitionBy("id").orderBy(desc("length"), desc("key"))
        skewed_postings = self.postings.filter("blocks > 1").withColumn(
            "n", row_number().over(length_window)
        )
        salted_postings = skewed_postings.filter("n <= 2").selectExpr(
            "id", "key", "pmod(xxhash64(key, id), blocks)"
        )
        smallest_items = self.postings.filter("blocks > 1").groupBy("key", "blocks")
        smallest_items = smallest_items.agg(F.min(struct("size", "id")).id.alias("id"))
        replicated_items = smallest_items.join(
            self.items, expr("key = home"), "left_semi"
        ).selectExpr("id", "key", "explode(sequence(0, blocks - 1))")
        block_keys = ["key", "part"]
        cells = (
            salted_postings.union(replicated_items).toDF("id", *block_keys).distinct()
        )
        return cells.select("id", *block_keys, *block_keys, lit(BOTH)).toDF(
            "id", *CELL_KEYS, "side"
        )

    def cells(
        self, known_components: DataFrame | None = None, size_ratio: float = 1.0
    ) -> DataFrame:
        """Return ``id``, the ``CELL_KEYS`` columns and ``side`` for all remaining comparisons.

        ``known_components`` has ``id, class_id`` for items that are already clustered; items in
        the same component are not compared. Nor are items whose ratio of smaller to larger size is
        below ``size_ratio``.
        """
        grouped_postings = materialize(
            self.postings.drop("length", "blocks").join(
                self._groups(known_components), "id"
            )
        )
        group_stats = grouped_postings.groupBy(
            "key", col("group").alias("other"), col("parts").alias("other_parts")
        ).agg(
            count("*").alias("n_present"),
            floor(F.min("size") * size_ratio).alias("least_size"),
            ceil(F.max("size") / size_ratio).alias("most_size"),
        )
        candidate_blocks = (
            grouped_postings.join(group_stats, "key")
            .filter("other != group OR (n_present > 1 AND NOT settled)")
            .filter("size BETWEEN least_size AND most_size")
            .groupBy("id", "group", "parts", "other", "other_parts")
            .agg((count("*") >= F.min("need")).alias("may_match"))
            .filter("may_match")
            .withColumn("other_part", explode(sequence(lit(0), col("other_parts") - 1)))
        )
        own_block = struct("group", pmod(xxhash64("id"), "parts").alias("part"))
        other_block = struct(
            col("other").alias("group"), col("other_part").alias("part")
        )
        left = least(own_block, other_block)
        right = greatest(own_block, other_block)
        side = (
            when(own_block < other_block, LEFT)
            .when(own_block > other_block, RIGHT)
            .otherwise(BOTH)
        )
        cells = candidate_blocks.select(
            "id", left.group, left.part, right.group, right.part, side
        )
        return cells.toDF("id", *CELL_KEYS, "side")

    def _groups(self, known_components: DataFrame | None) -> DataFrame:
        if known_components is None:
            items = self.items.withColumn("class_id", lit(None).cast("bigint"))
        else:
            items = self.items.join(
                known_components.select("id", "class_id"), "id", "left"
            )
        grouped_items = items.selectExpr(
            "id",
            "size",
            "class_id IS NOT NULL AS settled",
            "xxhash64(class_id IS NOT NULL, coalesce(class_id, home)) AS group",
        )
        large_groups = (
            grouped_items.groupBy("group")
            .agg(_required_block_count().alias("parts"))
            .filter("parts > 1")
        )
        return (
            grouped_items.drop("size")
            .join(materialize(large_groups), "group", "left")
            .fillna({"parts": 1})
        )


def fill_cells(cells: DataFrame, items: DataFrame) -> DataFrame:
    """Join ``cells`` to the distinct rows of ``items`` on ``id``.

    Most items are not in any cell, so a Bloom filter drops them at scan time, before any shuffle.
    """
    cells = materialize(cells)
    candidate_items = BloomFilter(cells).passed(items)
    return cells.join(candidate_items.repartition("id").distinct(), "id")


def assign_components(edges: DataFrame) -> DataFrame:
    """Label each vertex with its connected component, returning ``id, class_id, class_size``.

    ``class_id`` is the smallest id in the component.
    """
    labels = materialize(connected_components(edges))
    component_stats = labels.groupBy("component").agg(
        F.min("vertex").alias("class_id"), count("*").alias("class_size")
    )
    labelled_vertices = labels.join(materialize(component_stats), "component")
    return labelled_vertices.selectExpr("vertex AS id", "class_id", "class_size")


def _required_block_count() -> Column:
    return ceil(F.sum(greatest("size", lit(BLOCK_SIZE // BLOCK_ITEMS))) / BLOCK_SIZE)
