"""Merkle manifest of a dataset: one root digest, and a proof of membership for every row.

The rows of a group (such as a source) are the leaves of a tree in which every
three consecutive nodes have one parent; the groups' roots are the leaves of a
last tree.  A row's proof holds the siblings on its way up, so a received row
is checked against the root without the other rows.

Rows are numbered within their group and cut into blocks of 729, so a window
never holds more, however large a group is.  A block's rows stay in place for
six levels: the nodes of a level lie a fixed number of rows apart, where lag
and lead columns find the siblings, and the first child's row hashes the
parent.  The blocks' roots are numbered on and treated likewise.

Defined results: null is a group of its own and comes first.  Rows with equal
ordering columns are ordered by their digest; repeated rows are leaves of their
own.  A lone leaf is its group's root.  An empty table has no rows and no root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import configure, materialize

#: Children of a node, and levels that are hashed within one window.
CHILDREN = 3
LEVELS = 6
BLOCK = CHILDREN ** LEVELS


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns, each as its length in bytes and its value, ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the number of each row in its ``tree`` from 0, and ``nodes``, the tree's size."""
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The number is increasing within a partition, and its upper bits are the partition.
    rows = materialize(ranged.withColumn("number", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("number", 33)
    runs = rows.groupBy("tree", part.alias("part")).agg(F.min("number").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part")) - F.col("size")
    runs = runs.select("tree", "part", (F.col("first") - before).alias("shift"), F.sum("size").over(tree).alias("nodes"))
    return (rows.withColumn("part", part).join(runs, ["tree", "part"])
            .withColumn("place", F.col("number") - F.col("shift")).drop("number", "shift", "part"))


def _hashed_blocks(nodes: DataFrame) -> DataFrame:
    """Six levels over ``tree, place, nodes, digest``: adds ``steps``, the siblings of each
    level as ``(left, right)``, and ``top``, the block's root on its first row."""
    rows = Window.partitionBy("tree", "block").orderBy("place")
    df = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).withColumn("top", F.col("digest"))
    for level in range(LEVELS):
        apart = CHILDREN ** level  # rows between neighbouring nodes
        slot = F.floor(F.col("place") / apart) % CHILDREN
        is_node = (F.col("place") % apart == 0) & (F.col("nodes") > apart)
        # Beyond the end of a short last run there are no rows, so lead gives null.
        df = df.withColumns({f"back{i}": F.lag("top", i * apart).over(rows) for i in range(1, CHILDREN)}
                            | {f"ahead{i}": F.lead("top", i * apart).over(rows) for i in range(1, CHILDREN)})
        left = F.concat(*[F.when(slot >= i, F.col(f"back{i}")).otherwise("") for i in range(CHILDREN - 1, 0, -1)])
        right = F.concat(*[F.coalesce(F.when(slot + i < CHILDREN, F.col(f"ahead{i}")), F.lit(""))
                           for i in range(1, CHILDREN)])
        df = df.withColumns({
            f"step{level}": F.when(is_node, F.struct(left.alias("left"), right.alias("right"))),
            # A tree with one node left keeps it as it is.
            "top": F.when(is_node & (slot == 0), F.sha2(F.concat("top", right), 256))
                    .when(F.col("place") == 0, F.col("top"))}).drop(
            *[f"{side}{i}" for side in ("back", "ahead") for i in range(1, CHILDREN)])
    # Rows below a node take over its siblings.
    above = rows.rowsBetween(Window.unboundedPreceding, 0)
    steps = [F.last(f"step{i}", ignorenulls=True).over(above).alias(f"step{i}") for i in range(LEVELS)]
    df = df.select(*[c for c in df.columns if not c.startswith("step")], *steps)
    return df.withColumn("steps", F.array_compact(F.array(*[f"step{i}" for i in range(LEVELS)]))).drop(
        *[f"step{i}" for i in range(LEVELS)])


def _trees(nodes: DataFrame) -> list[DataFrame]:
    """The nodes with their ``steps``, one table for every six levels; the last holds one block per tree."""
    tables = []
    while True:
        tables.append(materialize(_hashed_blocks(nodes), "nodes"))
        if not tables[-1].where(F.col("nodes") > BLOCK).limit(1).count():
            return tables
        nodes = tables[-1].where(F.col("place") % BLOCK == 0).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("nodes") / BLOCK).alias("nodes"), F.col("top").alias("digest"))


def build_manifest(rows: DataFrame, digest: str, group: str, order: list[str]) -> DataFrame:
    """Add ``subroot`` (root of the row's group), ``root`` and ``steps`` to every row.

    ``digest`` names the column that holds the rows' own digests.  ``steps`` lists
    the siblings to the ``left`` and ``right`` of the row's ancestors, from the leaf up.
    """
    configure(rows.sparkSession)
    own = [F.col(c).alias(f"own_{i}") for i, c in enumerate(rows.columns)]
    # Strings are compared by their bytes, and the empty one comes first.
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                         F.col(digest).alias("digest"), *[F.col(c).alias(f"key_{i}") for i, c in enumerate(order)], *own)
    keys = [f"key_{i}" for i in range(len(order))]
    tables = _trees(_numbered(materialize(leaves, "leaves"), [*keys, "digest"]))

    roots = tables[-1].where(F.col("place") == 0).select(F.lit("").alias("tree"), F.col("tree").alias("group"),
                                                         F.col("top").alias("digest"))
    groups = _trees(_numbered(materialize(roots, "roots"), ["group"]))
    root = groups[-1].where(F.col("place") == 0).select(F.lit("").alias("tree"), F.lit(0).alias("block"),
                                                        F.lit(None).alias("subroot"), F.col("top").alias("root"),
                                                        F.array().cast(groups[-1].schema["steps"].dataType).alias("above"))
    named = _with_ancestors(groups, root).select(
        F.col("group").alias("tree"), F.lit(0).alias("block"), F.col("digest").alias("subroot"), "root",
        F.col("steps").alias("above"))
    found = _with_ancestors(tables, named)
    return found.select(*[F.col(f"own_{i}").alias(c) for i, c in enumerate(rows.columns)], "subroot", "root", "steps")


def _with_ancestors(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with the siblings of all levels, passed down table by table."""
    def joined(above: DataFrame, nodes: DataFrame) -> DataFrame:
        return (nodes.join(above, ["tree", "block"])
                .withColumn("steps", F.concat("steps", "above")).drop("above"))

    def parents(nodes: DataFrame) -> DataFrame:
        return nodes.select("tree", F.col("place").alias("block"), "subroot", "root", F.col("steps").alias("above"))

    return reduce(lambda below, nodes: joined(parents(below), nodes), reversed(tables[:-1]), joined(above, tables[-1]))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings of a proof, in order."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(digest: Column, steps: Column) -> Column:
    """The root that a row's digest leads to; another one than the manifest's if the row was changed."""
    return F.aggregate(steps, digest, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))
