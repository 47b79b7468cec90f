"""Merkle trees over a dataset: one digest that stands for all its rows, and proofs for each.

Rows become leaves, ordered by key within their group. Every 16 consecutive
nodes are hashed into one until a group has a single node, its subroot; the
subroots, ordered by group, are hashed likewise into the root. A node is the
lower-case hex SHA-256 of the nodes below it, put together as text.

Leaves are dealt out in aligned blocks of 256. A block keeps each of its two
levels as one string of digests of fixed width, so parents are hashes of
substrings, and the siblings of a node are the substrings before and after it
in its run. The roots of the blocks are the leaves of the next round, which
sees one row for 256, so a group of any size is never in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.llm.staging import staged

_WIDTH = 64
_RUN = 16
_BLOCK = _RUN * _RUN
#: monotonically_increasing_id keeps the partition above this bit and the row's number in it below.
_PARTITION_BIT = 33


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a row: per column its length in UTF-8 bytes, a colon and its value, or a dash for null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's position in its group, from 0, and the group's size; rows are never gathered by group.

    Rows are dealt out by ranges of group and order. Their number within a
    range comes from the sorted partition, that of the rows before from one
    count per range and group.
    """
    by = ["group", *order, F.col("tie")]
    tied = staged(rows.withColumn("tie", F.monotonically_increasing_id()), "leaves")
    ranged = staged(tied.repartitionByRange(*by).sortWithinPartitions(*by).drop("tie").withColumn("place", F.monotonically_increasing_id()), "ordered-leaves")
    ranged = ranged.withColumn("range", F.shiftright("place", _PARTITION_BIT))
    counts = ranged.groupBy(F.col("group").alias("of"), F.col("range").alias("in")).agg(F.count("*").alias("n"), F.min("place").alias("first"))
    group = Window.partitionBy("of")
    before = F.sum("n").over(group.orderBy("in")) - F.col("n")
    starts = staged(counts.select("of", "in", (before - F.col("first")).alias("shift"), F.sum("n").over(group).alias("size")), "leaf-places")
    return ranged.join(starts, F.col("group").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in"))).select(
        "group", (F.col("place") + F.col("shift")).alias("position"), "size", "node", "row")


def _parents(level: Column) -> Column:
    """Hash every run of a level into one node of the next."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (_RUN * _WIDTH)).cast("int"))
    return F.array_join(F.transform(runs, lambda run: F.sha2(F.substring(level, run * (_RUN * _WIDTH) + 1, F.lit(_RUN * _WIDTH)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per aligned block of nodes: its levels, its root, and the rows it stands for."""
    members = F.array_sort(F.collect_list(F.struct("position", "node", "row")))
    dealt = nodes.groupBy("group", F.floor(F.col("position") / _BLOCK).alias("block")).agg(F.first("size").alias("size"), members.alias("members"))
    lowest = dealt.withColumn("level", F.array_join(F.transform("members", lambda m: m["node"]), ""))
    upper = lowest.withColumn("upper", F.when(F.col("size") > 1, _parents(F.col("level"))))
    return upper.select(
        "group", "block", "size", "level", "upper", F.transform("members", lambda m: m["row"]).alias("rows"),
        F.when(F.col("size") == 1, F.col("level")).when(F.col("size") <= _RUN, F.col("upper")).otherwise(_parents(F.col("upper"))).alias("root"))


def _siblings(level: Column, at: Column) -> Column:
    """The rest of a node's run: what stands before and after it."""
    inside = at % _RUN
    return F.struct(
        F.substring(level, (at - inside) * _WIDTH + 1, inside * _WIDTH).alias("before"),
        F.substring(level, (at + 1) * _WIDTH + 1, (_RUN - 1 - inside) * _WIDTH).alias("after"))


def _proven(nodes: DataFrame, most: int, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of the nodes, with their siblings up to the root; ``top`` gives those of each group's last node.

    ``most`` is the size of the largest group.
    """
    blocks = staged(_blocks(nodes), "merkle-blocks")
    roots = blocks.select("group", F.col("block").alias("position"), F.ceil(F.col("size") / _BLOCK).alias("size"), F.col("root").alias("node"), F.struct("group", "block").alias("row"))
    above = _proven(roots, -(-most // _BLOCK), top) if most > _BLOCK else top(roots)
    above = above.select(F.col("row.group").alias("of"), F.col("row.block").alias("in"), F.col("proof").alias("above"), "subroot", "total")
    at = F.col("at")
    own = F.when(F.col("size") == 1, F.array()).when(F.col("size") <= _RUN, F.array(_siblings(F.col("level"), at))).otherwise(
        F.array(_siblings(F.col("level"), at), _siblings(F.col("upper"), F.floor(at / _RUN).cast("int"))))
    joined = blocks.join(above, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")))
    return joined.select("*", F.posexplode("rows").alias("at", "row")).select("row", F.concat(own, "above").alias("proof"), "subroot", "total")


def with_proofs(rows: DataFrame, leaf: str, group: str, key: str, into: str = "merkle") -> DataFrame:
    """Add to every row a struct ``into``: subroot (of its group), root, and proof.

    ``leaf`` names the column with the rows' digests, ``group`` and ``key``
    those that order them. proof lists, from the leaf upwards, the nodes that
    stand before and after in the run; ``implied_root`` folds it. All columns
    go through the shuffles, so select what is needed first. Null is a group of
    its own and comes first, as do null keys; rows with one key are ordered by
    digest. A group of one row has its leaf as subroot, and a single group's
    subroot is the root. An empty table gives no rows.
    """
    nodes = _numbered(rows.select(F.col(f"`{group}`").alias("group"), F.col(f"`{key}`").alias("key"), F.col(f"`{leaf}`").alias("node"), F.struct(*(f"`{c}`" for c in rows.columns)).alias("row")), ["key", "node"])
    most = nodes.agg(F.max("size")).first()[0] or 0
    none = F.array().cast("array<struct<before: string, after: string>>").alias("proof")

    def across_groups(subroots: DataFrame) -> DataFrame:
        single = subroots.select(F.lit(0).alias("group"), F.col("group").alias("key"), "node", F.struct("row", "node").alias("row"))
        ordered = _numbered(single, ["key"])
        whole = _proven(ordered, subroots.count(), lambda last: last.select("row", none, F.lit(None).cast("string").alias("subroot"), F.col("node").alias("total")))
        return whole.select("row.row", "proof", F.col("row.node").alias("subroot"), "total")

    made = F.struct("subroot", F.col("total").alias("root"), "proof").alias(into)
    return _proven(nodes, most, across_groups).select("row.*", made)


def implied_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to; it is the dataset's only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def sibling_digests(proof: Column) -> Column:
    """All nodes of a proof as one text, from the leaf's run to the root's, left to right."""
    return F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), "")


def verification(rows: DataFrame, leaf: str, delivered: str, group: str, key: str) -> DataFrame:
    """Hold the digests of rows as ``delivered`` against the manifest of their original digests.

    Returns ``key``, leaf, subroot, root, proof_sha256 (of all siblings),
    folded_root (which the delivered digest leads to) and verified.
    """
    proof = F.col("merkle.proof")
    digests = rows.select(F.col(f"`{key}`").alias(key), F.col(f"`{group}`").alias("of group"), F.col(f"`{leaf}`").alias("leaf"), F.col(f"`{delivered}`").alias("delivered digest"))
    return (
        with_proofs(digests, "leaf", "of group", key)
        .select(f"`{key}`", "leaf", "merkle.subroot", "merkle.root", F.sha2(sibling_digests(proof), 256).alias("proof_sha256"),
                implied_root(F.col("delivered digest"), proof).alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root")))
