"""A Merkle manifest of a table: one root digest, and a proof for every row.

Each row becomes a leaf, the SHA-256 of its columns.  The rows of a group (a
language, for example) form a tree in order of their ids; the groups' roots, in
order of the group, form another tree, whose top is the root of the table.  Who
knows the root can check any single row with its proof, without the other rows.

A leaf's place in its tree is the number of smaller ids in its group.  No group
is sorted for that:

1. The ids of a group are a bitmap, kept as its non-empty words of 64 bits.
2. A directory holds the number of ids before each word.  It is added up level
   by level, in steps of ``DIRECTORY_BITS``, so no window sees more rows than that.
3. A leaf's place is the count before its word plus the bits below its own.

Leaves then meet by place in arrays of ``SLOTS`` at most.  Each array is reduced
to one node by expressions, which leaves a thousandth of the nodes for the next turn.

Ids are integers.  A null id counts as one more id, below all others, and a null
group as one more group, before all others.  Rows that share group and id stand
for one leaf, the smallest of theirs, so equal copies are all proven and a row
that differs from it is not.  An empty table has an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwise.session import written

WORD_BITS = 6  # 64 ids a word
DIRECTORY_BITS = 14  # words, then groups of words, that are counted together
SLOTS = 1024  # nodes that are reduced together, at most
_BEFORE_ALL_IDS = -(2**57) - 1  # the word of the null id


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the columns in order, each as ``-`` for null or as its length in
    bytes, a colon and its text, so that no two rows give the same input."""
    def field(name: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(name) for name in columns]), 256)


def _tree_key(group: str) -> Column:
    """A text that is never null and sorts as the group does, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("-"))


def leaves(rows: DataFrame, id: str, group: str, columns: list[str]) -> DataFrame:
    """``tree``, ``id`` and ``leaf`` of every row."""
    return rows.select(_tree_key(group).alias("tree"), F.col(f"`{id}`").cast("long").alias("id"), row_digest(columns).alias("leaf"))


def _word(id: str) -> Column:
    return F.coalesce(F.shiftright(id, WORD_BITS), F.lit(_BEFORE_ALL_IDS))


def _bit(id: str) -> Column:
    return F.coalesce(F.col(id).bitwiseAND(2**WORD_BITS - 1), F.lit(0)).cast("int")


def rank_directory(ids: DataFrame) -> DataFrame:
    """Per tree, the non-empty words of its id bitmap: ``word``, ``bits`` and
    ``before``, the number of ids in earlier words."""
    one = F.call_function("shiftleft", F.lit(1).cast("long"), _bit("id"))
    words = written(ids.groupBy("tree", _word("id").alias("word")).agg(F.bit_or(one).alias("bits")), "id-bitmaps")
    lowest, highest = words.agg(F.min("word"), F.max("word")).first()
    span = 0 if lowest is None else highest - lowest
    shifts = [0]
    while span >> shifts[-1]:
        shifts.append(shifts[-1] + DIRECTORY_BITS)

    above = F.shiftright("entry", DIRECTORY_BITS)
    levels = [words.select("tree", (F.col("word") - F.lit(lowest)).alias("entry"), F.bit_count("bits").cast("long").alias("n"))]
    for _ in shifts[1:]:
        levels.append(levels[-1].groupBy("tree", above.alias("entry")).agg(F.sum("n").alias("n")))
    before = levels.pop().select("tree", "entry", F.lit(0).cast("long").alias("before"))  # one entry a tree
    earlier = Window.partitionBy("tree", "above").orderBy("entry").rowsBetween(Window.unboundedPreceding, -1)
    while levels:
        upper = before.select("tree", F.col("entry").alias("above"), F.col("before").alias("so_far"))
        own = levels.pop().withColumn("above", above).withColumn("own", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        before = own.join(upper, ["tree", "above"]).select("tree", "entry", (F.col("so_far") + F.col("own")).alias("before"))
    return words.join(before.select("tree", (F.col("entry") + F.lit(lowest)).alias("word"), "before"), ["tree", "word"])


def slots(leaf_rows: DataFrame) -> DataFrame:
    """One row per tree and id: its ``slot``, the number of smaller ids, and its leaf."""
    single = written(leaf_rows.groupBy("tree", "id").agg(F.min("leaf").alias("digest")), "leaves")
    below = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), _bit("id")))
    placed = single.withColumn("word", _word("id")).join(rank_directory(single), ["tree", "word"])
    return placed.select("tree", "id", "digest", (F.col("before") + F.bit_count(F.col("bits").bitwiseAND(below))).alias("slot"))


def _parents(nodes: Column, fanout: int) -> Column:
    runs = F.sequence(F.lit(1), F.size(nodes), F.lit(fanout))
    return F.transform(runs, lambda at: F.sha2(F.array_join(F.slice(nodes, at, fanout), ""), 256))


def _siblings(levels: Column, height: Column, at: Column, fanout: int, most: int) -> Column:
    """For each level, the digests before and after the one above place ``at`` in its run."""
    sizes = F.array(*[F.lit(fanout**level) for level in range(most)])

    def beside(nodes: Column, level: Column) -> Column:
        place = F.floor(at / F.element_at(sizes, level + 1)).cast("int")
        first = place - place % fanout
        return F.struct(
            F.array_join(F.slice(nodes, first + 1, place - first), "").alias("before"),
            F.array_join(F.slice(nodes, place + 2, fanout - 1 - place + first), "").alias("after"),
        )

    return F.transform(F.slice(levels, F.lit(1), height), beside)


def _levels_together(fanout: int) -> int:
    return next(k for k in range(1, 64) if fanout ** (k + 1) > SLOTS)


def reduce_trees(nodes: DataFrame, fanout: int) -> tuple[DataFrame, list[DataFrame]]:
    """The top of every tree (``tree``, ``digest``), and the levels below it in arrays.

    While several nodes remain, every ``fanout`` consecutive ones, or those left
    at the end, become the SHA-256 of their digests.
    """
    most = _levels_together(fanout)
    powers = F.array(*[F.lit(fanout**k) for k in range(63) if fanout**k < 2**62])
    height = F.size(F.filter(powers, lambda p: p < F.col("n")))
    heights = nodes.groupBy("tree").agg(F.count("*").alias("n")).select("tree", height.alias("height"))
    tallest = heights.agg(F.max("height")).first()[0] or 0
    steps = F.sequence(F.lit(1), F.lit(most))
    turns = []
    for done in range(0, max(tallest, 1), most):
        arrays = nodes.groupBy("tree", F.floor(F.col("slot") / fanout**most).alias("chunk")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("slot", "digest"))), lambda s: s["digest"]).alias("nodes")
        )
        left = F.greatest(F.lit(0), F.least(F.lit(most), F.col("height") - done)).alias("height")
        arrays = arrays.join(heights, "tree").select("tree", "chunk", "nodes", left)
        levels = F.aggregate(
            F.slice(steps, F.lit(1), F.col("height")), F.array("nodes"),
            lambda so_far, _: F.concat(so_far, F.array(_parents(F.element_at(so_far, -1), fanout))),
        )
        turns.append(written(arrays.select("tree", "chunk", "height", levels.alias("levels")), "tree-levels"))
        nodes = turns[-1].select("tree", F.col("chunk").alias("slot"), F.element_at(F.element_at("levels", -1), 1).alias("digest"))
    return nodes.select("tree", "digest"), turns


def sibling_paths(turns: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """For every ``tree`` and ``slot``, the ``path`` of siblings from the node upwards.

    ``tops`` has a row per tree: the path that goes on above its top, and other
    columns that all nodes of the tree get.  Both are handed down from array to array.
    """
    most = _levels_together(fanout)
    paths = tops.withColumn("slot", F.lit(0).cast("long"))
    handed = [c for c in tops.columns if c not in ("tree", "path")]
    for chunks in reversed(turns):
        chunks = chunks.join(paths.withColumnRenamed("slot", "chunk"), ["tree", "chunk"])
        places = F.sequence(F.lit(0), F.size(F.col("levels")[0]) - 1)
        inner = F.transform(places, lambda at: F.struct(at.alias("at"), _siblings(F.col("levels"), F.col("height"), at, fanout, most).alias("path")))
        paths = chunks.select("tree", "chunk", "path", *handed, F.explode(inner).alias("own")).select(
            "tree", (F.col("chunk") * fanout**most + F.col("own.at")).alias("slot"), F.concat("own.path", "path").alias("path"), *handed
        )
    return paths


def build_manifest(rows: DataFrame, id: str, group: str, columns: list[str], fanout: int = 2) -> DataFrame:
    """One row per group and id: ``tree`` (the group's key), ``id``, ``leaf``, ``slot``,
    ``subroot``, ``root`` and ``path``, the sibling digests before and after the node
    on each level from the leaf to the root.

    The numbering of the groups is one sort of one row per group.
    """
    placed = written(slots(leaves(rows, id, group, columns)), "leaf-slots")
    subroots, levels = reduce_trees(placed.select("tree", "slot", "digest"), fanout)
    place = (F.row_number().over(Window.orderBy("tree")) - 1).cast("long")
    subroots = written(subroots.select(F.lit("all").alias("whole"), "tree", "digest", place.alias("slot")), "subroots")
    root, upper_levels = reduce_trees(subroots.select(F.col("whole").alias("tree"), "slot", "digest"), fanout)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    upper = sibling_paths(upper_levels, root.select("tree", nothing.alias("path"), F.col("digest").alias("root")), fanout)
    ends = subroots.join(upper.withColumnRenamed("tree", "whole"), ["whole", "slot"])
    paths = sibling_paths(levels, ends.select("tree", "path", F.col("digest").alias("subroot"), "root"), fanout)
    return placed.join(paths, ["tree", "slot"]).select("tree", "id", F.col("digest").alias("leaf"), "slot", "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the path of its siblings."""
    return F.aggregate(path, leaf, lambda digest, run: F.sha2(F.concat(run["before"], digest, run["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def verify_rows(rows: DataFrame, manifest: DataFrame, id: str, group: str, columns: list[str]) -> DataFrame:
    """Rows of a later copy of the table against its manifest.

    Per row: ``id``, the manifest's ``leaf``, ``subroot``, ``root`` and ``proof``, the
    ``folded_root`` that follows from the row as it is now, and ``verified``, whether
    that is the root.  A row whose group and id the manifest lacks has nulls and is
    not verified.
    """
    now = leaves(rows, id, group, columns).withColumnRenamed("leaf", "leaf_now")
    known = manifest.withColumnRenamed("id", "known_id").withColumnRenamed("tree", "known_tree")
    joined = now.join(known, (F.col("tree") == F.col("known_tree")) & F.col("id").eqNullSafe(F.col("known_id")), "left")
    out = joined.select(
        "id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof"),
        F.when(F.col("path").isNotNull(), fold(F.col("leaf_now"), F.col("path"))).alias("folded_root"),
    )
    return out.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
