"""A trie of conversations: every beginning that conversations share, and what sharing it saves.

Conversations become sequences of turn digests and are sorted, equal ones once, in
ranges. Each range links its neighbours by the length of their common beginning and
joins them with union-find, the longest beginnings first: a merge of two components
creates the branching node where they part. So a range gets the forest of its
beginnings in one pass. Those that may reach into other ranges are contracted to
their own figures, which all add up, and are merged by the digest of the beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.tables import saved

DIGEST = 16              # bytes of a turn's digest
RANGE_ROWS = 50_000      # distinct conversations in a range, about
ID_BLOCK = 4_096         # conversation ids that are joined to one piece of text at first
NOTHING = hashlib.sha256().hexdigest()
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = ("part int, prefix binary, parent binary, depth long, conv_id long, parent_conv_id long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def _sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, key, sizes): the digests of a conversation's turns in a row, and their texts' bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", role.alias("role"), text.alias("text"))
    # The length keeps a role apart from the text after it.
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    told = (said.select("conv_id", F.row_number().over(order).alias("at"), digest.alias("digest"),
                        F.octet_length("text").cast("long").alias("bytes"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "digest", "bytes"))).alias("said")))
    ids = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
    return ids.join(told, "conv_id", "full").select(
        "conv_id", F.unhex(F.coalesce(F.array_join("said.digest", ""), F.lit(""))).alias("key"),
        F.coalesce("said.bytes", F.array().cast("array<long>")).alias("sizes"))


def _id_digests(sequences: DataFrame) -> DataFrame:
    """(same, ends): a digest of the ids of all equal conversations, in their order.

    Ids are joined in blocks first. The hash then runs over few rows, one after the
    other as it must, however many conversations are equal.
    """
    blocks = (sequences.groupBy("same", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
              .repartition("same").sortWithinPartitions("same", "block"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for same, ids in zip(batch.column("same").to_pylist(), batch.column("ids").to_pylist()):
                if same == current:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((current, state.hexdigest()))
                current, state = same, hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if state:
            yield _digest_rows([(current, state.hexdigest())])

    return blocks.select("same", "ids").mapInArrow(digest, "same binary, ends string")


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                       pa.array([r[1] for r in rows], pa.string())], ["same", "ends"])


def common_turns(one: bytes | None, other: bytes | None) -> int:
    """The number of turns that two keys have in common at their beginning; -1 if one is missing."""
    if one is None or other is None:
        return -1
    size = min(len(one), len(other)) // DIGEST
    a, b = (np.frombuffer(key, f"V{DIGEST}", size) for key in (one, other))
    differ = np.flatnonzero(a != b)
    return int(differ[0]) if len(differ) else size


def merge_neighbours(lengths: list[int], common: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Depth, parent and first sequence of the nodes where sequences end or part; the root has no parent (-1).

    ``lengths`` are those of sorted, different sequences, and ``common[i]`` is the length
    of what sequence ``i`` shares with the one before it. Node ``i`` is the end of sequence ``i``.
    """
    n = len(lengths)
    depth, parent, first = list(lengths), [-1] * n, list(range(n))
    component, top = list(range(n)), list(range(n))

    def find(i: int) -> int:
        while component[i] != i:
            component[i] = i = component[component[i]]
        return i

    def node_above(node: int, at: int) -> int:
        """The node at depth ``at`` over the component's top ``node``: that one itself or a new branch."""
        if depth[node] == at:
            return node
        parent[node] = len(depth)
        depth.append(at)
        parent.append(-1)
        first.append(first[node])
        return parent[node]

    for edge in sorted(range(1, n), key=lambda i: -common[i]):
        left, right = find(edge - 1), find(edge)
        branch = node_above(top[left], common[edge])
        parent[top[right]] = branch
        component[right], top[left] = left, branch
    node_above(top[find(0)], 0)
    return depth, parent, first


def _prefix_digests(key: bytes, shared: int) -> np.ndarray:
    """Digests of the first 0 to ``shared`` turns of a key."""
    state, found = hashlib.blake2b(digest_size=DIGEST), [None] * max(shared + 1, 1)
    for turns in range(shared + 1):
        found[turns] = state.digest()
        state.update(key[turns * DIGEST:(turns + 1) * DIGEST])
    return np.array(found, object)


def range_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The figures of all beginnings in one range of sorted sequences.

    A beginning that may go on in a neighbouring range has a ``prefix``, its digest, and
    only this range's part of its figures. So has ``parent``, for the beginning one turn shorter.
    """
    rows = rows.sort_values("key", ignore_index=True)
    keys, n = rows["key"].tolist(), len(rows)
    before, after = int(rows["shared_before"][0]), int(rows["shared_after"][0])
    lengths = [len(key) // DIGEST for key in keys]
    nodes = merge_neighbours(lengths, [before, *map(common_turns, keys, keys[1:])])
    depth, parent, first = (np.array(column) for column in nodes)
    above = np.where(parent >= 0, depth[parent], -1)

    # Bytes of the first turns of each sequence, all sequences in a row.
    offsets = np.cumsum(lengths) - lengths + np.arange(n)
    written = np.concatenate([np.r_[0, np.cumsum(sizes)] for sizes in rows["sizes"]]).astype(np.int64)

    def size(node: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Bytes of the turns of ``node`` from depth ``start`` on."""
        at = offsets[first[node]]
        return written[at + depth[node]] - written[at + np.clip(start - 1, 0, depth[node])]

    # The first sequence's beginnings that it shares with the range before it belong to that range.
    def begun(node: np.ndarray, start: np.ndarray) -> np.ndarray:
        return np.where(first[node] == 0, np.maximum(start, before + 1), start)

    every = np.arange(len(depth))
    chain, own_chain = size(every, above + 1), size(every, begun(every, above + 1))
    convs, smallest = np.zeros(len(depth), np.int64), np.full(len(depth), np.iinfo(np.int64).max)
    convs[:n], smallest[:n] = rows["n"], rows["smallest"]
    children, leaves, saved_below = (np.zeros(len(depth), np.int64) for _ in range(3))
    has_longer = np.bincount(parent[parent >= 0], minlength=len(depth)) > 0
    leaves[:n] = ~has_longer[:n]
    leaves[n - 1] = leaves[n - 1] and after < lengths[-1]
    for node in np.argsort(-depth, kind="stable").tolist():
        over = parent[node]
        if over >= 0:
            convs[over] += convs[node]
            smallest[over] = min(smallest[over], smallest[node])
            leaves[over] += leaves[node]
            children[over] += first[node] > 0 or depth[over] + 1 > before
            saved_below[over] += saved_below[node] + convs[node] * chain[node] - own_chain[node]

    # Between two nodes lies a beginning for every turn.
    node = np.repeat(every, depth - above)
    at = np.arange(len(node)) - np.repeat(np.cumsum(depth - above) - (depth - above), depth - above) + above[node] + 1
    ends_here = at == depth[node]
    on_way = np.zeros((2, len(depth)), bool)
    for way, leaf in zip(on_way, (0, n - 1)):
        while leaf >= 0:
            way[leaf] = True
            leaf = parent[leaf]
    digests = _prefix_digests(keys[0], before), _prefix_digests(keys[-1], after)

    def name(of: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The digest of a beginning that other ranges may hold too, else None."""
        found = np.full(len(of), None, object)
        for way, shared, known in zip(on_way, (before, after), digests):
            open_ = way[of] & (turns >= 0) & (turns <= shared)
            found[open_] = known[turns[open_]]
        return found

    over = np.where(at > above[node] + 1, node, parent[node])
    ends = np.full(len(depth), None, object)
    ends[:n] = rows["ends"]
    return pd.DataFrame({
        "part": rows["part"][0], "prefix": name(node, at), "parent": name(over, at - 1), "depth": at,
        "conv_id": smallest[node], "parent_conv_id": smallest[over],
        "n_convs": convs[node],
        "n_children": np.where(ends_here, children[node], (first[node] > 0) | (at + 1 > before)),
        "n_leaves": leaves[node],
        "saved_tokens": saved_below[node] + convs[node] * size(node, at) - size(node, begun(node, at)),
        "ends_sha256": np.where(ends_here, ends[node], None)})


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per different beginning of the conversations, from the empty one (``depth`` 0) on.

    ``turns`` has conv_id, turn, role and text; ``conversations`` has the conv_id of all
    conversations, also of those without turns. Turns go by ``turn``, then role, then text,
    nulls first; repeated rows are repeated turns, and a null role or text counts as empty.
    Rows without a conv_id are left out. Columns: ``conv_id``, the smallest of the ``n_convs``
    conversations that start this way; ``parent_conv_id``, that of the beginning one turn
    shorter (null for the empty one); ``n_children``, the beginnings one turn longer;
    ``n_leaves``, those from here on that none continues; ``saved_tokens``, the bytes of text
    that need not be read again if every beginning from here on is read once; and
    ``ends_sha256``, a digest of the ids of the conversations that end here. Without
    conversations there are no rows.
    """
    told = saved(_sequences(turns, conversations).withColumn("same", F.unhex(F.md5("key"))), "conversation-keys")
    distinct = saved(told.groupBy("same").agg(F.any_value("key").alias("key"), F.any_value("sizes").alias("sizes"),
                                              F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("smallest"))
                     .join(_id_digests(told), "same").drop("same"), "distinct-conversations")
    ranges = distinct.count() // RANGE_ROWS + 1
    ranged = saved(distinct.repartitionByRange(ranges, "key").withColumn("part", F.spark_partition_id()),
                   "conversation-ranges")

    @F.pandas_udf("int")
    def shared(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([common_turns(a, b) for a, b in zip(one, other)], dtype="int32")

    # One row per range, so this window stays small.
    by_part = Window.orderBy("part")
    borders = (ranged.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high"))
               .select("part", "low", "high", F.lag("high").over(by_part).alias("before"),
                       F.lead("low").over(by_part).alias("after"))
               .select("part", shared("before", "low").alias("shared_before"),
                       shared("high", "after").alias("shared_after")))
    nodes = saved(ranged.join(borders, "part").groupBy("part").applyInPandas(range_nodes, NODES), "trie-forests")

    whole = (nodes.where(F.col("prefix").isNotNull()).groupBy("prefix")
             .agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                  *(F.sum(c).alias(c) for c in FIGURES), F.max("ends_sha256").alias("ends_sha256")))
    smallest = whole.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("known"))
    # The empty beginning has very many children; their range spreads them.
    of_part = (nodes.where(F.col("prefix").isNotNull()).select("part", F.col("prefix").alias("parent")).distinct()
               .join(smallest, "parent"))
    inner = nodes.where(F.col("prefix").isNull())
    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES,
               F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")]
    return (whole.join(smallest, "parent", "left").withColumn("parent_conv_id", F.col("known")).select(*columns)
            .unionAll(inner.join(of_part, ["part", "parent"], "left")
                      .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("known", "parent_conv_id")))
                      .select(*columns)))
