"""Near-duplicate groups by the share of word shingles that two texts have in common.

Each text's set of shingles is hashed once.  The hashes fall into 128 bins and each bin keeps its least one
(one-permutation hashing); an empty bin borrows from the first filled bin in a random order of its own, so that
short texts compare as well as long ones.  Bins taken four at a time are the keys of 32 buckets.  A bucket gives a
star of candidates, from its first member to the others, never all pairs.  What the stars leave open is settled
afterwards: members of one bucket that still belong to different groups are compared by their outlines, and a bucket
that many share is first dealt into slices that meet two by two.  An outline is a bitmap of a set's hashes, so two
outlines never differ in more places than their sets do.  Only pairs that would join groups are looked into at first.
The last pass brings the full sets of members that still have a likely partner back to their buckets, looks into every
open pair there and gives only the links that join groups.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarml.llm.common import per_text, read, settled
from cellarml.llm.components import connected_components

BINS, ROWS = 128, 4
VALUE_BITS, BIN_BITS, SET_BYTES = 53, 7, 5
ODD = np.uint64(0x9E3779B97F4A7C15)
OUTLINE_BITS, OUTLINED = 11, 512  # an outline's 2,048 bits show sets of up to 512 hashes whole, larger ones in part
HOT_BUCKET = 4_000
HOT_VALUES = 16_000_000  # hashes in all sets of a bucket that one task holds

SIGNATURE = "struct<n:bigint,node:bigint,members:binary,outline:binary,keys:array<bigint>>"


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers one to one."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_values(texts: list, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, 53-bit hash) of each distinct shingle of each text, sorted.

    At most 2,047 texts at a time: number and hash share one 64-bit integer while they are sorted."""
    import xxhash

    words = [t.encode().lower().split() if t else [] for t in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, int(lengths.sum()))
    owner = np.repeat(np.arange(len(texts)), lengths)
    count = max(len(hashes) - shingle + 1, 0)
    rolled = hashes[:count].copy()
    for i in range(1, shingle):
        rolled = mixed(rolled) * ODD + hashes[i:count + i]
    whole = owner[:count] == owner[len(hashes) - count:]
    owners, values = [owner[:count][whole]], [rolled[whole]]
    ends = np.cumsum(lengths)
    for i in np.flatnonzero((lengths > 0) & (lengths < shingle)):  # the whole sequence of a shorter text
        one = hashes[ends[i] - lengths[i]:ends[i]]
        value = one[:1].copy()
        for nxt in one[1:]:
            value = mixed(value) * ODD + nxt
        owners.append(np.array([i]))
        values.append(value + np.uint64(lengths[i]))
    items = np.concatenate(owners).astype(np.uint64) << np.uint64(VALUE_BITS) | (
        mixed(np.concatenate(values)) >> np.uint64(64 - VALUE_BITS))
    items = np.unique(items)
    return (items >> np.uint64(VALUE_BITS)).astype(np.int64), items & np.uint64((1 << VALUE_BITS) - 1)


def borrowing_order() -> np.ndarray:
    """For each bin, all bins in the order in which it borrows from them when it is empty."""
    rng = np.random.default_rng(128)
    return np.argsort(rng.random((BINS, BINS)), axis=1)


def binned(owner: np.ndarray, values: np.ndarray, texts: int, order: np.ndarray) -> np.ndarray:
    """Least value of every bin of every text, empty bins filled by borrowing (texts without values: zeros)."""
    low = VALUE_BITS - BIN_BITS
    place = owner * BINS + (values >> np.uint64(low)).astype(np.int64)
    first = np.ones(len(place), bool)
    first[1:] = place[1:] != place[:-1]
    least = np.zeros(texts * BINS, np.uint64)
    filled = np.zeros(texts * BINS, bool)
    least[place[first]] = values[first]
    filled[place[first]] = True
    least, filled = least.reshape(texts, BINS), filled.reshape(texts, BINS)
    out = least.copy()
    row, empty = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for step in range(BINS):
        if not len(row):
            break
        lender = order[empty, step]
        lends = filled[row, lender]
        out[row[lends], empty[lends]] = least[row[lends], lender[lends]]
        row, empty = row[~lends], empty[~lends]
    return out


def levels(n: np.ndarray) -> np.ndarray:
    """How often the range of hashes that an outline shows is halved, so that it shows about 512 at most."""
    return np.ceil(np.log2(np.maximum(n, OUTLINED) / OUTLINED)).astype(np.int64)


def outlines(owner: np.ndarray, values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Bitmap of the values of each text, packed into bytes."""
    place = values >> (VALUE_BITS - OUTLINE_BITS - levels(n)[owner]).astype(np.uint64)
    shown = place < 1 << OUTLINE_BITS
    bits = np.zeros((len(n), 1 << OUTLINE_BITS), np.uint8)
    bits[owner[shown], place[shown].astype(np.int64)] = 1
    return np.packbits(bits, axis=1)


def may_be_similar(outline: np.ndarray, n: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether rows ``a`` and ``b`` of the outlines are close enough for similar sets.

    Always true of similar sets shown whole; where a part is shown, all but one in a million or so are let through.
    If one outline shows half the range of the other, its bits are joined two by two to compare that half."""
    level = levels(n)
    deep, flat = np.where(level[a] > level[b], a, b), np.where(level[a] > level[b], b, a)
    uneven = level[deep] != level[flat]
    apart = np.zeros(len(a), np.int64)
    apart[~uneven] = np.bitwise_count(outline[a[~uneven]] ^ outline[b[~uneven]]).sum(axis=1)
    if uneven.any():
        bits = np.unpackbits(outline[deep[uneven]], axis=1)
        half = np.packbits(bits[:, ::2] | bits[:, 1::2], axis=1)
        apart[uneven] = np.bitwise_count(half ^ outline[flat[uneven], :half.shape[1]]).sum(axis=1)
    allowed = (100 - percent) / (100 + percent) * (n[a] + n[b]) / 2.0 ** level[deep]
    return apart <= allowed + np.where(level[deep] > 0, 5 * np.sqrt(allowed), 0) + 1e-6


def _binary(flat: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Byte strings of the given lengths cut from ``flat``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(flat.tobytes())])


def signatures(shingle: int) -> Callable[[], Callable[[list], pa.Array]]:
    def make():
        order = borrowing_order()

        def run(texts: list) -> pa.Array:
            owner, values = shingle_values(texts, shingle)
            n = np.bincount(owner, minlength=len(texts))
            bins = binned(owner, values, len(texts), order)
            total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(values))])
            ends = np.cumsum(n)
            node = mixed(total[ends] - total[ends - n] + n.astype(np.uint64)).view(np.int64)
            keys = np.arange(BINS // ROWS, dtype=np.uint64) + np.zeros((len(texts), 1), np.uint64)
            for i in range(ROWS):
                keys = mixed(keys * ODD + bins[:, i::ROWS])
            some = n > 0
            members = (values >> np.uint64(VALUE_BITS - 8 * SET_BYTES)).astype("<u8").view(np.uint8)
            members = members.reshape(-1, 8)[:, :SET_BYTES]
            width = np.where(some, BINS // ROWS, 0)
            return pa.StructArray.from_arrays([
                pa.array(n, pa.int64()), pa.array(node, pa.int64(), mask=~some), _binary(members, n * SET_BYTES),
                _binary(outlines(owner, values, n), np.full(len(texts), (1 << OUTLINE_BITS) // 8)),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(width)]), pa.int32()),
                                         pa.array(keys[some].ravel().view(np.int64)))],
                ["n", "node", "members", "outline", "keys"])

        return run

    return make


def _rows_of(column: pa.Array) -> np.ndarray:
    """Outlines as rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, (1 << OUTLINE_BITS) // 8)


def outlines_fit(percent: int):
    @F.arrow_udf(T.BooleanType())
    def fit(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        rows = np.arange(len(a))
        return pa.array(may_be_similar(np.concatenate([_rows_of(a), _rows_of(b)]),
                                       np.concatenate([n_a.to_numpy(), n_b.to_numpy()]), rows, rows + len(a), percent))

    return fit


def common(x: bytes, y: bytes) -> int:
    """Number of values that two packed sets share."""

    def values(packed: bytes) -> np.ndarray:
        wide = np.zeros((len(packed) // SET_BYTES, 8), np.uint8)
        wide[:, :SET_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, SET_BYTES)
        return wide.view("<u8").ravel()

    both = np.concatenate([values(x), values(y)])
    both.sort(kind="stable")  # merges two sorted runs
    return int((both[1:] == both[:-1]).sum())


@F.arrow_udf(T.LongType())
def common_members(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(map(common, a.to_pylist(), b.to_pylist()), pa.int64())


def _comparable(a: Column, b: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def confirmed(pairs: DataFrame, nodes: DataFrame, prints: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are similar enough."""
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("row").alias(f"row_{side}"),
                                        F.col("n").alias(f"n_{side}"), F.col("outline").alias(f"outline_{side}")), side)
    likely = outlines_fit(percent)("outline_a", "outline_b", "n_a", "n_b")
    pairs = settled(pairs.where(_comparable(F.col("n_a"), F.col("n_b"), percent)).where(likely)
                    .select("a", "b", "row_a", "row_b", "n_a", "n_b"), "candidates")
    for side in "ab":
        pairs = pairs.join(prints.select(F.col("row").alias(f"row_{side}"), F.col("members").alias(f"members_{side}")),
                           f"row_{side}")
    common = common_members("members_a", "members_b")
    return pairs.withColumn("common", common).where(
        100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def split_hot(rows: DataFrame, hot: int) -> DataFrame:
    """Members (key, node, root) of buckets, those over ``hot`` members or with very large sets dealt into slices of
    about that size; ``rows`` has the sets' sizes ``n`` as well.

    Every two slices of such a bucket meet under a key of their own, so all its members still meet, in tasks of
    bounded size."""
    slices = F.ceil(F.greatest(F.count(F.lit(1)) / hot, F.sum("n") / HOT_VALUES)).alias("slices")
    rows = rows.join(rows.groupBy("key").agg(slices), "key").withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1), lambda i: i != F.col("slice"))
    met = rows.where("slices > 1").select("key", "node", "root", "slice", F.explode(others).alias("other"))
    return rows.where("slices = 1").select("key", "node", "root").union(met.select(
        F.xxhash64("key", F.least("slice", "other"), F.greatest("slice", "other")).alias("key"), "node", "root"))


def joining(parent: np.ndarray, a: np.ndarray, b: np.ndarray, linked=lambda i: True) -> np.ndarray:
    """Which of the pairs (a, b) join two parts, taken one after the other; ``parent`` is kept up to date.

    Only pairs for whose number ``linked`` is true join parts; pairs within a part are not asked about."""

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    joins = np.zeros(len(a), bool)
    for i in np.flatnonzero(parent[a] != parent[b]).tolist():
        x, y = top(a[i]), top(b[i])
        if x != y and linked(i):
            parent[max(x, y)] = min(x, y)
            joins[i] = True
    while (parent != parent[parent]).any():
        parent[:] = parent[parent]
    return joins


def _likely_pairs(keys, parent, n, outline, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of each bucket's members that belong to different parts and may be similar, in pieces of bounded size.

    ``parent`` may change between pieces."""
    at, step = np.arange(len(keys)), 1
    while len(at):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        a = at[parent[at] != parent[at + step]]
        small, large = np.minimum(n[a], n[a + step]), np.maximum(n[a], n[a + step])
        a = a[100 * small >= percent * large]
        for start in range(0, len(a), 1 << 14):
            some = a[start:start + (1 << 14)]
            some = some[may_be_similar(outline, n, some, some + step, percent)]
            yield some, some + step
        step += 1


def _parts(keys: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Each member's group within its bucket, named by one of its rows."""
    if not len(keys):
        return root
    first, number = np.unique(np.stack([keys, root]), axis=1, return_index=True, return_inverse=True)[1:]
    return first[number.ravel()]


def _pairs(node: np.ndarray, left: list, right: list) -> pa.RecordBatch:
    left, right = (node[np.concatenate([np.zeros(0, np.int64), *side])] for side in (left, right))
    return pa.record_batch([pa.array(np.minimum(left, right)), pa.array(np.maximum(left, right))], ["a", "b"])


def _joining_pairs(percent: int):
    """As many likely pairs as would join the groups of each bucket if all were similar."""
    def pairs(keys, node, root, n, outline) -> pa.RecordBatch:
        parent, left, right = _parts(keys, root), [], []
        for a, b in _likely_pairs(keys, parent, n, outline, percent):
            joins = joining(parent, a, b)
            left.append(a[joins])
            right.append(b[joins])
        return _pairs(node, left, right)

    return _by_bucket(pairs)


def _open_members(percent: int):
    """(key, node, root) of the members that have a likely partner in another group of their bucket."""
    def members(keys, node, root, n, outline) -> pa.RecordBatch:
        open_ = np.zeros(len(keys), bool)
        for a, b in _likely_pairs(keys, _parts(keys, root), n, outline, percent):
            open_[a] = open_[b] = True
        return pa.record_batch([pa.array(x[open_]) for x in (keys, node, root)], ["key", "node", "root"])

    return _by_bucket(members)


def _joining_links(percent: int):
    """Pairs whose full sets are similar enough, as many as join all groups of each bucket that such pairs join."""
    def links(keys, node, root, n, outline, sets) -> pa.RecordBatch:
        parent, left, right = _parts(keys, root), [], []
        for a, b in _likely_pairs(keys, parent, n, outline, percent):
            def linked(i: int) -> bool:
                x, y = a[i], b[i]
                shared = common(sets[x], sets[y])
                return 100 * shared >= percent * (n[x] + n[y] - shared)

            joins = joining(parent, a, b, linked)
            left.append(a[joins])
            right.append(b[joins])
        return _pairs(node, left, right)

    return _by_bucket(links)


def _by_bucket(work: Callable[..., pa.RecordBatch]):
    """Runs ``work`` on whole buckets; rows come in the order of their keys, with key, node, root, n, outline and, if
    needed, the full set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(i).to_numpy() for i in range(4)] + [_rows_of(batch.column(4))]
            new += [column.to_numpy(zero_copy_only=False) for column in batch.columns[5:]]
            kept = new if kept is None else [np.concatenate(x) for x in zip(kept, new)]
            done = int(np.searchsorted(kept[0], kept[0][-1]))  # the last bucket may go on in the next batch
            yield work(*[x[:done] for x in kept])
            kept = [x[done:] for x in kept]
        if kept is not None:
            yield work(*kept)

    return run


def similar_sets(nodes: DataFrame, prints: DataFrame, percent: int, hot: int) -> DataFrame:
    """(node, root) of all nodes that are linked with others."""
    buckets = nodes.select(F.explode("keys").alias("key"), "node", "n")
    centres = buckets.groupBy("key").agg(F.min(F.struct("node", "n")).alias("centre"), F.count(F.lit(1)).alias("size"))
    buckets = settled(buckets.join(centres.where("size > 1"), "key").select("key", "node", "n", "centre"), "buckets")
    stars = buckets.where((F.col("node") != F.col("centre.node")) & _comparable(F.col("n"), F.col("centre.n"), percent))
    links = settled(confirmed(stars.select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct(),
                              nodes, prints, percent), "links")

    def in_buckets(members: DataFrame, *columns: str) -> DataFrame:
        return members.select("key", "node", "root", "n", "outline", *columns).repartition("key").sortWithinPartitions(
            "key", F.xxhash64("node", F.lit(bool(columns))))

    def open_buckets() -> DataFrame:
        """Members of the buckets that still hold several groups."""
        rooted = buckets.select("key", "node", "n").join(connected_components(links), "node", "left").select(
            "key", "node", "n", F.coalesce("root", "node").alias("root"))
        several = rooted.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most"))
        rest = settled(rooted.join(several.where("least <> most"), "key", "left_semi"), "buckets")
        return in_buckets(split_hot(rest, hot).join(nodes.select("node", "n", "outline"), "node"))

    pairs = open_buckets().mapInArrow(_joining_pairs(percent), "a long, b long").distinct()
    links = settled(links.union(confirmed(pairs, nodes, prints, percent)), "links")
    members = settled(open_buckets().mapInArrow(_open_members(percent), "key long, node long, root long"), "open-members")
    sets = members.select("node").distinct().join(nodes.select("node", "n", "outline", "row"), "node").join(
        prints.select("row", "members"), "row")
    found = in_buckets(members.join(sets, "node"), "members").mapInArrow(_joining_links(percent), "a long, b long")
    return connected_components(links.union(found))


def similar_text_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text",
                        hot: int = HOT_BUCKET) -> DataFrame:
    """(key, n_shingles, component_id): the size of each row's set of shingles, and the smallest key reachable over
    links between sets that share at least ``percent`` (80 or more) per cent of their union.

    Words are runs of non-blank characters with A-Z lower-cased.  A text of fewer than ``shingle`` words is one
    shingle.  A row without words or text is linked with nothing.  One row per input row: equal sets are one node,
    however many rows have them, and rows that share a key stay apart.  Rows without a key get their group's
    smallest key, or null.  An empty table gives an empty table."""
    if not 80 <= percent <= 100:
        raise ValueError("percent must be 80 to 100")
    found = docs.select(F.col(key).alias("key"), per_text(signatures(shingle), SIGNATURE)(F.col(text)).alias("f"))
    prints = settled(found.select("key", F.monotonically_increasing_id().alias("row"), "f.*"), "shingles")
    nodes = settled(prints.where("node is not null").groupBy("node").agg(
        F.min("key").alias("first"), F.min("row").alias("row"), F.first("n").alias("n"), F.first("outline").alias("outline"),
        F.first("keys").alias("keys")), "nodes")
    roots = similar_sets(nodes, prints, percent, hot)
    rooted = nodes.select("node", "first").join(roots, "node", "left").select(
        "node", "first", F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("node", "component_id")
    return prints.select("key", "n", "node").join(named, "node", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many two-word shingles it has, its near-duplicate group, and whether it is the one to keep."""
    return similar_text_groups(read(spark, sf_dir, "documents"), shingle=2).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
