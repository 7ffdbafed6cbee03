"""Documents whose sets of word n-grams are similar: a size-aware join.

Small sets list their subsets: two similar small sets share one of the size
that their similarity demands.  Large sets are dealt into more parts than two
similar sets can have differences, so these share a whole part; inverted lists
of parts bring them together.  Where small ends is decided by cost.

Sets on a common list form families.  Each set travels to its family once,
where all pairs are compared exactly, in tiles of bounded size, and only a
spanning tree of the links found leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import ceil, comb, floor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.rows import ROW_KEY, TEXTS_AT_ONCE, bitmap_of, flag_possible, in_files, keep_rows, stored, with_package, with_row_key
from starmart.operators.graph import connected_components

#: Sets up to this size may list subsets.
SMALL_MOST = 24
#: A list of parts costs this many times a subset: its sets must be compared.
LIST_COST = 4
#: Parts beyond the necessary ones, a few and a share of them, so that empty
#: parts hardly ever need a list.
SPARE = 3
SPARE_SHARE = 32
TILE = 1024
#: Sets of a list in one tile; a task holds the sketches of two tiles.
LIST_TILE = 8192
COLUMNS = 4096

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def list_keys(sums: np.ndarray) -> np.ndarray:
    """Keys of inverted lists, in 40 bits: they take less room than 64, and two
    lists that share a key by chance cost a comparison but lose no pair."""
    return mixed(sums) >> np.uint64(24)


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of a text.

    A-Z count as small letters and words end at ASCII white space.  A text
    with fewer words than ``width`` has one n-gram of all its words.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, "u8")
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))
    size = min(width, len(words))
    total = np.full(len(words) - size + 1, size, "u8")
    for i in range(size):
        total = total * MIX + hashes[i : len(words) - size + 1 + i]
    return np.unique(mixed(total))


class Similarity:
    """What a least Jaccard similarity says about the sizes of similar sets."""

    def __init__(self, least: Fraction):
        if not Fraction(1, 2) <= least < 1:
            raise ValueError("the least similarity must be 0.5 or more and below 1")
        self.least = least
        # A similar set is in the same size class or a neighbouring one.  Classes
        # are twice as wide as that needs, so half of all sets may meet one only.
        self.bounds = [1]
        while self.bounds[-1] < 1 << 40:
            self.bounds.append(floor(self.bounds[-1] / least**2) + 1)

    def overlap(self, a: int, b: int) -> int:
        """Members that sets of these sizes share at least."""
        return ceil(self.least * (a + b) / (1 + self.least))

    def subset_sizes(self, size: int) -> list[int]:
        """Sizes of the subsets that a set of ``size`` lists."""
        others = range(ceil(self.least * size), floor(size / self.least) + 1)
        return sorted({self.overlap(size, other) for other in others if self.overlap(size, other) <= min(size, other)})

    def classes(self, size: int) -> list[int]:
        """Classes of the larger set of any pair that a set of ``size`` is in."""
        own = int(np.searchsorted(self.bounds, size, "right")) - 1
        return [own, own + 1] if floor(size / self.least) >= self.bounds[own + 1] else [own]

    def parts(self, size_class: int) -> int:
        """Parts for pairs whose larger set is in this class."""
        needed = int(self.most_differences(2 * (self.bounds[size_class + 1] - 1))) + 1
        return needed + SPARE + needed // SPARE_SHARE

    def part_keys(self, members: np.ndarray) -> np.ndarray:
        """Keys of the parts of a set, for each class that it may meet.

        Of two sets with at most d differences, the first part that both have
        alike and not empty comes after at most d others in either set.  So a
        set lists its first d + 1 parts.  The rare set with fewer lists its
        empty parts too: two such sets may share nothing else.
        """
        keys = []
        size, high, spread = len(members), members >> np.uint64(32), mixed(members)
        for size_class in self.classes(size):
            count = self.parts(size_class)
            place = (high * np.uint64(count) >> np.uint64(32)).astype("i8")
            starts = np.flatnonzero(place[1:] != place[:-1]) + 1  # members are sorted, so parts are runs
            starts = np.concatenate([[0], starts])
            largest = min(floor(size / self.least), self.bounds[size_class + 1] - 1)
            listed = int(self.most_differences(size + largest)) + 1
            label = np.uint64(size_class << 32)
            sums = np.add.reduceat(spread, starts)[:listed]
            keys.append(list_keys(sums + (label + place[starts[:listed]].astype("u8")) * MIX))
            if len(starts) < listed:
                empty = np.setdiff1d(np.arange(count), place[starts]).astype("u8")
                keys.append(list_keys((label + empty) * MIX))
        return np.concatenate(keys)

    def sketch(self, members: np.ndarray) -> np.ndarray:
        """One byte for each of 2^n parts, the sum of its members' hashes.

        Sets with d differences have at most d different bytes, also after
        neighbouring bytes are added up to compare sketches of two lengths.
        """
        parts = 1 << max(0, len(members).bit_length() - 1)
        place = ((members >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype("i8")
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        sums = np.zeros(parts, "u1")
        sums[place[starts]] = np.add.reduceat(mixed(members), starts).astype("u1")
        return sums

    def most_differences(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """Members that two similar sets do not share, at most, given the sum
        of their sizes."""
        return sizes * (self.least.denominator - self.least.numerator) // (self.least.denominator + self.least.numerator)

    def subset_keys(self, members: np.ndarray) -> np.ndarray:
        """A key for each subset that a small set lists."""
        spread = mixed(members)
        return np.concatenate(
            [list_keys(spread[np.array(list(combinations(range(len(members)), size)))].sum(axis=1, dtype="u8") + np.uint64(size)) for size in self.subset_sizes(len(members))]
        )

    def boundary(self, sizes: dict[int, int]) -> int:
        """The size up to which listing subsets costs least, given how many
        sets there are of each small size."""

        def cost(bound: int) -> int:
            subsets = sum(n * comb(s, k) for s, n in sizes.items() if s <= bound for k in self.subset_sizes(s))
            return subsets + sum(n * LIST_COST * sum(map(self.parts, self.classes(s))) for s, n in sizes.items() if s >= self.least * (bound + 1))

        return min(range(SMALL_MOST + 1), key=cost)


def _longs(values: np.ndarray) -> np.ndarray:
    return values.view("i8")


def _lists(arrays: list[np.ndarray | None]) -> pa.Array:
    """An Arrow array of lists of 64-bit numbers."""
    lengths = [0 if x is None else len(x) for x in arrays]
    values = np.concatenate([x for x in arrays if x is not None] or [np.empty(0, "u8")])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(_longs(values)))


def describe(rows: DataFrame, width: int, similar: Similarity) -> DataFrame:
    """For each row its key, number of n-grams and ``node``, a hash of the set.

    ``sketch`` and ``parts`` (part keys) come once per task for each set, so
    copies cost little, and so does ``members``, a small set itself.
    """

    def work(batches):
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                sizes, nodes, sketches, keys, small = [], [], [], [], []
                for text in part.column(2).to_pylist():
                    members = shingles(text, width)
                    node = xxhash.xxh64_intdigest(members.tobytes())
                    fresh = len(members) > 0 and node not in seen
                    seen.add(node)
                    sizes.append(len(members))
                    nodes.append(node)
                    sketches.append(similar.sketch(members).tobytes() if fresh else None)
                    keys.append(similar.part_keys(members) if fresh else None)
                    small.append(members if fresh and len(members) <= SMALL_MOST else None)
                columns = [part.column(0), part.column(1), pa.array(sizes, pa.int64()), pa.array(_longs(np.array(nodes, "u8")))]
                columns += [pa.array(sketches, pa.binary()), _lists(keys), _lists(small)]
                yield pa.RecordBatch.from_arrays(columns, names=["row_file", "row_index", "n_shingles", "node", "sketch", "parts", "members"])

    return with_package(rows).mapInArrow(work, "row_file long, row_index long, n_shingles long, node long, sketch binary, parts array<long>, members array<long>")


def _subsets(similar: Similarity):
    def work(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                keys = [similar.subset_keys(np.array(x, "i8").view("u8")) for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), _lists(keys)], names=["node", "keys"])

    return work


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of the rows with equal first ``keys`` columns, from sorted rows."""
    held, key = [], None
    for batch in batches:
        columns = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)])
        cuts = [0, *(np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                now = tuple(columns[:, a])
                if held and now != key:
                    yield pa.Table.from_batches(held)
                    held = []
                key = now
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def likely_groups(sizes: np.ndarray, sketches: list[bytes], similar: Similarity) -> np.ndarray:
    """For each set of a list the first set that it may be linked to by a
    chain of pairs that their sketches do not rule out."""
    parts = min(map(len, sketches))
    bytes_ = np.stack([np.frombuffer(x, "u1").reshape(parts, -1).sum(axis=1, dtype="u1") for x in sketches])
    root = np.full(len(sizes), -1)
    for i in range(len(sizes)):
        if root[i] >= 0:
            continue
        root[i], ahead = i, [i]
        while ahead and len(rest := np.flatnonzero(root < 0)):
            one = ahead.pop()
            differ = (bytes_[rest] != bytes_[one]).sum(axis=1)
            near = rest[differ <= similar.most_differences(sizes[rest] + sizes[one])]
            root[near] = i
            ahead += near.tolist()
    return root


def _scan_lists(similar: Similarity):
    def work(batches):
        for group in _runs(batches, 3):
            nodes = group.column("node").to_numpy()
            root = likely_groups(group.column("size").to_numpy(), group.column("sketch").to_pylist(), similar)
            joined = np.flatnonzero(root != np.arange(len(root)))
            if len(joined):
                yield pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(nodes[root[joined]])], names=["node", "lead"])

    return work


def in_tiles(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with a run for each pair of the ``n_tiles`` tiles of a group.

    Nodes are dealt to tiles by hash, so any two of a group meet in some run.
    ``group``, ``low`` and ``high`` tell runs apart and come first.
    """
    dealt = rows.withColumn("tile", F.pmod(F.xxhash64("node"), "n_tiles"))
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tiles") - 1)).alias("other"))
    others = [c for c in rows.columns if c not in (group, "n_tiles")]
    dealt = dealt.select(group, F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", *others)
    return dealt.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high")


def family_edges(described: DataFrame, similar: Similarity) -> DataFrame:
    """(``node``, ``lead``) edges that connect all sets that may be similar."""
    counts = described.where("size(members) > 0").groupBy("n_shingles").count().collect()  # at most SMALL_MOST rows
    bound = similar.boundary({r[0]: r[1] for r in counts})
    large = described.where(F.col("n_shingles") >= ceil(similar.least * (bound + 1))).select("node", F.explode("parts").alias("key"))
    small = described.where((F.size("members") > 0) & (F.col("n_shingles") <= bound)).select("node", "members")
    small = with_package(small).mapInArrow(_subsets(similar), "node long, keys array<long>").select("node", F.explode("keys").alias("key"))

    # Most lists name one set.  A window finds the others in a single shuffle
    # and gives lists of the same sets the same key, so they are scanned once.
    same_key = Window.partitionBy("key")
    lists = large.union(small).withColumns({"low": F.min("node").over(same_key), "high": F.max("node").over(same_key)})
    lists = lists.withColumns({"n": F.count("node").over(same_key), "all": F.bit_xor(F.xxhash64("node")).over(same_key)})
    n_tiles = F.ceil(F.col("n") / LIST_TILE).alias("n_tiles")
    named = lists.where("low < high").select(F.xxhash64("low", "high", "n", "all").alias("key"), n_tiles, "node").distinct()
    sketches = described.where("sketch is not null").select("node", F.col("n_shingles").alias("size"), "sketch").dropDuplicates(["node"])
    return with_package(in_tiles(named.join(sketches, "node"), "key")).mapInArrow(_scan_lists(similar), "node long, lead long").distinct()


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each left and right set have in common."""
    values, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    often = np.bincount(column)[column] > 1
    _, column = np.unique(column[often], return_inverse=True)
    row = row[often]
    total = np.zeros((len(left), len(right)), "f4")
    for start in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        now = (column >= start) & (column < start + COLUMNS)
        dense = np.zeros((len(left) + len(right), min(COLUMNS, int(column.max()) + 1 - start)), "f4")
        dense[row[now], column[now] - start] = 1
        total += dense[: len(left)] @ dense[len(left) :].T
    return total


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first position that each position of a symmetric matrix reaches."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            ahead = np.zeros(len(linked), bool)
            ahead[i] = True
            while ahead.any():
                root[ahead] = i
                ahead = linked[ahead].any(axis=0) & (root < 0)
    return root


def compare(nodes: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, least: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Compare the sets at the ``left`` positions with those at the ``right``.

    Returns the smallest node that each node reaches by the links found,
    itself included, and its number of links.
    """
    common = np.rint(_overlaps([sets[i] for i in left], [sets[i] for i in right])).astype("i8")
    size = np.array([len(x) for x in sets])
    union = size[left][:, None] + size[right][None, :] - common
    near = common * least.denominator >= union * least.numerator
    linked = np.zeros((len(sets), len(sets)), bool)
    linked[np.ix_(left, right)] = near
    linked |= linked.T
    np.fill_diagonal(linked, False)
    root = _roots(linked)
    smallest = np.full(len(sets), np.iinfo("i8").max)
    np.minimum.at(smallest, root, nodes)
    return smallest[root], linked.sum(axis=1)


def _links(width: int, least: Fraction):
    def work(batches):
        for group in _runs(batches, 3):
            nodes = group.column("node").to_numpy()
            sets = [shingles(text, width) for text in group.column("text").to_pylist()]
            low, high, tile = (group.column(x).to_numpy() for x in ("low", "high", "tile"))
            lead, links = compare(nodes, sets, np.flatnonzero(tile == low), np.flatnonzero(tile == high), least)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(lead), pa.array(links)], names=["node", "lead", "links"])

    return work


def similar_documents(docs: DataFrame, width: int = 5, least: float | str = "0.8") -> DataFrame:
    """One row per document: its row key, ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links reach), ``links`` (the
    number of different sets that its set is linked to) and ``component``, a
    number that tells components apart.

    Documents link when the Jaccard similarity of their ``width``-word sets is
    ``least`` or more.  Null texts and texts without a word link with nothing.
    Equal sets are one node, told apart by 64-bit hashes.  Repeated rows share
    a component; a null ``doc_id`` names a component only if it holds no other.
    """
    similar = Similarity(Fraction(str(least)))
    rows = with_row_key(docs)
    text = F.coalesce("doc.text", F.lit(""))
    described = stored(describe(rows.select(*ROW_KEY, text.alias("text")), width, similar), "sets")
    ids = rows.select(*ROW_KEY, "doc.doc_id")

    edges = stored(family_edges(described, similar), "families")
    families = _components(edges)

    # One row stands for all copies of a set; its text alone is read again.
    members = described.select("node", *ROW_KEY).join(families, "node").groupBy("node", "family").agg(F.min(F.struct(*ROW_KEY)).alias("first"))
    members = stored(members.select("family", "node", "first.*"), "members")
    texts = flag_possible(rows.select(*ROW_KEY, text.alias("text")), bitmap_of(members, *ROW_KEY), *ROW_KEY).where("possible")
    texts = texts.join(members, ROW_KEY).select("family", "node", "text")

    # A family of n tiles has a task for each pair of tiles.
    tiles = members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("n_tiles"))
    dealt = in_tiles(texts.join(tiles, "family"), "family")
    linked = stored(with_package(dealt).mapInArrow(_links(width, similar.least), "node long, lead long, links long"), "links")

    groups = _components(linked.where("node <> lead").select("node", "lead"))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    placed = described.drop("sketch", "parts", "members").join(links, "node", "left").join(groups, "node", "left").join(ids, ROW_KEY)
    own = F.when(F.col("n_shingles") == 0, F.xxhash64(*ROW_KEY)).otherwise(F.coalesce("family", "node"))
    placed = stored(placed.withColumn("component", own), "components")
    smallest = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component_id = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("smallest"))
    return placed.join(smallest, "component", "left").select(
        *ROW_KEY, "doc_id", "n_shingles", component_id.alias("component_id"), F.coalesce("links", F.lit(0)).alias("links"), "component"
    )


def _components(edges: DataFrame) -> DataFrame:
    """(``node``, ``family``) for every node of (``node``, ``lead``) edges."""
    leads = edges.select(F.col("lead").alias("id"), F.col("lead").alias("value"))
    links = edges.select(F.col("node").alias("id"), F.col("lead").alias("value")).union(leads)
    return connected_components(links.select("id"), links).select(F.col("id").alias("node"), F.col("component").alias("family"))


def drop_similar(docs: DataFrame, width: int = 5, least: float | str = "0.8") -> DataFrame:
    """``docs`` with one document of each component, columns unchanged.

    The document with the smallest ``doc_id`` stays (null last), then the one
    stored first.  Documents without a word all stay.
    """
    docs = in_files(docs)
    found = similar_documents(docs, width, least)
    order = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *ROW_KEY)).alias("best")
    return keep_rows(docs, found.groupBy("component").agg(order).select("best.*"))
