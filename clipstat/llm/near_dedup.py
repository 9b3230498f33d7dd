"""Near duplicates by SetSketch registers.

A text is its set of word shingles.  Its sketch holds the minima of many exponentially
distributed hashes on a logarithmic scale, truncated to 16 bits.  Equal bands of registers
make two sets candidates; a joint likelihood of the registers and the set sizes rules out
clear misses; the full sets decide.

Sets are compared with one leader of each bucket rather than with each other.  Where a bucket
still holds several groups after that, what lies outside the largest one is compared with the
rest in blocks, so that no link between groups is lost and no pairs are written out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstat.llm.batches import short_batches
from clipstat.llm.components import connected_components
from clipstat.operators.maintain import stage

#: Two sets with a similarity of 0.8 share no band with a probability of (1 - 0.8^6)^40 < 1e-5.
BANDS, ROWS = 40, 6
REGISTERS = BANDS * ROWS
BASE, RATE = 1.02, 20.0

_draw = np.random.default_rng(20)
_FACTORS = _draw.integers(0, 1 << 31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _draw.integers(0, 1 << 32, REGISTERS, np.uint32)


class _WordHashes(dict):
    """64-bit hashes of words, remembered within a task's process."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles, A-Z lower-cased, words between ASCII
    white space.  A text of fewer words is one shingle; one without words has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = (total ^ codes[k:len(words) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set that is not empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 2048):
        least = np.minimum(least, (values[start:start + 2048, None] * _FACTORS + _OFFSETS).min(0))
    exponential = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def _above(x: np.ndarray) -> np.ndarray:
    """Probability that one register exceeds the other, from the share of elements that can make it so."""
    return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)


def may_reach(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, similarity: float,
              doubt: float = 18.0) -> np.ndarray:
    """False for pairs whose registers speak clearly against ``similarity``.

    Rows of ``first`` and ``second`` are sketches, ``sizes`` the two set sizes.  The likelihood of
    the counts of larger, smaller and equal registers is taken over a grid of similarities; a pair
    goes if the best one is below ``similarity`` and more likely by ``doubt`` in the logarithm
    (18: six standard errors).
    """
    u = (sizes[:, :1] / sizes.sum(1, keepdims=True)).astype(float)
    grid = np.append(np.linspace(0, 1, 50, endpoint=False), similarity)[None, :]
    more, less = _above(u - (1 - u) * grid), _above((1 - u) - u * grid)
    up, down = (first > second).sum(1)[:, None], (first < second).sum(1)[:, None]
    value = up * np.log(more) + down * np.log(less) \
        + (REGISTERS - up - down) * np.log(np.clip(1 - more - less, 1e-9, 1))
    enough = np.where(grid >= similarity, value, -np.inf).max(1)
    return value.max(1) - enough <= doubt


def _sketches(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``row``, ``id``, ``digest`` of the text, ``n`` shingles, ``set_key`` and ``sketch`` per row."""

    @F.pandas_udf("n long, set_key binary, sketch binary")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            found = shingle_set(text, size)
            out.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), registers(found).tobytes())
                       if len(found) else (0, None, None))
        return pd.DataFrame(out, columns=["n", "set_key", "sketch"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.xxhash64(text_col).alias("digest"), sketched(F.col(text_col)).alias("s"))
    with short_batches(docs.sparkSession):
        return stage(rows.select("row", "id", "digest", "s.*"), "sketches")


def _links(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are at least ``percent`` similar."""

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, text_a: pd.Series, text_b: pd.Series, sketch_a: pd.Series, sketch_b: pd.Series,
               n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        first, second = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, REGISTERS) for x in (sketch_a, sketch_b))
        good = may_reach(first, second, np.column_stack([n_a, n_b]), percent / 100)
        leader, own = None, None
        for i in np.flatnonzero(good):
            if a[i] != leader:
                leader, own = a[i], shingle_set(text_a[i], size)
            other = shingle_set(text_b[i], size)
            both = len(np.intersect1d(own, other, assume_unique=True))
            good[i] = 100 * both >= percent * (len(own) + len(other) - both)
        return pd.Series(good)

    side = lambda x: texts.select(*[F.col(c).alias(f"{c}_{x}" if c != "node" else x) for c in texts.columns])
    joined = pairs.join(side("b"), "b").join(side("a"), "a")
    return joined.where(linked("a", "text_a", "text_b", "sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b")


def _row_key(row_id: Column | str, digest: Column | str) -> Column:
    """Id and text digest of a row as one value that is equal also where the id is null."""
    row_id, digest = (F.col(c) if isinstance(c, str) else c for c in (row_id, digest))
    return F.struct(row_id.isNull().alias("absent"), row_id.alias("id"), digest.alias("digest")).alias("key")


def _groups(docs: DataFrame, sketches: DataFrame, sets: DataFrame, id_col: str, text_col: str,
            size: int, percent: int) -> DataFrame:
    """Components (``node``, ``root``) of the distinct sets."""
    sketched = sketches.join(sets.select(F.col("node").alias("row")), "row", "left_semi")
    width = 2 * ROWS
    bands = sketched.select(F.col("row").alias("node"), "n", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.substring("sketch", 1 + k * width, width)) for k in range(BANDS)])).alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stage(bands.join(shared.select("bucket"), "bucket"), "band_members")

    wanted = sketches.join(members.select(F.col("node").alias("row")).distinct(), "row") \
        .select(_row_key("id", "digest"), F.col("row").alias("node"), "n", "sketch")
    source = docs.select(_row_key(id_col, F.xxhash64(text_col)), F.col(text_col).alias("text"))
    # Rows that repeat an id with its text are one set: one text is enough.
    texts = stage(source.join(wanted, "key").dropDuplicates(["key"]).select("node", "n", "sketch", "text"), "candidate_texts")

    leaders = members.groupBy("bucket").agg(F.min(F.struct("node", "n")).alias("first"))
    pairs = members.join(leaders, "bucket").select(
        F.col("first.node").alias("a"), F.col("node").alias("b"), F.col("first.n").alias("n_a"), F.col("n").alias("n_b"))
    pairs = pairs.where(f"a < b and 100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)").select("a", "b").distinct()
    with short_batches(docs.sparkSession):
        links = stage(_links(pairs, texts, size, percent), "leader_links")
    roots = connected_components(links)

    rest = _unsettled(members, roots)
    more = stage(_rest_links(rest, texts, size, percent), "other_links")
    if not more.head(1):
        return roots
    return connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))


def _unsettled(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``node``, ``root`` and ``area`` of the members of buckets that still hold several groups.

    Areas join buckets with common members.  An area of two nodes is settled: one was the other's leader.
    """
    rooted = members.select("bucket", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                         F.min("node").alias("first")).where("low < high")
    open_members = stage(rooted.join(split.select("bucket", "first"), "bucket"), "split_buckets")
    areas = connected_components(open_members.select(F.col("first").alias("a"), F.col("node").alias("b")))
    large = areas.groupBy("root").agg(F.count(F.lit(1)).alias("size")).where("size > 2")
    areas = areas.join(large, "root").select("node", F.col("root").alias("area"))
    return open_members.select("node", "root").distinct().join(areas, "node")


#: Sets and shingles on one side of a block.
BLOCK_SETS, BLOCK_SHINGLES = 2_000, 1_500_000


def _rest_links(rest: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between different groups of one area.

    Everything outside an area's largest group is compared with the whole area in blocks of bounded
    size; only links leave a block, never pairs.
    """
    rest = stage(rest.join(texts.select("node", "n", "text"), "node").dropDuplicates(["node"]), "unsettled_texts")
    sizes = rest.groupBy("area", "root").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("shingles"))
    blocks = lambda sets, shingles: F.ceil(F.greatest(sets / BLOCK_SETS, shingles / BLOCK_SHINGLES))
    numbers = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    areas = sizes.groupBy("area").agg(F.max(F.struct("sets", "shingles", "root")).alias("main"),
                                      F.sum("sets").alias("sets"), F.sum("shingles").alias("shingles"))
    areas = areas.select("area", F.col("main.root").alias("main"), blocks(F.col("sets"), F.col("shingles")).alias("columns"),
                         blocks(F.col("sets") - F.col("main.sets"), F.col("shingles") - F.col("main.shingles")).alias("rows"))
    placed = rest.join(areas, "area").withColumn("code", F.xxhash64("node"))
    one = placed.select("area", "node", "root", "text", F.lit(False).alias("outside"), F.pmod("code", "columns").alias("column"),
                        numbers("rows").alias("line"))
    other = placed.where("root != main").select(
        "area", "node", "root", "text", F.lit(True).alias("outside"),
        numbers("columns").alias("column"), F.pmod("code", "rows").alias("line"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(x, size) for x in block["text"]]
        lengths, outside = np.array([len(x) for x in sets]), block["outside"].to_numpy()
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.append(0, np.cumsum(lengths))
        inner = np.flatnonzero(~outside)
        if not len(inner):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        own = np.concatenate([codes[starts[i]:starts[i + 1]] for i in inner])
        first = np.append(0, np.cumsum(lengths[inner]))[:-1]
        node, root = block["node"].to_numpy(), block["root"].to_numpy()
        present, out = np.zeros(codes.max() + 1, bool), []
        for i in np.flatnonzero(outside):
            mine = codes[starts[i]:starts[i + 1]]
            present[mine] = True
            both = np.add.reduceat(present[own], first, dtype=np.int64)
            present[mine] = False
            linked = (100 * both >= percent * (lengths[inner] + lengths[i] - both)) & (root[inner] != root[i])
            for group in np.unique(root[inner][linked]):  # one link to each group joins it
                out.append((node[i], node[inner][linked & (root[inner] == group)][0]))
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    # Dealt anew, as rows that lie by area would all be compared in one task.
    return (one.unionByName(other).repartition("area", "column", "line").groupBy("area", "column", "line")
            .applyInPandas(compare, "a long, b long"))


def _marked(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """``id``, ``digest``, ``n``, ``component_id`` and ``kept`` per row."""
    sketches = _sketches(docs, id_col, text_col, size)
    least = F.min(F.struct(F.col("id").isNull().alias("absent"), "id", "row")).alias("least")
    sets = stage(sketches.where("n > 0").groupBy("set_key").agg(F.min("row").alias("node"), least), "shingle_sets")
    roots = _groups(docs, sketches, sets, id_col, text_col, size, percent)
    placed = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = placed.groupBy("root").agg(F.min("least").alias("first"))
    by_set = placed.join(first, "root").select("set_key", "first")
    return sketches.join(by_set, "set_key", "left").select(
        "id", "digest", "n", F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (F.col("first").isNull() | (F.col("first.row") == F.col("row"))).alias("kept"))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                     percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id linked to the row over any number of
    links) and ``kept`` for every row.

    Two texts are linked when their shingle sets are at least ``percent`` per cent similar
    (80 or more).  Null, empty and blank texts have no shingles and are linked with nothing.  One row
    of each group is kept, also among rows that repeat an id; null ids count as the largest.
    """
    return _marked(docs, id_col, text_col, shingle_words, percent).select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id", "kept")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                     percent: int = 80) -> DataFrame:
    """The input rows with one row left of each group of near copies.  Texts without words stay, repeated rows
    included."""
    kept = _marked(docs, id_col, text_col, shingle_words, percent).where("kept").select(
        _row_key("id", "digest"), (F.col("n") == 0).alias("wordless")).distinct()
    rows = docs.select(F.struct("*").alias("row"), _row_key(id_col, F.xxhash64(text_col))).join(kept, "key")
    return (rows.withColumn("own", F.when(F.col("wordless"), F.monotonically_increasing_id()))
            .dropDuplicates(["key", "own"]).select("row.*"))
