"""Approximate cosine nearest neighbours of vector columns at scale.

Some items, drawn evenly from all of them, are the centres of cells (about one for
every ``CELL`` items).  Every item joins the cells of its ``CELLS_EACH`` nearest
centres, and inside a cell all cosines are exact.  Two items meet if they share a
cell, which near ones almost always do.  As the centres are drawn from the items,
dense regions have more of them and cells stay about equal in size.  A pair that
meets in several cells is reported by one, and a final merge per item takes its best
``k``.

Of equal vectors only the ``k`` + 1 smallest ids take part, since no other copy can be
among the best ``k`` of any item; the other copies have the first ``k`` as neighbours.

A vector is shuffled ``CELLS_EACH`` times to its cells and twice to find its copies,
whatever the number of items.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstat.operators.select import asc, top_n_per_group

#: Items for each centre, and the cells that an item joins.
CELL, CELLS_EACH = 500, 6


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def unit_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """(id, v) with ``v`` the vector as doubles scaled to length 1; zero vectors dropped."""
    v = F.transform(vec_col, lambda x: x.cast("double"))
    norm = F.sqrt(_dot(v, v))
    out = df.select(F.col(id_col).alias("id"), v.alias("v"), norm.alias("n")).where(F.col("n") > 0)
    return out.select("id", F.transform("v", lambda x: x / F.col("n")).alias("v"))


def _vectors(col, n: int):
    """An Arrow list<double> column of ``n`` equal-length vectors as an (n, d) array."""
    import numpy as np
    import pyarrow as pa

    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    lengths = arr.value_lengths().to_numpy(zero_copy_only=False)
    if n and (lengths != lengths[0]).any():
        raise ValueError("vectors of different lengths cannot be compared by cosine")
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(n, -1) if n else flat.reshape(0, 0)


def _cell_rows(centres, each: int):
    """Per Arrow batch of items: every item once for each of its ``each`` nearest centres,
    with the list of all these cells."""
    import numpy as np
    import pyarrow as pa

    step = max(1, 4_000_000 // len(centres))

    def run(batches):
        for rb in (b.slice(a, step) for b in batches for a in range(0, b.num_rows, step)):
            n = rb.num_rows
            vecs = _vectors(rb.column("v"), n)
            cells = np.argpartition(-(vecs @ centres.T), each - 1, axis=1)[:, :each].astype(np.int32)
            rep = pa.array(np.repeat(np.arange(n), each))
            lists = pa.ListArray.from_arrays(np.arange(0, n * each + 1, each, dtype=np.int32), cells.reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [rb.column("id").take(rep), rb.column("v").take(rep), lists.take(rep), pa.array(cells.reshape(-1))],
                names=["id", "v", "cells", "cell"])

    return run


def _cell_top(k: int):
    """Per cell (an Arrow table of id, v, cells, cell): the best ``k`` others of every item,
    ties by smaller id, without the pairs that also meet in a cell of a smaller number.

    Such a pair is either reported there or has ``k`` better ones there.
    """
    import numpy as np
    import pyarrow as pa

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        n = table.num_rows
        take = min(k, n - 1)
        vecs = _vectors(table.column("v"), n)
        cells = table.column("cells").combine_chunks().flatten().to_numpy().reshape(n, -1)
        cell = table.column("cell")[0].as_py()
        unknown = np.isnan(vecs).any(axis=1)
        src, dst = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        step = max(1, 2_000_000 // n)
        for a in range(0, n if take else 0, step):
            sims = vecs[a:a + step] @ vecs.T
            if unknown.any():
                sims[:, unknown] = sims[unknown[a:a + step]] = -2.0
            rows = np.arange(len(sims))
            sims[rows, rows + a] = -np.inf
            # Equal cosines may differ in their last bits here, so all that are about as
            # high as the last one taken are put in order.
            least = np.partition(sims, n - take, axis=1)[:, n - take]
            i, j = np.nonzero(sims >= least[:, None] - 1e-12)
            order = np.lexsort((j, -np.round(sims[i, j], 12), i))
            i, j = i[order], j[order]
            best = np.arange(len(i)) - np.searchsorted(i, i) < take
            i, j = i[best] + a, j[best]
            before = np.where(cells[i] < cell, cells[i], -1)
            here = ~(before[:, :, None] == cells[j][:, None, :]).any(axis=(1, 2))
            src.append(i[here])
            dst.append(j[here])
        i, j = np.concatenate(src), np.concatenate(dst)
        return pa.table({"id": table.column("id").take(pa.array(i)), "nb": table.column("id").take(pa.array(j)),
                         "away": -np.sum(vecs[i] * vecs[j], axis=1)})

    return top


def _centres(items: DataFrame, dims: int, seed: int):
    """Vectors of some items, chosen by a hash of their ids: one for every ``CELL`` items, and
    fewer beyond some millions, so that finding the nearest stays cheap."""
    import numpy as np

    n = items.count()
    wanted = int(min(n / CELL, 4 * math.sqrt(n)))
    if wanted <= CELLS_EACH:
        return np.zeros((1, dims))
    drawn = items.where(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)) < wanted).select("v").collect()
    return np.unique(np.array([r["v"] for r in drawn], dtype=np.float64).reshape(-1, dims), axis=0) \
        if drawn else np.zeros((1, dims))


def approx_top_k(items: DataFrame, dims: int, k: int = 10, seed: int = 11) -> DataFrame:
    """Approximate top-``k`` cosine neighbours of every item.

    items  (id, v) unit vectors of length ``dims``
    Returns (id, nb, cosine, position) with exact cosines of the returned pairs,
    positions 1..k by cosine desc then neighbour id.
    """
    centres = _centres(items, dims, seed)
    firsts = top_n_per_group(items.select("id", "v"), ["v"], [asc("id")], k + 1, "copy")
    cells = firsts.select("id", "v").mapInArrow(_cell_rows(centres, min(CELLS_EACH, len(centres))),
                                                "id string, v array<double>, cells array<int>, cell int")
    pairs = cells.groupBy("cell").applyInArrow(_cell_top(k), "id string, nb string, away double")
    # Dealt by id first, so that the rows are sorted once, after the shuffle.
    best = top_n_per_group(pairs.repartition("id"), ["id"], [asc("away"), asc("nb")], k)
    # Copies beyond the first k + 1 of a vector.
    many = (firsts.groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.size("ids") > k))
    later = (items.join(many, "v").where(F.col("id") > F.col("ids")[k])
             .select("id", (-_dot(F.col("v"), F.col("v"))).alias("away"), F.posexplode(F.slice("ids", 1, k)).alias("p", "nb"))
             .select("id", "nb", "away", (F.col("p") + 1).alias("position")))
    return best.unionByName(later).select("id", "nb", (-F.col("away")).alias("cosine"), "position")
