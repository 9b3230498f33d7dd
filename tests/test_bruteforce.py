"""Jobs without a SQL statement, checked against brute force or held-out quality."""

from __future__ import annotations

import itertools
from pathlib import Path

import duckdb
import numpy as np
import pytest

from clipstat.operators.snapshots import latest_video_rows
from clipstat.plans import video_jobs
from clipstat.sources.tables import read_table


def _latest_titles(base):
    return duckdb.connect().execute(f"""
        SELECT channel_id, video_id, video_published, video_title FROM (
          SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY crawled_date DESC, video_title) rn
          FROM read_parquet('{base}/video_meta.parquet')) WHERE rn = 1
        ORDER BY channel_id, video_published NULLS LAST, video_id""").fetchall()


def _all_pairs_keep(rows, threshold=0.3):
    keep = set()
    for ch, grp in itertools.groupby(rows, key=lambda r: r[0]):
        g = list(grp)
        sets = [set((t or "").upper().split()) for *_, t in g]
        for i in range(len(g)):
            for j in range(i + 1, len(g)):
                union = len(sets[i] | sets[j])
                jac = 0.0 if union == 0 else len(sets[i] & sets[j]) / union
                if jac < threshold:
                    keep.add((ch, g[i][1]))
                    break
    return keep


def test_near_duplicate_titles_equals_all_pairs(spark, sf_mid):
    got = {(r[0], r[1]) for r in video_jobs.near_duplicate_titles(spark, sf_mid).collect()}
    assert got == _all_pairs_keep(_latest_titles(sf_mid))


def test_near_duplicate_titles_series_channel(spark, tmp_path):
    # Made-up rows: one channel whose titles are all alike (a series), one varied.
    rows = []
    for i in range(12):
        rows.append(("v%02d" % i, "UCseries", f"my vlog day {i}", f"2026-10-{i + 1:02d}"))
    for i, t in enumerate(["alpha beta", "gamma delta", "alpha beta", ""]):
        rows.append(("w%02d" % i, "UCmixed", t, f"2026-10-{i + 1:02d}"))
    df = spark.createDataFrame(rows, "video_id string, channel_id string, video_title string, p string")
    df = df.selectExpr("video_id", "channel_id", "video_title", "to_date(p) AS video_published",
                       "timestamp'2026-11-01 00:00:00' AS crawled_date")
    base = str(tmp_path)
    df.write.parquet(f"{base}/video_meta.parquet")
    got = {(r[0], r[1]) for r in video_jobs.near_duplicate_titles(spark, base).collect()}
    want = _all_pairs_keep(sorted(((r[1], r[0], r[3], r[2]) for r in df.select(
        "video_id", "channel_id", "video_title", "video_published").collect()),
        key=lambda r: (r[0], r[2], r[1])))
    assert got == want
    assert ("UCseries", "v00") not in got


@pytest.mark.parametrize("folder", ["sf_mid"])
def test_approx_neighbours_recall(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = video_jobs.approx_embedding_neighbours(spark, base).toPandas()
    lat = latest_video_rows(read_table(spark, base, "video_meta"), "video_title",
                            ["video_id", "text_vec"]).where("text_vec IS NOT NULL").toPandas()
    ids = lat.video_id.tolist()
    m = np.array([np.asarray(v, dtype=np.float64) for v in lat.text_vec])
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    sims = m @ m.T
    np.fill_diagonal(sims, -9.0)
    index = {v: i for i, v in enumerate(ids)}
    recalls = []
    for vid, g in got.groupby("video_id"):
        i = index[vid]
        true = {ids[j] for j in np.argsort(-sims[i])[:10]}
        recalls.append(len(true & set(g.neighbour_id)) / len(g))
        for n, c in zip(g.neighbour_id, g.cosine):
            assert abs(sims[i, index[n]] - c) < 1e-5
        assert list(g.sort_values("position").cosine) == sorted(g.cosine, reverse=True)
    assert got.video_id.nunique() == len(ids)
    assert np.mean(recalls) >= 0.9


def test_approx_top_k_small_input_is_exact(spark):
    from clipstat.operators.neighbours import approx_top_k, unit_vectors
    # Odd rows: two items with the same direction, a zero vector (dropped), and
    # fewer items than k, so one block holds everything and the answer is exact.
    rows = [("a", [1.0, 0.0, 0.0]), ("b", [2.0, 0.0, 0.0]), ("c", [0.0, 1.0, 0.0]),
            ("d", [1.0, 1.0, 0.0]), ("e", [0.0, 0.0, 0.0]), ("f", [0.0, -1.0, 1.0])]
    df = spark.createDataFrame(rows, "id string, vec array<double>")
    items = unit_vectors(df, "id", "vec")
    got = approx_top_k(items, 3, k=10).toPandas()
    vecs = {i: np.asarray(v) / np.linalg.norm(v) for i, v in rows if any(v)}
    want = []
    for i, v in vecs.items():
        others = sorted(((-float(v @ w), j) for j, w in vecs.items() if j != i))
        want += [(i, j, -c, p + 1) for p, (c, j) in enumerate(others)]
    got_rows = sorted((r.id, r.nb, round(r.cosine, 9), r.position) for r in got.itertuples())
    assert got_rows == sorted((i, j, round(c, 9), p) for i, j, c, p in want)


def _random_items(spark, n, copies=0):
    """(ids, unit vectors, (id, v) frame) of random directions; the last ``copies`` are one vector."""
    m = np.random.default_rng(5).normal(size=(n, 16))
    m[n - copies:] = m[0]
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    ids = [f"i{i:05d}" for i in range(n)]
    return ids, m, spark.createDataFrame(list(zip(ids, m.tolist())), "id string, v array<double>")


def test_approx_top_k_takes_the_smallest_ids_of_many_copies(spark):
    from clipstat.operators.neighbours import approx_top_k
    ids, m, items = _random_items(spark, 900, copies=500)
    got = {}
    for r in approx_top_k(items, 16, k=10).orderBy("position").collect():
        got.setdefault(r.id, []).append(r.nb)
    sims = np.round(m @ m.T, 9)
    np.fill_diagonal(sims, -9.0)
    assert got == {v: [ids[j] for j in np.argsort(-sims[i], kind="stable")[:10]] for i, v in enumerate(ids)}


def test_approx_top_k_recall_over_several_cells(spark):
    from clipstat.operators.neighbours import approx_top_k
    ids, m, items = _random_items(spark, 8000)
    got = approx_top_k(items, 16, k=10).toPandas()
    assert len(got) == 80000 and not got.duplicated(["id", "nb"]).any() and (got.id != got.nb).all()
    i, j = got.id.str[1:].astype(int).to_numpy(), got.nb.str[1:].astype(int).to_numpy()
    assert np.allclose(np.sum(m[i] * m[j], axis=1), got.cosine, atol=1e-12)
    sims = m @ m.T
    np.fill_diagonal(sims, -9.0)
    tenth = np.partition(sims, -10, axis=1)[:, -10]
    assert np.mean(got.cosine >= tenth[i] - 1e-9) >= 0.9


def test_approx_top_k_moves_a_bounded_multiple_of_its_input(spark):
    from clipstat.operators.neighbours import approx_top_k
    from clipstat.session import shared_dir
    _, m, items = _random_items(spark, 6000)
    places = [*spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
              .localDirsString(), shared_dir(spark).removeprefix("file:")]

    def files():
        return {f: f.stat().st_size for p in places for f in Path(p).rglob("*")
                if f.is_file() and (f.suffix == ".parquet" or f.name.startswith("shuffle_"))}

    before = files()
    assert approx_top_k(items, 16, k=10).count() == 60000
    moved = sum(size for f, size in files().items() if f not in before)
    assert 0 < moved < 30 * m.nbytes


def test_near_duplicate_titles_random_runs_equal_all_pairs(spark, tmp_path):
    import random
    # Made-up titles: long runs of near-identical titles, empty titles, repeats and
    # a few distinct ones, in channels large enough to span several partitions.
    rng = random.Random(5)
    words = ["live", "show", "day", "news", "game", "cat", "song", "ep"]
    rows = []
    for c in range(4):
        base_title = rng.sample(words, 3)
        for i in range(rng.randint(20, 70)):
            r = rng.random()
            if r < 0.6:
                toks = base_title + ([rng.choice(words)] if rng.random() < 0.5 else [])
            elif r < 0.75:
                toks = []
            else:
                toks = rng.sample(words, rng.randint(1, 4))
            rows.append((f"c{c}v{i:03d}", f"UC{c}", " ".join(toks), f"2026-10-{rng.randint(1, 28):02d}"))
    df = spark.createDataFrame(rows, "video_id string, channel_id string, video_title string, p string")
    df = df.selectExpr("video_id", "channel_id", "video_title", "to_date(p) AS video_published",
                       "timestamp'2026-11-01 00:00:00' AS crawled_date")
    base = str(tmp_path)
    df.write.parquet(f"{base}/video_meta.parquet")
    got = {(r[0], r[1]) for r in video_jobs.near_duplicate_titles(spark, base).collect()}
    want = _all_pairs_keep(sorted(((r[1], r[0], r[3], r[2]) for r in rows),
                                  key=lambda r: (r[0], r[2], r[1])))
    assert got == want


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_later_extremes_equal_brute_force(spark, parts):
    import random
    from clipstat.operators.select import later_extremes
    rng = random.Random(parts)
    rows, pos = [], 0
    for g in range(6):
        for _ in range(rng.choice([1, 2, 9, 40])):
            pos += 1
            rows.append((f"g{g}", pos, None if rng.random() < 0.1 else rng.uniform(-1, 1)))
    df = spark.createDataFrame(rows, "grp string, pos long, val double")
    got = {(r.grp, r.pos): (r.later_max, r.later_min)
           for r in later_extremes(df, "grp", "pos", "val", partitions=parts).collect()}
    want = {}
    for g, p, _ in rows:
        later = [v for g2, p2, v in rows if g2 == g and p2 > p and v is not None]
        want[(g, p)] = (max(later), min(later)) if later else (None, None)
    assert got == want
