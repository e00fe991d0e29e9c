"""Jobs without reference SQL, checked against brute-force versions written in plain Python and NumPy."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from sparkmine.plans import  ingest, listening


def _rows(path: str, sql: str):
    return duckdb.sql(sql.replace("T", f"read_parquet('{path}')", 1)).fetchall()


def _num(text):
    try:
        v = float(text.strip()) if text is not None else None
    except ValueError:
        return 0.0
    return 0.0 if v is None or math.isnan(v) else v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_upsert_equals_sequential_merge(spark, data_root, scale):
    d = data_root / scale
    cat = duckdb.sql(f"SELECT artist, popularity, genres, fetched_at FROM read_parquet('{d}/artist_catalog.parquet')").fetchall()
    ups = duckdb.sql(
        f"SELECT DISTINCT ON (update_id) update_id, artist, fetched_at, popularity, genres, is_deleted "
        f"FROM read_parquet('{d}/artist_updates.parquet')"
    ).fetchall()
    table = {a: (_num(p), sorted(set(x for x in (g or []) if x is not None)), f) for a, p, g, f in cat}
    for uid, artist, at, pop, genres, deleted in sorted(ups, key=lambda r: (r[2], r[0])):
        if deleted:
            table.pop(artist, None)
            continue
        p0, g0, _ = table.get(artist, (0.0, [], None))
        table[artist] = (p0 if pop is None else float(pop), g0 if genres is None else sorted(set(x for x in genres if x is not None)), at)
    got = {r["artist"]: (r["popularity"], list(r["genres"]), r["fetched_at"]) for r in ingest.catalog_upsert(spark, str(d)).collect()}
    assert got == table


def test_approximate_distinct_artists_within_five_percent(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in duckdb.sql(
        f"SELECT listener_id, strftime(strptime(ts, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m'), count(DISTINCT master_metadata_album_artist_name) "
        f"FROM read_parquet('{sf001}/play_history.parquet') WHERE master_metadata_track_name IS NOT NULL "
        f"AND master_metadata_album_artist_name IS NOT NULL GROUP BY 1, 2").fetchall()}
    got = {(r["listener_id"], r["month"]): r["artists"] for r in listening.approx_distinct_artists(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_distinct_artist_sketch_on_many_small_groups(spark):
    from pyspark.sql import functions as F

    from sparkmine.operators import profiles

    # Made-up plays: group g (listener g // 4, month 1 + g % 4 of 2024) holds 1 + g % 60 artists,
    # each played 1 + g % 3 times; every seventh group also holds case and spacing variants of a
    # name, which are different names. Listener 999 has 20,000 artists in one month.
    g = spark.range(2000).select(F.col("id").alias("g"))
    small = g.select(
        "g", F.explode(F.sequence(F.lit(1), (F.lit(1) + F.col("g") % 60).cast("int"))).alias("a")
    ).select("g", "a", F.explode(F.sequence(F.lit(1), (F.lit(1) + F.col("g") % 3).cast("int"))).alias("rep"))
    small = small.select(
        (F.col("g") / 4).cast("bigint").alias("listener_id"),
        F.make_timestamp_ntz(F.lit(2024), (F.lit(1) + F.col("g") % 4).cast("int"), (F.lit(1) + F.col("a") % 28).cast("int"),
                             F.lit(0), F.lit(0), F.lit(0)).alias("ts"),
        F.concat(F.lit("artist "), F.col("a").cast("string")).alias("artist"),
    )
    variants = g.where(F.col("g") % 7 == 0).select(
        "g", F.explode(F.array(F.lit("ARTIST 1"), F.lit(" artist 1 "))).alias("artist")
    ).select(
        (F.col("g") / 4).cast("bigint").alias("listener_id"),
        F.make_timestamp_ntz(F.lit(2024), (F.lit(1) + F.col("g") % 4).cast("int"), F.lit(3), F.lit(0), F.lit(0), F.lit(0)).alias("ts"),
        "artist",
    )
    big = spark.range(20_000).select(
        F.lit(999).cast("bigint").alias("listener_id"), F.make_timestamp_ntz(F.lit(2024), F.lit(6), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("ts"),
        F.concat(F.lit("name-"), F.col("id").cast("string")).alias("artist"),
    )
    got = {(r["listener_id"], r["month"]): r["artists"] for r in profiles.approx_distinct_artists(small.unionByName(variants).unionByName(big)).collect()}
    want = {(g // 4, f"2024-{1 + g % 4:02d}"): 1 + g % 60 + (2 if g % 7 == 0 else 0) for g in range(2000)}
    want[(999, "2024-06")] = 20_000
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)
    assert sum(got[k] == want[k] for k in want if want[k] < 100) >= 0.99 * sum(1 for k in want if want[k] < 100)


def test_approximate_session_quantiles_rank_error(spark, sf001):
    sess = listening.sessions(spark, sf001).collect()
    by = {}
    for r in sess:
        by.setdefault(r["listener_id"], []).append(r["minutes"])
    for r in listening.approx_session_quantiles(spark, sf001).collect():
        values = sorted(by[r["listener_id"]])
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
