"""Listing states, price distributions and bursts on small made-up messages."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from keyflow.operators import listings, prices
from keyflow.operators.bursts import key_bursts
from keyflow.plans import listing_jobs, tables
from keyflow.plans.days import read_days, write_days
from keyflow.sources.feed import FEED_SCHEMA
from keyflow.streaming.accumulated import accumulated, start_accumulating
from keyflow.streaming.sinks import run_until_idle
from keyflow.streaming.snapshots import read_snapshots

HOUR = dt.datetime(2026, 3, 2)


def at(hours):
    return HOUR + dt.timedelta(hours=hours)


def made_up_messages():
    """(partition, offset, hour, listing, value): b is withdrawn, and a late message must not revive it."""
    return [
        (0, 1, 1, "a", "t,Q1,5"), (0, 2, 2, "a", "t,Q1,5.0"), (1, 1, 4, "b", None), (0, 3, 3, "a", "t,Q1,4"), (0, 3, 3, "a", "t,Q1,4"),
        (1, 2, 3, "b", "t,Q2,7"), (1, 3, 2, "c", "t,Q3"), (1, 4, 5, "c", "t,Q3,9"), (0, 5, 5, "c", "t,Q3,8"), (0, 6, 4, "a", None),
        (0, 7, 6, "a", "t,Q1,4"), (0, 8, 9, None, "t,Q1,1"), (0, 9, 9, "a", "t,Q1,n/a"), (2, 1, 0, "b", "t,,3"),
    ]


def feed_of(spark, messages):
    return spark.createDataFrame([("top", p, o, at(h), k, v) for p, o, h, k, v in messages], FEED_SCHEMA)


def test_streamed_states_ignore_arrival_order_and_restarts(spark, scratch):
    current = {("a", "Q1", 4.0, at(6)), ("c", "Q3", 9.0, at(5))}
    history = {
        ("a", "Q1", 5.0, at(1), at(3)), ("a", "Q1", 4.0, at(3), at(4)), ("a", "Q1", 4.0, at(6), None),
        ("b", "", 3.0, at(0), at(3)), ("b", "Q2", 7.0, at(3), at(4)), ("c", "Q3", 9.0, at(5), None),
    }
    for run in range(2):
        messages = made_up_messages()
        random.Random(run).shuffle(messages)
        for merge, found, columns, expected in (
            (listings.newest_states, listings.current_listings, ["msg_key", "neigh_key", "price", "msg_ts"], current),
            (listings.states_by_time, listings.listing_periods, ["msg_key", "neigh_key", "price", "valid_from", "valid_to"], history),
        ):
            root = f"{scratch}/{run}-{merge.__name__}"
            for part in range(4):
                feed_of(spark, messages[part::4]).coalesce(1).write.parquet(f"{root}/feed/part={part}")
                stream = spark.readStream.schema(FEED_SCHEMA).parquet(f"{root}/feed/*/*.parquet")
                # Folding every second batch puts folds and later batches side by side.
                run_until_idle(start_accumulating(listings.listing_messages(stream), merge, f"{root}/table", f"{root}/checkpoint", fold_every=2))
            rows = found(accumulated(spark, merge, f"{root}/table")).select(*columns).collect()
            assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


def test_medians_equal_plain_ones_over_several_ranges(spark):
    rng = random.Random(1)
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randrange(6)}", float(rng.randrange(-1, 400))) for _ in range(3000)] + [("one", 3.0)]
    df = spark.createDataFrame(rows, "neigh_key string, price double")
    found = {r.neigh_key: (r.n_messages, r.median_price) for r in prices.median_prices(df, ["neigh_key"], ranges=16).collect()}
    groups = {k: [p for key, p in rows if key == k] for k in {k for k, _ in rows}}
    assert found == {k: (len(v), statistics.median(v)) for k, v in groups.items()}


def test_price_drift_equals_plain_distance(spark):
    rng = random.Random(2)
    feed = [("hot", float(rng.randrange(300))) for _ in range(2000)] + [("x", 1.0), ("x", 2.0), ("same", 1.0), ("same", 2.0), ("feed", 1.0)]
    export = [("hot", float(rng.randrange(40, 350))) for _ in range(900)] + [("x", 2.0), ("x", 3.0), ("same", 1.0), ("same", 2.0)] * 2 + [("export", 1.0)]
    schema = "neigh_key string, price double"
    found = prices.price_drift(spark.createDataFrame(feed, schema), spark.createDataFrame(export, schema), ranges=16).collect()
    share = lambda rows, x: sum(p <= x for p in rows) / len(rows)
    for r in found:
        a, b = ([p for k, p in rows if k == r.neigh_key] for rows in (feed, export))
        assert (r.n_feed, r.n_export) == (len(a), len(b))
        assert abs(r.distance - max(abs(share(a, x) - share(b, x)) for x in {*a, *b})) < 1e-12
    assert {r.neigh_key: r.distance for r in found if r.neigh_key != "hot"} == {"x": 0.5, "same": 0.0}


def test_bursts_equal_plain_counts_and_skip_gaps(spark):
    start = dt.date(2026, 3, 2)
    counts = {(k, d): n for k, n in (("Q1", 10), ("Q2", 90)) for d in range(20) if d != 12}
    counts |= {("Q1", 3): 70, ("Q3", 9): 30, ("Q1", 10): 60, ("Q1", 15): 900}
    rows = [(start + dt.timedelta(days=d), k) for (k, d), n in counts.items() for _ in range(n)]
    found = {(r.neigh_key, (r.day - start).days): r for r in key_bursts(spark.createDataFrame(rows, "day date, neigh_key string")).collect()}
    total = lambda days, key=None: sum(n for (k, d), n in counts.items() if d in days and key in (None, k))
    expected = {
        (k, d): total([d]) * total(range(d - 7, d), k) / total(range(d - 7, d))
        for k, d in counts if all(total([b]) for b in range(d - 7, d))
    }
    assert set(found) == {x for x, e in expected.items() if counts[x] > e + 5 * (e + 1) ** 0.5} == {("Q3", 9), ("Q1", 10)}
    assert all(r.expected == expected[x] and r.share == counts[x] / total([x[1]]) for x, r in found.items())


def test_a_later_run_replaces_its_days_only(spark, scratch):
    schema = "day DATE, n BIGINT"
    day = lambda n: dt.date(2026, 3, n)
    for rows in ([(day(1), 1), (day(2), 2)], [(day(2), 3), (day(3), 4)], [(day(2), 3), (day(3), 4)]):
        write_days(spark, f"{scratch}/report", spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, read_days(spark, f"{scratch}/report", schema).collect())) == [(day(1), 1), (day(2), 3), (day(3), 4)]


def test_utc_day_ignores_the_session_time_zone(spark):
    df = spark.sql("SELECT timestamp_micros(-1) AS msg_ts UNION ALL SELECT timestamp_micros(0)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(r[0] for r in df.select(listing_jobs.utc_day()).collect()) == [dt.date(1969, 12, 31), dt.date(1970, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_outliers_and_passed_messages_make_up_the_feed(spark, smoke_folder, scratch):
    query = listing_jobs.price_outlier_job(
        spark, tables.lines_path(smoke_folder), tables.feed_stream_path(smoke_folder), f"{scratch}/outliers", f"{scratch}/passed", f"{scratch}/c"
    )
    run_until_idle(query)
    outliers, passed = (read_snapshots(spark, f"{scratch}/{n}").drop("batch_id") for n in ("outliers", "passed"))
    feed = tables.feed(spark, smoke_folder)
    assert outliers.count() > 0 and outliers.count() + passed.count() == feed.count()
    assert passed.columns == feed.columns and passed.exceptAll(feed).isEmpty()


def test_an_export_without_prices_sets_nothing_aside(spark, smoke_folder, scratch):
    tables.listing_lines(spark, smoke_folder).limit(0).write.parquet(f"{scratch}/lines")
    query = listing_jobs.price_outlier_job(
        spark, f"{scratch}/lines", tables.feed_stream_path(smoke_folder), f"{scratch}/outliers", f"{scratch}/passed", f"{scratch}/c"
    )
    run_until_idle(query)
    assert read_snapshots(spark, f"{scratch}/outliers").count() == 0


def test_messages_are_not_unpacked_into_memory(spark, smoke_folder, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: kept.append(df) or df)
    query = listing_jobs.price_outlier_job(
        spark, tables.lines_path(smoke_folder), tables.feed_stream_path(smoke_folder), f"{scratch}/outliers", f"{scratch}/passed", f"{scratch}/c"
    )
    run_until_idle(query)
    assert not kept and read_snapshots(spark, f"{scratch}/passed").count() > 0
