"""Sweeps over timelines and the fleet reports against plain Python on small made-up trips."""

from __future__ import annotations

import datetime as dt
import heapq
import random
import re
import statistics
from collections import defaultdict

import pytest

from support import data_dir
from triplake.operators import timelines
from triplake.operators.timelines import chains, next_arrival, peak_overlap_by_day
from triplake.plans import fleet
from triplake.session import run_folder
from triplake.sources.tables import TripTables

DAY = dt.timedelta(days=1)
START = dt.datetime(2020, 2, 28)


def some_time(pick, days=4):
    """Times that often coincide, with midnights and fractions among them."""
    return START + dt.timedelta(days=pick.randrange(days), seconds=pick.choice([0, 0, 1, 3600, 7200, 86399]),
                                microseconds=pick.choice([0, 0, 0, 1, 999_999]))


def exchanges(df):
    """The columns by which a plan deals out rows to tasks, from the last step to the first."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+", "", by) for by in re.findall(r" Exchange hashpartitioning\((.*?), \d+\)", plan)]


def test_peak_overlap(spark):
    pick = random.Random(1)
    spans = [(pick.choice("ab"), some_time(pick), pick.choice([None, *(some_time(pick, 9) for _ in range(6))]))
             for _ in range(120)] + [("c", START, START + 3 * DAY), ("c", START + DAY, START + DAY)]
    want = {}
    for key in "abc":
        own = [(s, e) for k, s, e in spans if k == key and e is not None and e > s]
        for n in range(12):
            midnight = START + n * DAY
            instants = {midnight, *(s for s, _ in own if midnight <= s < midnight + DAY)}
            best = max((sum(s <= t < e for s, e in own), -(t - START), t) for t in instants)
            if best[0]:
                want[key, midnight.date()] = (best[0], best[2])
    df = spark.createDataFrame(spans, "k string, s timestamp, e timestamp").repartition(4)
    got = {(r.k, r.day): (r.peak, r.peak_at) for r in peak_overlap_by_day(df, "k", "s", "e").collect()}
    assert got == want


def test_peak_overlap_counts_repeated_rows_once(spark, monkeypatch):
    monkeypatch.setattr(timelines, "TASK_EVENTS", 20)
    pick = random.Random(5)
    spans = [(pick.choice(["a", "b", None]), some_time(pick), some_time(pick, 9), pick.choice(["x", "X", None])) for _ in range(60)]
    schema = "k string, s timestamp, e timestamp, other string"
    repeated, single = (spark.createDataFrame(rows, schema) for rows in (spans * 2 + spans[:9], list(dict.fromkeys(spans))))
    once = peak_overlap_by_day(repeated, "k", "s", "e", once=True)
    # the spans themselves move once; what follows is a row per key and day
    assert exchanges(once) == ["k", "k, day"]
    assert sorted(once.collect(), key=str) == sorted(peak_overlap_by_day(single, "k", "s", "e").collect(), key=str)


def test_next_arrival(spark):
    pick = random.Random(2)
    departures = [(pick.choice(["a", "b", None]), some_time(pick)) for _ in range(60)] + [("c", START), ("a", None)]
    arrivals = [(pick.choice(["a", "b", None, "d"]), some_time(pick, 9)) for _ in range(12)]
    want = {}
    for key, at in departures:
        if at is not None:
            later = min((t for k, t in arrivals if k == key and t >= at), default=None)
            want[key, at] = (want.get((key, at), (0,))[0] + 1, later)
    schema = "k string, at timestamp"
    found = next_arrival(spark.createDataFrame(departures, schema), spark.createDataFrame(arrivals, schema), "k")
    assert {(r.k, r.at): (r.departures, r.arrives_at) for r in found.collect()} == want


def test_next_arrival_moves_each_event_once(spark):
    events = spark.createDataFrame([("a", START)], "k string, at timestamp")
    # all events, then what the days pass back: first arrivals by key, and before that by key and day
    assert exchanges(next_arrival(events, events, "k")) == ["k, day", "k", "k, day"]


def test_zone_dwell_with_odd_rows(spark):
    # Made-up trips: repeated rows, null and unknown zone ids, and drop-offs that are missing or before the pickup.
    pick = random.Random(4)
    trips = [(pick.choice([1, 2, 3, 4, 5, 99, None]), pick.choice([1, 2, 3, 4, 5, 99, None]), some_time(pick),
              pick.choice([None, *(some_time(pick) for _ in range(5))])) for _ in range(80)]
    trips += trips[:20]
    # two ids share a name, two have none, and one id stands for two zones
    zones = [(1, "A"), (2, "A"), (3, None), (4, None), (5, "B"), (5, "C"), (6, "D")]
    folder = run_folder(spark, "zone_dwell")
    spark.createDataFrame(trips, "PULocationID int, DOLocationID int, pickup_datetime timestamp, dropoff_datetime timestamp"
                          ).write.parquet(f"{folder}/hv_trips.parquet")
    spark.createDataFrame(zones, "LocationID int, Zone string").write.parquet(f"{folder}/taxi_zones.parquet")
    gaps = defaultdict(list)
    for _, do, _, end in trips:
        for zone in (name for n, name in zones if n == do and end is not None):
            pickups = [start for pu, _, start, _ in trips if start >= end and (pu, zone) in zones]
            if pickups:
                gaps[zone, end.hour].append((min(pickups) - end) // dt.timedelta(seconds=1))
    got = {(r.Zone, r.hour): (r.gaps, r.median_gap_seconds) for r in fleet.zone_dwell_between_trips(spark, folder).collect()}
    assert got == {group: (len(found), statistics.median(found)) for group, found in gaps.items()}


def test_chains_across_midnight(spark):
    pick = random.Random(3)
    events = [(k, some_time(pick)) for k in "ab" for _ in range(40)]
    events += [("c", START + n * dt.timedelta(minutes=4)) for n in range(1000)]  # one chain over three days
    want = []
    for key in "abc":
        times = sorted(t for k, t in events if k == key)
        sizes = [1]
        for before, after in zip(times, times[1:]):
            if after - before <= dt.timedelta(minutes=5):
                sizes[-1] += 1
            else:
                sizes.append(1)
        want += [(key, n) for n in sizes]
    found = chains(spark.createDataFrame(events, "k string, at timestamp"), ["k"], "at", dt.timedelta(minutes=5))
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_chains_take_more_tasks_for_more_events(spark, monkeypatch):
    monkeypatch.setattr(timelines, "TASK_EVENTS", 100)
    events = [(f"k{n % 50}", START + n // 50 * dt.timedelta(minutes=1), n % 3) for n in range(1000)]
    df = spark.createDataFrame(events * 2, "k string, at timestamp, other int")
    for once, size in ((True, 20), (False, 40)):
        found = chains(df, ["k"], "at", dt.timedelta(minutes=5), once=once)
        assert sorted(tuple(r) for r in found.collect()) == sorted((f"k{n}", size) for n in range(50))
        # the events themselves move once, before anything is held in memory for them
        steps = found._jdf.queryExecution().sparkPlan().toString().splitlines()
        dealt = [n for n, step in enumerate(steps) if "hashpartitioning(k" in step and ", 21)" in step]
        assert dealt and not any("Aggregate" in step for step in steps[dealt[-1]:])


def test_no_events(spark):
    none = spark.createDataFrame([], "k string, at timestamp, e timestamp")
    assert peak_overlap_by_day(none, "k", "at", "e").count() == 0
    assert next_arrival(none, none, "k").count() == 0
    assert chains(none, ["k"], "at", DAY).count() == 0


def shortest(times, zones):
    """Smallest sum of medians along chains of seen pairs, by Dijkstra's algorithm from each zone."""
    out = defaultdict(list)
    for (a, b), seconds in times.items():
        out[a].append((b, seconds))
    best = {}
    for start in zones:
        queue = [(seconds, b) for b, seconds in out[start]]
        heapq.heapify(queue)
        while queue:
            seconds, at = heapq.heappop(queue)
            if (start, at) not in best:
                best[start, at] = seconds
                for b, more in out[at]:
                    heapq.heappush(queue, (seconds + more, b))
    return best


@pytest.mark.parametrize("small", [True, False])
def test_zone_travel_times(spark, small):
    if small:  # a chain of zones that only leads one way, and a round trip
        trips = [(a, a + 1, 60 * a + s) for a in range(1, 9) for s in (0, 1, 7)] + [(3, 1, 5), (3, 4, 9999), (9, 99, 1), (1, 10, 0)]
        folder = run_folder(spark, "travel_times")
        spark.createDataFrame([(a, b, START, START + dt.timedelta(seconds=s)) for a, b, s in trips],
                              "PULocationID int, DOLocationID int, pickup_datetime timestamp, dropoff_datetime timestamp"
                              ).write.parquet(f"{folder}/hv_trips.parquet")
        spark.createDataFrame([(n, "Unknown" if n == 99 else "B") for n in [*range(1, 11), 99]],
                              "LocationID int, Borough string").write.parquet(f"{folder}/taxi_zones.parquet")
    else:
        folder = data_dir("sf0.001")
    tables = TripTables(spark, folder)
    zones = {r.LocationID for r in tables.zones().collect() if r.Borough != "Unknown"}
    seen = defaultdict(list)
    for r in tables.hv_trips().select("PULocationID", "DOLocationID", "pickup_datetime", "dropoff_datetime").collect():
        if r[0] in zones and r[1] in zones and r[3] is not None and r[3] > r[2]:
            seen[r[0], r[1]].append((r[3] - r[2]) // dt.timedelta(seconds=1))
    medians = {pair: statistics.median(times) for pair, times in seen.items()}
    want = {pair: (0, seconds) for pair, seconds in shortest(medians, zones).items()}
    want |= {pair: (len(seen[pair]), seconds) for pair, seconds in medians.items()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in fleet.zone_travel_times(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_as_good_as_the_mean_and_blind_to_the_future(spark, name):
    folder = data_dir(name)
    rows = fleet.forecast_zone_demand(spark, folder).collect()
    tables = TripTables(spark, folder)
    zones = [r.LocationID for r in tables.zones().collect()]
    assert len(rows) == len({(r.LocationID, r.hour_start) for r in rows}) == len(zones) * 7 * 24
    first = dt.datetime(2021, 12, 1)
    trips = tables.hv_trips().where("pickup_datetime >= '2021-11-03' AND pickup_datetime < '2021-12-08'")
    past, actual = defaultdict(int), defaultdict(int)
    for r in trips.select("PULocationID", "pickup_datetime").collect():
        if r[1] < first:
            past[r[0], r[1].hour] += 1
        else:
            actual[r[0], r[1].replace(minute=0, second=0, microsecond=0)] += 1
    assert {(r.LocationID, r.hour_start): r.actual_trips for r in rows if r.actual_trips} == {
        k: n for k, n in actual.items() if k[0] in zones}
    error = sum((r.expected_trips - r.actual_trips) ** 2 for r in rows)
    assert error <= 1.01 * sum((past[r.LocationID, r.hour_start.hour] / 28 - r.actual_trips) ** 2 for r in rows)
    if name == "sf0.001":
        cut = run_folder(spark, "no_future")
        tables.hv_trips().where("pickup_datetime < '2021-12-01'").write.parquet(f"{cut}/hv_trips.parquet")
        tables.zones().write.parquet(f"{cut}/taxi_zones.parquet")
        blind = {(r.LocationID, r.hour_start): r.expected_trips for r in fleet.forecast_zone_demand(spark, cut).collect()}
        assert blind == {(r.LocationID, r.hour_start): r.expected_trips for r in rows}
