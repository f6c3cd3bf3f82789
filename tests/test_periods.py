"""Warning periods and episodes against a brute-force reading, on rows made up for the tests."""

import datetime as dt
import random

from alertlake.operators import periods as P
from alertlake.operators.components import connected_components
from tests.test_history import at, feed


def test_alerts_end_with_their_successor_or_cancellation(spark):
    def alert(name, start, end, **more):
        return {"id": name, "affectedZones": ["z", None, "z"], "event": "Gale", "effective": at(start), "expires": at(end), **more}

    raw = feed(
        spark,
        (1, alert("A", 1, 9)), (2, alert("A", 1, 8, replacedBy="B", replacedAt=at(3))),
        (2, alert("B", 4, 6)),
        (2, alert("C", 1, 9, replacedBy="gone", replacedAt=at(2))), (3, alert("C", 1, 9)),
        (1, alert("D", 1, 9)), (2, alert("D", 1, 9, messageType="Cancel")),
        (1, alert("E", 3, 3)), (1, alert("F", 3, 4, effective="not available")), (1, {**alert("G", 3, 4), "id": None}),
        (1, {**alert("H", 7, 8), "affectedZones": None, "event": None}),
    )
    alerts = P.alerts_in_force(raw)
    found = {(r.alert_id, r.start.day, r.end.day, tuple(r.zones)) for r in alerts.collect()}
    assert found == {("A", 1, 4, ("z",)), ("B", 4, 6, ("z",)), ("C", 1, 2, ("z",)), ("H", 7, 8, ())}
    period, = P.zone_warning_periods(alerts).collect()  # A touches B, and C lies within A
    assert (period.started_at.day, period.ended_at.day, period.alerts) == (1, 6, 3)


def test_periods_and_episodes_match_brute_force(spark):
    rng, begin = random.Random(3), dt.datetime(2026, 3, 1)
    alerts = []
    for i in range(300):
        start = begin + dt.timedelta(hours=rng.randrange(900))
        zones = sorted(rng.sample(["hot", *"abcdefgh"], rng.randrange(4)))
        alerts.append((f"{rng.random()}", rng.choice(["Gale", "Flood", None]), zones, start, start + dt.timedelta(hours=rng.choice([1, 2, 5, 30, 60]))))
    table = spark.createDataFrame(alerts, "alert_id string, event string, zones array<string>, start timestamp, end timestamp").repartition(5)

    expected = []
    for kind in {(zone, alert[1]) for alert in alerts for zone in alert[2]}:
        merged = []
        for start, end in sorted(a[3:] for a in alerts if kind[0] in a[2] and kind[1] == a[1]):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]), merged[-1][2] + 1)
            else:
                merged.append((start, end, 1))
        expected += [(*kind, *period) for period in merged]
    assert sorted(map(tuple, P.zone_warning_periods(table).collect()), key=str) == sorted(expected, key=str)

    episodes = []
    for alert in alerts:
        if alert[2]:
            linked = [e for e in episodes if any(b[1] == alert[1] and set(b[2]) & set(alert[2]) and b[3] <= alert[4] and alert[3] <= b[4] for b in e)]
            episodes = [e for e in episodes if e not in linked] + [[alert, *(b for e in linked for b in e)]]
    expected = [
        (min(a[0] for a in e), e[0][1], min(a[3] for a in e), max(a[4] for a in e), len(e), len({z for a in e for z in a[2]})) for e in episodes
    ]
    assert len(expected) > 20
    assert sorted(map(tuple, P.weather_episodes(P.alert_episodes(table)).collect())) == sorted(expected)


def test_components_of_chains_and_stars(spark):
    order = random.Random(1).sample(range(100, 160), 60)
    edges = [*zip(order, order[1:]), *((7, n) for n in range(8, 40)), (50, 50), (None, 51), (8, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b").collect()))
    assert found == {**{n: 100 for n in range(101, 160)}, **{n: 7 for n in range(8, 40)}}
