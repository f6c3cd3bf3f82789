"""Load laws on randomly generated feeds (made up for the tests)."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertlake.operators.transform import transform_alerts
from alertlake.plans import loads
from alertlake.plans.tables import TableLocations, read_production
from alertlake.schemas import ALERT_PROPERTIES, POLYGON_COORDINATES

RAW = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("geometry", T.StructType([T.StructField("coordinates", POLYGON_COORDINATES),
                                            T.StructField("type", T.StringType())])),
    T.StructField("properties", ALERT_PROPERTIES),
    T.StructField("batch_date", T.DateType()),
])
DAY0 = dt.date(2026, 3, 1)


def random_feed(seed, days=5, per_day=25):
    rnd = random.Random(seed)
    zones = ["z1", "z2", "z3", "zones/marine/HOT", None]
    rows = []
    for d in range(days):
        for _ in range(per_day):
            alert = rnd.choice([f"a{i}" for i in range(30)] + [None])
            n = rnd.choice([0, 1, 1, 2, 3])
            arr = None if rnd.random() < 0.05 else [rnd.choice(zones) for _ in range(n)]
            eff = dt.datetime(2026, 3, 1) + dt.timedelta(hours=rnd.randrange(0, 24 * days))
            off = rnd.choice(["-05:00", "+10:00", "Z"])
            props = {name: None for name in ALERT_PROPERTIES.names}
            props.update(id=alert, affectedZones=arr, effective=eff.strftime("%Y-%m-%dT%H:%M:%S") + off,
                         sent=eff.strftime("%Y-%m-%dT%H:%M:%S") + off, severity=rnd.choice(["Severe", "Minor"]),
                         replacedBy=rnd.choice([None, None, "a1"]), headline=f"h{rnd.randrange(3)}")
            geom = None if rnd.random() < 0.5 else ([[[1.0, 2.0], [3.0, 4.0], [1.0, 2.0]]], "Polygon")
            row = (f"alerts/{alert}", "Feature", geom, tuple(props[n] for n in ALERT_PROPERTIES.names),
                   DAY0 + dt.timedelta(days=d))
            rows.append(row)
            if rnd.random() < 0.05:
                rows.append(row)  # an exact in-day repeat
    return rows


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("seed", [11, 12])
def test_load_laws(spark, workdir, seed):
    rows = random_feed(seed)
    raw = spark.createDataFrame(rows, RAW)
    expected_rows = sum(len(r[3][ALERT_PROPERTIES.names.index("affectedZones")] or []) for r in rows)
    assert transform_alerts(raw).count() == expected_rows

    last = DAY0 + dt.timedelta(days=4)
    daily = TableLocations.under(f"{workdir}/daily")
    for d in range(5):
        loads.load_day(spark, raw, DAY0 + dt.timedelta(days=d), daily)
    expected = multiset(read_production(spark, daily))

    bulk = TableLocations.under(f"{workdir}/bulk")
    loads.backfill(spark, raw, DAY0, last, bulk)
    assert multiset(read_production(spark, bulk)) == expected

    split = TableLocations.under(f"{workdir}/split")
    loads.backfill(spark, raw, DAY0, DAY0 + dt.timedelta(days=1), split)
    loads.backfill(spark, raw, DAY0 + dt.timedelta(days=2), last, split)
    assert multiset(read_production(spark, split)) == expected

    # Loading any day again adds nothing.
    assert loads.load_day(spark, raw, DAY0 + dt.timedelta(days=2), daily).appended_rows == 0
    assert multiset(read_production(spark, daily)) == expected
    # Every id of the feed is in production, with all copies of its first day.
    ids = transform_alerts(raw).select("id").distinct().count()
    assert read_production(spark, daily).select("id").distinct().count() == ids
    assert read_production(spark, daily).where(F.col("id").isNull()).count() == 0
