from alertlake.operators.zones import zone_snapshot_check


def test_zone_snapshot_flags(spark):
    # Made-up zone snapshot rows.
    rows = [
        ("z1", ("Plain", "OK")),
        ("z1", ("Plain", "OK")),
        ("z2", (" Hill", "TX")),
        ("z3", ("Bay\t", None)),
        ("z4", ("  ", "CA")),
        ("z5", None),
        ("z6", ("Tidy", "WA")),
    ]
    df = spark.createDataFrame(rows, "id string, properties struct<name: string, state: string>")
    got = sorted(tuple(r) for r in zone_snapshot_check(df).collect())
    assert got == [
        ("z1", True, False, False, False),
        ("z1", True, False, False, False),
        ("z2", False, False, True, False),
        ("z3", False, False, True, True),
        ("z4", False, True, True, False),
        ("z5", False, True, False, True),
    ]
