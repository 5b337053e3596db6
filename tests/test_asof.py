import random

from feedsmith.operators.asof import as_of_join


def test_same_as_trying_every_version(spark):
    draw = random.Random(2)
    time = lambda: f"2026-03-{draw.randrange(1, 9):02d} {draw.randrange(4):02d}:00:00"
    key = lambda: draw.choice(["hot", "hot", "hot", "a", "b", "c", None])
    events = [(k, key(), time()) for k in range(400)] + [(400, "hot", None), (401, "unknown", time())]
    versions = [(key(), time(), draw.randrange(3), k) for k in range(60)] + [("a", None, 0, 99)]
    left = spark.createDataFrame(events, "event int, k string, at string").selectExpr("event", "k", "cast(at as timestamp_ntz) at")
    right = spark.createDataFrame(versions, "k string, since string, part int, n int").selectExpr("k", "cast(since as timestamp_ntz) since", "part", "n")
    got = {r.event: r.version and r.version.n for r in as_of_join(left, right, "k", "at", "since", ("part", "n")).collect()}
    for event, k, at in events:
        fits = [(since, part, n) for own, since, part, n in versions if at and since and k and own == k and since <= at]
        assert got.pop(event) == (max(fits)[2] if fits else None)
    assert not got
