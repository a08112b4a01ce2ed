"""Population z-scores and k-means clusters numbered by meaning, on profiles built here."""

from __future__ import annotations

from tarmac.operators import segmentation as seg


def _profile(spark):
    # Three planted groups: busy hubs, punctual small airports, late small airports.
    rows = []
    for i in range(6):
        rows.append((f"Hub {i}", float(i), 0.0, 10.0 + i, 5000 + 10 * i))
    for i in range(12):
        rows.append((f"Punctual {i}", float(i), 1.0, 1.0 + 0.1 * i, 40 + i))
    for i in range(9):
        rows.append((f"Late {i}", float(i), 2.0, 60.0 + i, 30 + i))
    return spark.createDataFrame(rows, "ORIGIN_AIRPORT_NAME string, LATITUDE double, LONGITUDE double, "
                                       "AVG_DELAY double, TOTAL_FLIGHTS bigint")


def test_standardize_uses_population_deviation_and_zero_for_constants(spark):
    df = spark.createDataFrame([("a", 0.0, 0.0, 1.0, 5), ("b", 0.0, 0.0, 3.0, 5)],
                               "ORIGIN_AIRPORT_NAME string, LATITUDE double, LONGITUDE double, "
                               "AVG_DELAY double, TOTAL_FLIGHTS bigint")
    got = {r.ORIGIN_AIRPORT_NAME: (r.Z_DELAY, r.Z_FLIGHTS) for r in seg.standardize(df).collect()}
    assert got == {"a": (-1.0, 0.0), "b": (1.0, 0.0)}


def test_planted_groups_are_recovered_and_numbered_by_meaning(spark):
    out = seg.cluster_airports(_profile(spark)).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.ORIGIN_AIRPORT_NAME.split()[0], set()).add(r.CLUSTER)
    assert by_group == {"Hub": {2}, "Punctual": {1}, "Late": {0}}


def test_every_airport_is_nearest_its_own_cluster_mean(spark):
    out = seg.cluster_airports(_profile(spark)).collect()
    centers = {}
    for c in {r.CLUSTER for r in out}:
        members = [r for r in out if r.CLUSTER == c]
        centers[c] = (sum(r.Z_DELAY for r in members) / len(members), sum(r.Z_FLIGHTS for r in members) / len(members))
    for r in out:
        dist = {c: (r.Z_DELAY - x) ** 2 + (r.Z_FLIGHTS - y) ** 2 for c, (x, y) in centers.items()}
        assert dist[r.CLUSTER] <= min(dist.values()) + 1e-9


def test_fewer_airports_than_clusters_is_an_error(spark):
    df = _profile(spark).limit(2)
    try:
        seg.cluster_airports(df)
    except ValueError:
        return
    raise AssertionError("expected a ValueError")
