"""Persons under several IDs and neighbouring locations, on small invented rows."""

import math
import random

import pytest

from lodestar.plans.people import FIELDS, resolve_people
from lodestar.plans.places import nearby_warehouse_locations

PEOPLE = [  # invented records: id, the five fields, person
    (1, "Anna", "Miller", "12 Oak Street", "Riva", "111", 1),
    (2, "Anna", "Mlilre", "12 Oak Street", "Riva", "111", 1),  # same letters in another order
    (3, "Anna", "Miller", "12 Oak Steet", "Riva", "111", 1),
    (4, "A", "Miller", "12 Oak Street", "Riva", "111", 1),
    (5, "ANNA", "MILLER", "12 OAK STREET", "RIVA", "-1", 1),
    (6, "Anna", "Miller", "12 Elm Street", "Riva", "111", 6),
    (7, "Bea", "Miller", "12 Oak Street", "Riva", "111", 7),
    (8, "-1", "-1", "-1", "-1", "-1", 8),
    (9, "-1", "-1", "-1", "-1", "-1", 9),
    (10, None, "Stone", "1 Hill", "Riva", "2", 10),
    (11, "Carl", "Stone", "1 Hill", "Riva", "2", 11),
    (12, "Cora", "Stone", "1 Hill", "Riva", "2", 12),
    (13, "C", "Stone", "1 Hill", "Riva", "2", 13),  # fits both
]


@pytest.mark.parametrize("sign", [1, -1])
def test_people_despite_single_errors(spark, sign):
    rows = [(sign * r[0], *r[1:6]) for r in PEOPLE]
    random.Random(1).shuffle(rows)
    schema = "record_id long, " + ", ".join(f"{c} string" for c in FIELDS)
    found = {r.record_id: r.person_id for r in resolve_people(spark.createDataFrame(rows, schema)).collect()}
    groups = {}
    for r in PEOPLE:
        groups.setdefault(r[6], []).append(sign * r[0])
    assert found == {i: min(g) for g in groups.values() for i in g}


def _km(a, b):
    (lat, lon), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_neighbours_match_all_pairs(spark):
    rnd = random.Random(2)
    places = [(50 + rnd.random() / 30, 8 + rnd.random() / 30) for _ in range(60)]
    places += [(10.0, 179.999), (10.0, -179.999), (90.0, 0.0), (89.999, 180.0), (-89.9, 5.0), (-33.0, 150.0)]
    rows = [(*p, float(i)) for i, p in enumerate(places)] + [(*places[0], None), (91.0, 0.0, 1.0), (None, 0.0, 1.0)]
    found = nearby_warehouse_locations(spark.createDataFrame(rows, "latitude double, longitude double, sales double")).collect()
    assert len(found) == len(places)
    for r in found:
        here = (r.latitude, r.longitude)
        others = {p: _km(here, p) for p in places if p != here}
        near = [p for p, km in others.items() if km <= 1]
        assert r.nearest_km == pytest.approx(min(others.values()), rel=1e-6)
        assert others[r.nearest_latitude, r.nearest_longitude] == pytest.approx(r.nearest_km, rel=1e-6)
        assert (r.nearby_locations, r.nearby_sales) == (len(near), sum(places.index(p) for p in [here, *near]))


def test_a_single_location_has_no_neighbour(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 3.0)], "latitude double, longitude double, sales double")
    assert [tuple(r) for r in nearby_warehouse_locations(rows).collect()] == [(1.0, 2.0, 3.0, None, None, None, 0, 3.0)]
    assert nearby_warehouse_locations(rows.limit(0)).count() == 0
