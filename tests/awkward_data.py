"""Synthetic test data with the skew and edge cases that break distributed jobs.

One hot position, ID, project and feed each account for about a third of their table. Swarms straddle the north
pole, the antimeridian and (0, 0). The data also has duplicate rows and ties in event time, magnitude and arrival time.
"""

from __future__ import annotations

import random
from pathlib import Path

from seismicspark.functions.times import HOUR_MS
from tests.support import (
    NEW_YEAR_EPOCH_MS,
    make_delivery,
    make_event,
    feature,
    response,
    write_data_dir,
)

HOT_SPOT = (30.0, 40.0, 2.5)
_CENTRES = [(30.0, 40.0), (30.3, 40.0), (180.0, -17.0), (0.0, 0.0)]
_EDGE_CASE_POSITIONS = [
    (),
    (1, 2),
    (1, None, 3),
    (200, 5, 1),
    (-0.0, 0.0, 0),
    (0.0, -0.0, 0),
    (5, 5, -1),
]
_PLACES = [
    "1 km N of A, Alpha",
    "Alpha",
    "B, C,  Beta ",
    "beta",
    "Nowhere,",
    "",
    None,
    "D, Ça",
    "D, Ça",
]


def _random_position(rng: random.Random, spread: float = 0.15) -> tuple:
    draw = rng.random()
    if draw < 0.3:
        return HOT_SPOT
    if draw < 0.35:
        return rng.choice(_EDGE_CASE_POSITIONS)
    if draw < 0.45:
        return (
            round(rng.uniform(-180, 180), 3),
            min(90.0, round(rng.gauss(89.95, spread), 3)),
            10.0,
        )
    longitude, latitude = (
        round(rng.gauss(degrees, spread), 3) for degrees in rng.choice(_CENTRES)
    )
    return (
        round(longitude - 360 if longitude > 180 else longitude, 3),
        latitude,
        rng.choice([0.0, 5.0, 33.3]),
    )


def _random_properties(rng: random.Random) -> dict:
    return {
        "mag": rng.choice(
            [
                None,
                -3.0,
                0.5,
                1.0,
                2.0,
                2.3,
                2.5,
                2.5,
                2.675,
                3.05,
                4.5,
                4.5,
                5.0,
                6.5,
                7.0,
                11.0,
            ]
        ),
        "time": rng.choice(
            [None, -1, 4102444800000]
            + [NEW_YEAR_EPOCH_MS + rng.randrange(-90, 90) * 6 * HOUR_MS] * 40
        ),
        "updated": rng.choice([None, 1, 2, 3]),
        "place": rng.choice(_PLACES),
        "sig": rng.choice([None, -1, 0, 5, 77, 1000, 1001]),
        "tsunami": rng.choice([None, 0, 0, 1, 2]),
        "net": rng.choice([None, "", "a", "a", "a-b", "b"]),
        "code": rng.choice([None, "c", "b-c", "007", "7"]),
        "status": rng.choice(
            [
                None,
                "automatic",
                "AUTOMATIC",
                "automatic",
                "reviewed",
                "Reviewed",
                "deleted",
            ]
        ),
        "type": rng.choice(
            [None, "earthquake", "earthquake", "Earthquake", "quarry blast"]
        ),
        "sources": rng.choice([None, "", ",a,", ", a ,b,a,"]),
        "types": rng.choice([None, ",origin,", ",origin,\tphases,"]),
    }


def write_edge_case_folder(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    stored_events = [
        make_event(
            f"e{i}",
            _random_position(rng),
            ids=rng.choice(
                [None, ",hub,", f",e{i + 1},", f", e{i + 1} ,e{i},", f",t{i // 3},"]
            ),
            magtype=rng.choice([None, "ml", "ML", "mb", "mw"]),
            **_random_properties(rng),
        )
        for i in range(900)
    ]
    event_versions = [
        make_event(
            rng.choice(["e1", "e1", "e2", None]),
            _random_position(rng),
            **_random_properties(rng),
        )
        for _ in range(400)
    ]
    malformed_events = [
        {**stored_events[3], "id": "u", "coordinates": text}
        for text in (None, "[1, 2", '["1", 2, 3]')
    ]
    raw_events = (
        stored_events[:800] + stored_events[:30] + event_versions + malformed_events
    )

    sites = []
    for i in range(150):
        longitude, latitude, *_ = (*_random_position(rng, spread=0.6), None, None)
        project_id = rng.choice([None, 1, 1, i % 9, i % 9])
        sites.append(
            {
                "site_id": i,
                "project_id": project_id,
                "latitude": latitude,
                "longitude": longitude,
            }
        )

    def random_event_id() -> str:
        return rng.choice(
            ["e1", f"e{rng.randrange(800, 1000)}", f"e{rng.randrange(850, 950)}"]
        )

    deliveries = [
        make_delivery(
            i,
            random_event_id(),
            _random_position(rng),
            hours=rng.randrange(0, 240, 3),
            **_random_properties(rng),
        )
        for i in range(600)
    ]
    deliveries += deliveries[:20] + [
        make_delivery(600, None),
        {**make_delivery(601, "e5"), "properties": None},
    ]

    def random_features() -> list[dict]:
        return [
            feature(random_event_id(), _random_position(rng), **_random_properties(rng))
            for _ in range(rng.randrange(4))
        ]

    responses = [
        response(
            i,
            rng.choice(
                [
                    random_features(),
                    random_features(),
                    random_features(),
                    None,
                    "{}",
                    '{"features": [',
                ]
            ),
            status=rng.choice([200] * 8 + [None, 500]),
            url=rng.choice(["busy", "busy", "quiet", f"rare{i % 3}"]),
        )
        for i in range(150)
    ]
    return write_data_dir(
        folder,
        stored_earthquakes=stored_events,
        raw_earthquakes=raw_events,
        building_sites=sites,
        feed_features=deliveries,
        feed_responses=responses + responses[:10],
    )
