from __future__ import annotations

from unittest import mock

import numpy as np

from seismicspark.functions.sphere import point_columns
from seismicspark.operators import linkage
from seismicspark.session import materialize
from tests.support import frame, haversine_km, collect_sorted_rows


def test_links_small_cliques_without_materializing_position_pairs(spark):
    linker = linkage.Linkage(5)
    positions = np.random.default_rng(1).uniform(10, 10.2, (600, 2))
    rows = [
        {"latitude": latitude, "longitude": longitude}
        for latitude, longitude in positions
    ]
    points_df = frame(spark, rows, "latitude double, longitude double").select(
        "*", *point_columns()
    )
    points_df = materialize(points_df.withColumn("clique", linker.clique()))
    with mock.patch.object(
        linkage, "materialize_measured", wraps=linkage.materialize_measured
    ) as materialize_spy:
        links = set(collect_sorted_rows(linker.links(points_df)))
    assert materialize_spy.call_count == 1

    latitudes, longitudes, cliques = map(
        np.array,
        zip(*collect_sorted_rows(points_df, "latitude", "longitude", "clique")),
    )
    left_indices, right_indices = np.nonzero(
        haversine_km(latitudes[:, None], longitudes[:, None], latitudes, longitudes)
        <= 5
    )
    assert links == {
        (left, right)
        for left, right in zip(cliques[left_indices], cliques[right_indices])
        if left < right
    }
