"""Deduplicate site positions so results are computed once per position, then join them back to the sites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seismicspark.functions.coordinates import EPICENTRE_COLUMNS, has_valid_epicentre
from seismicspark.functions.sphere import PROBE_COLUMNS, point_columns
from seismicspark.operators.skew import salted_join


def build_site_probes(sites: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return one probe per distinct combination of valid site position and `extra_keys`."""
    return (
        sites.filter(has_valid_epicentre())
        .select(*EPICENTRE_COLUMNS, *extra_keys)
        .distinct()
        .select("*", *point_columns(PROBE_COLUMNS))
    )


def join_to_sites(
    sites: DataFrame,
    results: DataFrame,
    how: str = "inner",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join the results computed for the probes from `build_site_probes` back to the sites."""
    return salted_join(sites, results, [*EPICENTRE_COLUMNS, *extra_keys], how)
