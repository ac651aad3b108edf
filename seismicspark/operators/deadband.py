"""Deadband filter: keep a value only if it differs enough from the last retained value.

Each decision depends on the previous one, so this cannot be expressed as a window function. Even so, a group
spanning several blocks is never collected into one task. Each block first computes a small transition table
from every possible first retained value to the resulting last retained value. Chaining these tables gives
each block its initial state.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismicspark.operators.ordered import BLOCK_COLUMN, OrderedGroups
from seismicspark.session import materialize


def _is_outside_deadband(value: float, reference: float | None, width: float) -> bool:
    """Return True if `reference` is None or at least `width` from `value`, using their decimal representations."""
    if reference is None:
        return True
    margin = abs(value - reference) - width
    if abs(margin) > 1e-9 * (1 + abs(value)):
        return margin > 0
    return abs(Decimal(repr(value)) - Decimal(repr(reference))) >= Decimal(repr(width))


def _compute_block_transitions(
    values: Iterable[float], width: float
) -> dict[float, float]:
    """Map each candidate first retained value, in input order, to the resulting last retained value.

    Only a new minimum or maximum can be the first value outside a deadband, and there are no further
    candidates once the values span twice the width.
    """
    candidates: list[float] = []
    candidates_by_state: dict[float, list[float]] = {}
    low, high = float("inf"), float("-inf")
    for value in values:
        exited_states = [
            state
            for state in candidates_by_state
            if _is_outside_deadband(value, state, width)
        ]
        moved_candidates = [
            candidate
            for state in exited_states
            for candidate in candidates_by_state.pop(state)
        ]
        if not low <= value <= high and high - low <= 2.001 * width:
            low, high = min(low, value), max(high, value)
            candidates.append(value)
            moved_candidates.append(value)
        if moved_candidates:
            candidates_by_state.setdefault(value, []).extend(moved_candidates)
    transitions = {
        candidate: state
        for state, merged in candidates_by_state.items()
        for candidate in merged
    }
    return {candidate: transitions[candidate] for candidate in candidates}


def _apply_block_transitions(
    transitions: dict[float, float], state: float | None, width: float
) -> float | None:
    """Return the last retained value after a block, given its `transitions` and the prior retained value `state`."""
    return next(
        (
            last
            for first, last in transitions.items()
            if _is_outside_deadband(first, state, width)
        ),
        state,
    )


def _compute_initial_values(
    groups: OrderedGroups, value_col: str, width: float
) -> DataFrame:
    """Return the last value retained in earlier blocks (`_kept`) for each group at a block boundary."""
    keys = list(groups.keys)
    order_by = list(groups.order)
    key_schema = groups.blocks.select(BLOCK_COLUMN, *keys).schema.toNullable().toDDL()

    def summarize_block(pdf: pd.DataFrame) -> pd.DataFrame:
        transitions = _compute_block_transitions(
            pdf.sort_values(order_by)[value_col].tolist(), width
        )
        return (
            pdf[[BLOCK_COLUMN, *keys]]
            .head(1)
            .assign(openings=[list(transitions)], endings=[list(transitions.values())])
        )

    def chain_transitions(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BLOCK_COLUMN)
        states = [None]
        for first_values, last_values in zip(pdf["openings"], pdf["endings"]):
            states.append(
                _apply_block_transitions(
                    dict(zip(first_values.tolist(), last_values.tolist())),
                    states[-1],
                    width,
                )
            )
        return pdf[[BLOCK_COLUMN, *keys]].assign(
            _kept=pd.array(states[:-1], dtype="Float64")
        )

    summaries = (
        groups.rows_at_edges()
        .groupBy(BLOCK_COLUMN, *keys)
        .applyInPandas(
            summarize_block,
            f"{key_schema}, openings array<double>, endings array<double>",
        )
    )
    return summaries.groupBy(*keys).applyInPandas(
        chain_transitions, f"{key_schema}, _kept double"
    )


def apply_deadband(
    groups: OrderedGroups, value_col: str, width: float
) -> OrderedGroups:
    """Keep each group's first row and every row whose `value_col` is at least `width` from the last retained value.

    `value_col` and the group keys must not be null.
    """
    keys = list(groups.keys)
    columns = groups.blocks.columns
    sort_keys = [(name, "ascending") for name in (*keys, *groups.order)]

    def filter_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(sort_keys)
        key_changes = [
            pc.not_equal(block[key][1:], block[key][:-1]).to_numpy() for key in keys
        ]
        is_group_start = np.append(True, np.any(key_changes, axis=0))
        keep_mask = np.zeros(len(block), bool)
        reference = None
        for index, (value, initial_value) in enumerate(
            zip(block[value_col].to_pylist(), block["_kept"].to_pylist())
        ):
            reference = initial_value if is_group_start[index] else reference
            if _is_outside_deadband(value, reference, width):
                keep_mask[index], reference = True, value
        return block.select(columns).filter(keep_mask)

    df = groups.one_block_per_task()
    if groups.block_count > 1:
        df = df.join(
            F.broadcast(_compute_initial_values(groups, value_col, width)),
            [BLOCK_COLUMN, *keys],
            "left",
        )
    else:
        df = df.withColumn("_kept", F.lit(None).cast("double"))
    # Single-row groups are always retained, so they bypass the Python UDF and stay in the JVM.
    df = df.withColumn(
        "_alone",
        (F.count("*").over(Window.partitionBy(BLOCK_COLUMN, *keys)) == 1)
        & F.isnull("_kept"),
    )
    filtered_df = (
        df.where("NOT _alone")
        .groupBy(BLOCK_COLUMN)
        .applyInArrow(filter_block, groups.blocks.schema)
    )
    retained_df = materialize(filtered_df.union(df.where("_alone").select(columns)))
    return replace(groups, blocks=retained_df, is_laid_out=False)
