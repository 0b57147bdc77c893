"""Count the rows each filter in a chain removes, for every filter order, in a single pass over the corpus.

The corpus is aggregated to row counts per part and failure bitmask (the exact set of filters a row fails). The rows
remaining after a step depend only on the set of filters applied so far, so the counts for all subsets are computed in
one Gray-code traversal. The counts for any step of any order are then the difference between two subsets' counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, lit, when
from pyspark.sql.types import StructType

from seesaw.llm.arrays import RaggedArray
from seesaw.llm.frames import select_as
from seesaw.workspace import ship_library

# Bounds task memory per part: at most 256 failure bitmasks, 256 subsets and 40,320 orders.
MAX_FILTERS = 8

_STATE_COLUMNS = ("part", "subset", "survivors")


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    part: Column | str,
    kinds: Mapping[str, Column] | None = None,
    orders: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Run ``compute_subset_counts``, then ``compute_step_counts``. Each filter is a condition true for failing rows.

    Null conditions are treated as false. Duplicate rows are all counted, a null part forms its own group, and columns
    not referenced by any condition are ignored. Empty input has no parts and returns an empty result.
    """
    return compute_step_counts(
        compute_subset_counts(df, filters, part, kinds), list(filters), orders
    )


def compute_subset_counts(
    df: DataFrame,
    filters: Mapping[str, Column],
    part: Column | str,
    kinds: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count the passing rows (``survivors``) per ``part`` and filter ``subset``, in total and for each of ``kinds``.

    ``subset`` is a bitmask in which ``1 << i`` represents the i-th filter. Rows are pre-aggregated before the shuffle,
    so a part can be any size.
    """
    kinds = kinds or {}
    if not 0 < len(filters) <= MAX_FILTERS or set(kinds) & set(_STATE_COLUMNS):
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, and no kind named like one of {_STATE_COLUMNS}"
        )
    failure_mask = sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(filters.values())
    )
    count_columns = ["survivors", *kinds]
    num_filters = len(filters)
    masks_df = select_as(
        df, part=part, subset=failure_mask.cast("long"), survivors=lit(True), **kinds
    )
    masks_df = masks_df.groupBy("part", "subset").agg(
        *(count_if(name).alias(name) for name in count_columns)
    )

    def count_subsets(group: pa.Table) -> pa.Table:
        subset_counts = count_subset_survivors(
            group["subset"].to_numpy(),
            np.transpose([group[name] for name in count_columns]),
            num_filters,
        )
        keys = {
            "part": pa.repeat(group["part"][0], len(subset_counts)),
            "subset": np.arange(len(subset_counts)),
        }
        return pa.table(keys | dict(zip(count_columns, subset_counts.T, strict=True)))

    ship_library(df.sparkSession)
    return masks_df.groupBy("part").applyInArrow(
        count_subsets, masks_df.schema.toNullable()
    )


def count_subset_survivors(
    masks: np.ndarray, counts: np.ndarray, num_filters: int
) -> np.ndarray:
    """For each filter subset, sum ``counts`` over the failure bitmasks that include none of its filters.

    Each Gray-code step toggles one filter. A bitmask's counts are subtracted from the running total when it first fails
    an active filter, and added back once it no longer fails any.
    """
    subset_counts = np.empty((1 << num_filters, counts.shape[1]), np.int64)
    active_failures = np.zeros(len(masks), np.int64)
    subset = 0
    subset_counts[0] = survivors = counts.sum(axis=0)
    for step in range(1, len(subset_counts)):
        toggled_bit = step & -step
        subset ^= toggled_bit
        fails_filter = masks & toggled_bit != 0
        if subset & toggled_bit:
            survivors -= counts[fails_filter & (active_failures == 0)].sum(axis=0)
            active_failures += fails_filter
        else:
            active_failures -= fails_filter
            survivors += counts[fails_filter & (active_failures == 0)].sum(axis=0)
        subset_counts[subset] = survivors
    return subset_counts


def compute_step_counts(
    subset_counts_df: DataFrame,
    filter_names: Sequence[str],
    orders: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row per part, ``filter_order`` and ``step``, including zero counts.

    ``orders`` defaults to all permutations of the filters. ``kept`` counts the rows remaining after the step's
    ``filter``, ``removed`` the rows it dropped, and ``<kind>_lost`` the dropped rows of each kind. ``redundant`` counts
    rows that fail the filter but were dropped earlier, and ``unique_fails`` counts rows that fail only this filter.
    ``shapley`` is the number of rows the filter removes, summed over all permutations, which equals its Shapley value
    times the number of permutations.
    """
    orders = [
        list(order)
        for order in (permutations(filter_names) if orders is None else orders)
    ]
    if not orders or any(sorted(order) != sorted(filter_names) for order in orders):
        raise ValueError(
            f"one or more orders are needed, each naming every one of {list(filter_names)} once"
        )
    filter_indices = np.array(
        [[filter_names.index(name) for name in order] for order in orders]
    )
    kinds = [name for name in subset_counts_df.columns if name not in _STATE_COLUMNS]

    def compute_step_deltas(group: pa.Table) -> pa.Table:
        group, filter_bits = group.sort_by("subset"), 1 << filter_indices.ravel()
        applied_masks = np.cumsum(1 << filter_indices, axis=1).ravel()
        survivors = group["survivors"].to_numpy()
        remaining = {name: group[name].to_numpy() for name in ("survivors", *kinds)}
        removed = {
            name: counts[applied_masks - filter_bits] - counts[applied_masks]
            for name, counts in remaining.items()
        }
        filter_orders = RaggedArray.of_lengths(
            np.array(filter_names)[filter_indices.ravel()],
            np.full(len(filter_indices), len(filter_names)),
        )
        return pa.table(
            {
                "part": pa.repeat(group["part"][0], filter_indices.size),
                "filter_order": filter_orders.take(filter_orders.owners).to_arrow(),
                "step": np.bitwise_count(applied_masks).astype(np.int32),
                "filter": filter_orders.values,
                "kept": survivors[applied_masks],
                "removed": removed["survivors"],
                "redundant": survivors[0]
                - survivors[filter_bits]
                - removed["survivors"],
                "unique_fails": survivors[-1 - filter_bits] - survivors[-1],
                **{f"{kind}_lost": removed[kind] for kind in kinds},
                "shapley": _sum_over_permutations(survivors, len(filter_names))[
                    filter_indices.ravel()
                ],
            }
        )

    count_columns = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *(f"{kind}_lost" for kind in kinds),
        "shapley",
    ]
    fields_ddl = "filter_order array<string>, step int, filter string, " + ", ".join(
        f"`{name}` long" for name in count_columns
    )
    ship_library(subset_counts_df.sparkSession)
    schema = StructType(
        [subset_counts_df.schema["part"], *StructType.fromDDL(fields_ddl)]
    )
    return subset_counts_df.groupBy("part").applyInArrow(compute_step_deltas, schema)


def find_cheapest_orders(
    subset_counts_df: DataFrame, costs: Mapping[str, float]
) -> DataFrame:
    """Return each part's ``filter_order`` with the lowest ``cost``, and the ``given_cost`` of the order as listed.

    ``costs`` maps each filter to its cost per input row, in the order used to compute the subset counts. All orders
    keep the same rows, so the cheapest is a shortest path through the subsets. Ties go to the filter listed first.
    """
    filter_names = list(costs)
    row_costs = [float(row_cost) for row_cost in costs.values()]

    def find_shortest_path(group: pa.Table) -> pa.Table:
        survivors = group.sort_by("subset")["survivors"].to_pylist()
        if len(survivors) != 1 << len(filter_names):
            raise ValueError(
                f"{len(survivors)} states do not belong to {len(filter_names)} filters"
            )
        # Maps each subset of applied filters to the minimum cost and best order of the remaining filters.
        best_suffix = {len(survivors) - 1: (0.0, ())}
        for subset in reversed(range(len(survivors) - 1)):
            suffixes = {
                i: best_suffix[subset | 1 << i]
                for i in range(len(filter_names))
                if not subset >> i & 1
            }
            candidates = (
                (row_costs[i] * survivors[subset] + cost, (i, *rest))
                for i, (cost, rest) in suffixes.items()
            )
            best_suffix[subset] = min(candidates)
        cost, order = best_suffix[0]
        given_cost = sum(
            row_cost * survivors[(1 << i) - 1] for i, row_cost in enumerate(row_costs)
        )
        result = {
            "filter_order": [[filter_names[i] for i in order]],
            "cost": [cost],
            "given_cost": [given_cost],
        }
        return pa.table({"part": group["part"][:1]} | result)

    fields = StructType.fromDDL(
        "filter_order array<string>, cost double, given_cost double"
    )
    return subset_counts_df.groupBy("part").applyInArrow(
        find_shortest_path, StructType([subset_counts_df.schema["part"], *fields])
    )


def _sum_over_permutations(survivors: np.ndarray, num_filters: int) -> np.ndarray:
    """Sum the rows each filter removes over all permutations.

    A filter runs directly after a given set of k other filters in k! (n - 1 - k)! permutations.
    """
    weights = np.array(
        [
            math.factorial(size) * math.factorial(num_filters - 1 - size)
            for size in range(num_filters)
        ]
    )

    def sum_removed(bit: int) -> int:
        prior_subsets = np.flatnonzero(np.arange(len(survivors)) & bit == 0)
        return weights[np.bitwise_count(prior_subsets)] @ (
            survivors[prior_subsets] - survivors[prior_subsets + bit]
        )

    return np.array([sum_removed(1 << i) for i in range(num_filters)])
