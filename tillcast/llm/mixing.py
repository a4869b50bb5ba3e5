"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's token target, the solver finds those with the lowest KL divergence
from sampling every token once. The rates are exponential tilts: ``exp`` of the sum of the Lagrange multipliers of
a document's groups, capped at the repeat limit. The multipliers minimise a convex dual using damped Newton steps,
with Spark aggregating the objective, gradient and Hessian on each iteration. The rates are then rounded to integer
copy counts.

Other columns, such as language, can be held close to their current distribution. These are soft constraints, so
the source targets take precedence when they conflict.

Rates and rounding are computed from document sizes only, then applied to the documents through small tables of
multipliers and cutoffs. The text is therefore not shuffled unless the input contains duplicate rows.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from tillcast.joins import null_safe_join, create_literal_df
from tillcast.llm.columns import array_literal, nest_row, unnest_row
from tillcast.sources.workspace import materialize

log = logging.getLogger(__name__)

# Every group's target and multiplier are broadcast, so mixes with more groups than this are rejected.
MAX_GROUPS = 100_000

# A soft-constrained group may deviate from its target by this fraction of its size per unit of its multiplier.
_SLACK = 0.1
# A multiplier large enough to pin a rate at zero or at its cap, regardless of the other multipliers.
_PINNED = 200.0
_TOLERANCE, _MAX_STEPS = 1e-7, 200
# Target stratum size and maximum stratum count. The count takes precedence, to bound the broadcast cutoff table.
_STRATUM_DOCUMENTS, _MAX_STRATA = 5_000, 200_000
# For each rounding pass, the fraction of a document's size that may exceed the stratum's budget.
_OVERSHOOT_TOLERANCES = (0.0, 0.0, 0.5)


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating ``budget`` times the corpus size across the values of column ``by`` using ``weights``.

    Values are matched as strings. Null is a valid source, and sources without a weight are excluded. A document is
    sampled at most ``max_repeats`` times; any resulting shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float]
    by: str = "source"
    hold: Sequence[str] = ()
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_repeats < 1 or min(self.budget, 0, *self.weights.values()) < 0:
            raise ValueError(
                "max_repeats must be positive, and neither a weight nor the budget can be negative"
            )

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, float]:
        """Return the target token count for each source, given the source ``sizes``."""
        targets = dict.fromkeys(sizes, 0.0)
        weights = {
            source: self.weights[source]
            for source in sizes
            if self.weights.get(source, 0) > 0
        }
        remaining_budget = self.budget * sum(sizes.values())
        remaining_weight = sum(weights.values())
        # Sources with the lowest size-to-weight ratio hit the repeat limit, so allocate them first.
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            share = (
                remaining_budget
                * weights[source]
                / max(remaining_weight, weights[source])
            )
            targets[source] = float(min(share, self.max_repeats * sizes[source]))
            remaining_budget = remaining_budget - targets[source]
            remaining_weight = remaining_weight - weights[source]
        return targets


def plan_copies(docs: DataFrame, size: Column, config: MixConfig) -> DataFrame:
    """Add each document's ``size``, ``rate`` and ``copies``, and its source's ``source_size`` and ``target``.

    ``size`` is the document's token count, with null treated as 0. ``copies`` is the rate rounded up or down to bring
    each source as close to its target as document sizes allow. It depends on the data and the seed, not on row order.
    Rows with the same ``doc_id``, size and groups are duplicates: their copies are split among them, with any
    remainder going to the earliest rows.
    """
    plan = _build_sampling_plan(docs, size, config)
    return unnest_row(
        plan,
        {
            name: col(name)
            for name in ("size", "source_size", "target", "rate", "copies")
        },
    )


def mix_documents(docs: DataFrame, size: Column, config: MixConfig) -> DataFrame:
    """Resample ``docs``, emitting each row the number of times computed by :func:`plan_copies`."""
    return unnest_row(
        _build_sampling_plan(docs, size, config).select(
            "row", explode(array_repeat(lit(0), col("copies")))
        ),
        {},
    )


def _build_sampling_plan(docs: DataFrame, size: Column, config: MixConfig) -> DataFrame:
    group_cols = {
        f"value_{margin}": col(name).cast("string")
        for margin, name in enumerate([config.by, *config.hold])
    }
    df = nest_row(
        docs,
        doc_id=col("doc_id"),
        size=coalesce(size.cast("long"), lit(0)),
        **group_cols,
    )
    df = df.withColumn(
        "draw",
        xxhash64(lit(config.seed), to_json(struct("doc_id", "size", *group_cols))),
    )
    sizes = materialize(
        df.groupBy(*group_cols, "size", "draw").agg(count("*").alias("repeats")),
        "mix-sizes",
    )
    # Documents in the same groups have the same rate, so the dual needs only their totals.
    aggregations = F.sum(col("size") * col("repeats")).alias("size"), count("*").alias(
        "documents"
    )
    cells = materialize(sizes.groupBy(*group_cols).agg(*aggregations), "mix-cells")
    groups = _collect_groups(cells, list(group_cols), config)
    multipliers = _solve_dual(
        materialize(_add_group_indices(cells, groups, len(group_cols)), "mix-groups"),
        groups,
        config.max_repeats,
    )

    def get_source_field(field: str, element_type: str) -> Column:
        return array_literal([getattr(group, field) for group in groups], element_type)[
            col("groups")[0]
        ]

    n_docs = sum(group.documents for group in groups if group.margin == 0)
    n_strata = ceil(
        get_source_field("documents", "long")
        / max(_STRATUM_DOCUMENTS, n_docs / _MAX_STRATA)
    )
    rate_cols = {
        "source_size": get_source_field("size", "long"),
        "target": get_source_field("target", "double"),
        "rate": _sampling_rate(_log_sampling_rate(multipliers), config.max_repeats),
        "stratum": pmod("draw", n_strata) * len(groups) + col("groups")[0],
    }

    def add_rates(input_df: DataFrame) -> DataFrame:
        return _add_group_indices(input_df, groups, len(group_cols)).withColumns(
            rate_cols
        )

    cutoffs = materialize(_compute_cutoffs(add_rates(sizes)), "mix-cutoffs")
    all_unique = sizes.filter("repeats > 1").isEmpty()
    ranked = (
        df.withColumns({"repeats": lit(1), "turn": lit(0)})
        if all_unique
        else _rank_duplicates(df)
    )
    return _add_copy_counts(add_rates(ranked), cutoffs)


class _Group(NamedTuple):
    """Totals for documents sharing a column ``value``. ``margin`` is 0 for the source, 1 and up for ``hold`` columns."""

    margin: int
    value: str | None
    size: int
    documents: int
    target: float


def _collect_groups(
    cells: DataFrame, columns: list[str], config: MixConfig
) -> list[_Group]:
    exploded = cells.select(
        posexplode(array(*columns)).alias("margin", "value"), "size", "documents"
    )
    group_totals = exploded.groupBy("margin", "value").agg(
        F.sum("size").alias("size"), F.sum("documents")
    )
    groups = group_totals.orderBy("margin", "value").take(MAX_GROUPS + 1)
    if len(groups) > MAX_GROUPS:
        raise ValueError(
            f"A mix can balance at most {MAX_GROUPS} sources and held values"
        )
    sizes = {group.value: group.size for group in groups if group.margin == 0}
    targets = config.targets(sizes)
    scale = sum(targets.values()) / max(sum(sizes.values()), 1)
    return [
        _Group(*group, scale * group.size if group.margin else targets[group.value])
        for group in groups
    ]


def _add_group_indices(
    df: DataFrame, groups: list[_Group], n_margins: int
) -> DataFrame:
    """Add ``groups``, an array of each row's group indices, with the source group first."""
    for margin in range(n_margins):
        lookup_rows = [
            (group.value, index)
            for index, group in enumerate(groups)
            if group.margin == margin
        ]
        lookup = create_literal_df(
            df.sparkSession, lookup_rows, f"value_{margin} string, group_{margin} int"
        )
        df = null_safe_join(df, broadcast(lookup), [f"value_{margin}"])
    index_cols = [f"group_{margin}" for margin in range(n_margins)]
    return df.withColumn("groups", array(*index_cols)).drop(*index_cols)


def _log_sampling_rate(multipliers: np.ndarray) -> Column:
    multiplier_array = array_literal(multipliers.tolist(), "double")
    return aggregate(
        "groups", lit(0.0), lambda acc, group: acc + multiplier_array[group]
    )


def _sampling_rate(log_rate: Column, max_repeats: int) -> Column:
    # Round off floating-point noise, which depends on Spark's summation order.
    return when(log_rate >= math.log(max_repeats), float(max_repeats)).otherwise(
        F.round(exp(log_rate), 9)
    )


def _solve_dual(cells: DataFrame, groups: list[_Group], max_repeats: int) -> np.ndarray:
    """Return the multipliers that minimise the dual. A step that increases it is retried with more damping."""
    if not groups:
        return np.zeros(0)
    size = np.array([max(group.size, 1) for group in groups], np.float64)
    target = np.array([group.target for group in groups])
    is_soft = np.array([group.margin > 0 for group in groups])
    penalty = _SLACK * size * is_soft

    def evaluate_dual(
        multipliers: np.ndarray,
    ) -> tuple[float, np.ndarray, tuple[np.ndarray, ...]]:
        row, column, tokens, curvature, potential = _compute_moments(
            cells, multipliers, max_repeats
        )
        is_diagonal = row == column
        objective = (
            potential[is_diagonal & ~is_soft[row]].sum()
            - multipliers @ target
            + penalty @ multipliers**2 / 2
        )
        gradient = (
            np.bincount(row[is_diagonal], tokens[is_diagonal], len(groups))
            - target
            + penalty * multipliers
        )
        return objective, gradient, (row, column, curvature)

    log_ratio = np.log(np.maximum(target, 1e-300) / size)
    multipliers = np.select(
        [is_soft, target == 0, target >= max_repeats * size],
        [0.0, -_PINNED, _PINNED],
        log_ratio,
    )
    (objective, gradient, hessian), damping = evaluate_dual(multipliers), 1e-6
    for step in range(_MAX_STEPS):
        error = np.abs(gradient / size).max()
        log.info(
            "After %d Newton steps the targets are missed by at most %.2g", step, error
        )
        if error < _TOLERANCE:
            return multipliers
        candidate = multipliers - _newton_step(
            hessian, penalty + damping * size, gradient
        )
        result = evaluate_dual(candidate)
        if result[0] <= objective + 1e-12 * size.sum():
            multipliers, (objective, gradient, hessian), damping = (
                candidate,
                result,
                max(damping / 10, 1e-9),
            )
        else:
            damping = max(damping * 10, 1e-2)
    raise ArithmeticError(
        f"Entropy balancing has not converged after {_MAX_STEPS} steps"
    )


def _compute_moments(
    cells: DataFrame, multipliers: np.ndarray, max_repeats: int
) -> list[np.ndarray]:
    """Aggregate the terms of the dual and its derivatives for each pair of groups that share documents."""
    log_rate = col("tilt")
    log_cap = math.log(max_repeats)
    tokens = col("size") * exp(least(log_rate, lit(log_cap)))
    # The rate is constant above the cap, so the dual is linear there.
    terms = (
        tokens,
        when(log_rate < log_cap, tokens).otherwise(0.0),
        tokens * (1 + greatest(log_rate - log_cap, lit(0.0))),
    )
    exploded = cells.withColumn("tilt", _log_sampling_rate(multipliers)).withColumn(
        "one", explode("groups")
    )
    pairs = exploded.withColumn("other", explode("groups")).groupBy("one", "other")
    sums = pairs.agg(
        *(F.sum(term).alias(f"sum_{index}") for index, term in enumerate(terms))
    ).toArrow()
    return [
        column.to_numpy()
        for column in sums.sort_by(
            [("one", "ascending"), ("other", "ascending")]
        ).columns
    ]


def _newton_step(
    hessian: tuple[np.ndarray, ...], ridge: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve (``hessian`` + ``ridge``) x = ``gradient`` by conjugate gradients, which keeps the matrix sparse."""
    row, column, entries = hessian
    diagonal = np.bincount(row, entries * (row == column), len(ridge)) + ridge
    step, residual = np.zeros(len(ridge)), gradient
    direction = residual / diagonal
    initial_norm_sq = norm_sq = residual @ direction
    for _ in range(2 * len(ridge)):
        matvec = (
            np.bincount(row, entries * direction[column], len(ridge))
            + ridge * direction
        )
        alpha = norm_sq / (direction @ matvec)
        step = step + alpha * direction
        residual = residual - alpha * matvec
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        if norm_sq <= 1e-24 * initial_norm_sq:
            break
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return step


def _rank_duplicates(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the number of rows with the same ``draw``, and ``turn``, each row's 0-based rank among them.

    To avoid skew, duplicates are numbered per input partition, so no window holds more rows than that partition did.
    """
    origin_cols = {
        "part": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    indexed = materialize(df.withColumns(origin_cols), "mix-rows")
    join_keys = ["draw", "part"]
    window = Window.partitionBy("draw")
    offset = F.sum("count").over(window.orderBy("part")) - col("count")
    offsets = (
        indexed.groupBy(*join_keys)
        .count()
        .withColumns({"earlier": offset, "repeats": F.sum("count").over(window)})
    )
    local_rank = (
        row_number().over(Window.partitionBy(*join_keys).orderBy("position")) - 1
    )
    return indexed.join(offsets, join_keys).withColumn(
        "turn", col("earlier") + local_rank
    )


def _add_rounding_priority(df: DataFrame) -> DataFrame:
    """Add ``owed``, each row's share of an extra copy, and ``place``, its priority for rounding up (lowest first).

    The fractional rates of duplicates are pooled and allocated in rank order, so at most one of them is left with
    a partial copy. Priorities follow Pareto sampling (Rosen, 1997), with these fractions as inclusion probabilities.
    """
    fraction = col("owed")
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    priority = when(
        (fraction > 0) & (fraction < 1),
        try_divide(uniform * (1 - fraction), (1 - uniform) * fraction),
    )
    return df.withColumn("owed", _pooled_fraction() - col("turn")).withColumn(
        "place", priority
    )


def _pooled_fraction() -> Column:
    return col("repeats") * (col("rate") - floor("rate"))


def _fits_budget(tokens: Column, pass_index: int) -> Column:
    return tokens <= col(f"room_{pass_index}") + _OVERSHOOT_TOLERANCES[
        pass_index
    ] * col("size")


def _compute_cutoffs(sizes: DataFrame) -> DataFrame:
    """Compute the available token budget (``room``) and priority cutoff (``last``) for each ``stratum`` and pass.

    Each source is split into strata with independent budgets. Documents receive an extra copy in priority order
    while the running total fits the budget. Later passes fill the remainder with shorter documents, and the final
    pass may overshoot if that gets closer to the target.
    """
    candidates = _add_rounding_priority(
        sizes.withColumn("turn", floor(_pooled_fraction()))
    ).filter(col("place").isNotNull())
    window = Window.partitionBy("stratum").orderBy("place", "size")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size, selected, output_cols = col("size"), lit(False), []
    for pass_index in range(len(_OVERSHOOT_TOLERANCES)):
        budget_col = f"room_{pass_index}"
        cutoff_col = f"last_{pass_index}"
        candidates = candidates.withColumn(
            budget_col,
            F.sum((col("owed") - selected.cast("int")) * size).over(full_window),
        )
        eligible = ~selected & _fits_budget(size, pass_index)
        running_total = F.sum(when(eligible, size)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        candidates = candidates.withColumn(
            cutoff_col,
            when(eligible & _fits_budget(running_total, pass_index), col("place")),
        )
        selected, output_cols = selected | col(cutoff_col).isNotNull(), [
            *output_cols,
            budget_col,
            cutoff_col,
        ]
    return candidates.groupBy("stratum").agg(
        *(F.max(name).alias(name) for name in output_cols)
    )


def _add_copy_counts(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``copies``. ``cutoffs`` is safe to broadcast: at most ``_MAX_STRATA + MAX_GROUPS`` rows of seven numbers."""
    round_up = col("owed") >= 1
    for pass_index in range(len(_OVERSHOOT_TOLERANCES)):
        round_up |= _fits_budget(col("size"), pass_index) & (
            col("place") <= col(f"last_{pass_index}")
        )
    copies = floor("rate").cast("int") + round_up.eqNullSafe(True).cast("int")
    return (
        _add_rounding_priority(df)
        .join(broadcast(cutoffs), "stratum", "left")
        .withColumn("copies", copies)
    )
