"""Mix sources to target weights by entropy balancing (Hainmueller, 2012). No Python on executors.

Each document gets a sampling *rate*, its expected number of copies. Subject to per-source token
targets and a cap, the rates that minimize relative entropy to one copy per document are
``min(cap, exp(tilt * size))``, with one tilt per source. The tilts minimize the convex dual, whose
Hessian is diagonal because sources are disjoint. Each Newton step takes one aggregation.

Rates are then rounded to copy counts. Each document gets the integer part of its rate. Documents
are then rounded up, in a random order that favours large fractional parts, until the source's
target is met (Pareto sampling, Rosén, 1997). Independent Bernoulli sampling would miss the target
of a small source by many documents.
"""

import json
import math
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    exp,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from salesprep.llm.columns import unique_column_name
from salesprep.sources.scratch import materialize

_MAX_NEWTON_STEPS = 100
_PLAN_SCHEMA = (
    "source:string, size:long, target:double, bands:long, tilt:double, cutoff:double"
)


@dataclass
class _SourcePlan:
    """Sampling parameters for a source. Documents with a priority below ``cutoff`` round up."""

    source: str | None
    size: int
    target: float
    bands: int
    tilt: float = 0.0
    cutoff: float = 0.0


@dataclass
class _TiltSolver:
    """Newton solver for one tilt, bracketed because the cap makes the function non-smooth."""

    plan: _SourcePlan
    low: float
    high: float

    def step(self, tokens: float, slope: float) -> bool:
        """Update the tilt from its token count and derivative. Return False once converged."""
        plan = self.plan
        if math.isclose(tokens, plan.target, rel_tol=1e-11, abs_tol=0.25):
            return False
        if tokens < plan.target:
            self.low = plan.tilt
        else:
            self.high = plan.tilt
        # The token count grows roughly exponentially with the tilt, so step in log space.
        newton_tilt = (
            plan.tilt + math.log(plan.target / tokens) * tokens / slope
            if slope
            else math.nan
        )
        midpoint = math.copysign(math.sqrt(self.low * self.high), self.low)
        plan.tilt = newton_tilt if self.low < newton_tilt < self.high else midpoint
        return True


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    *,
    size_column: str = "size",
    source_column: str = "source",
    id_column: str = "doc_id",
    epochs: float = 1.0,
    max_copies: int = 3,
    length_power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add per-source ``source_size`` and ``target``, and per-document ``rate`` and ``copies``.

    A budget of ``epochs`` times the sources' total tokens is allocated by
    :func:`compute_capped_targets`. Each source's sampled tokens are within half a document of its
    target. Entropy is measured per document, so the rates of long documents change the most;
    ``length_power=0`` measures it per token, giving all documents in a source the same rate.

    Null is treated as a regular source. A source without a weight gets zero copies and a null
    ``source_size``. Null or negative sizes count as 0. Random draws depend only on id, size and
    seed, so results are deterministic and duplicate rows get equal copy counts. The new columns
    replace any of the same name; others pass through without a shuffle. Empty input gives empty
    output. Only one row per entry of ``weights`` is collected or broadcast.
    """
    size = greatest(col(size_column).cast("long"), lit(0))
    source = col(source_column).cast("string")
    draw = (
        shiftrightunsigned(xxhash64(id_column, size, lit(seed)), 12) + 0.5
    ) / 2.0**52
    sizes_df = materialize(
        docs.select(source.alias("source"), size.alias("size"), draw.alias("draw"))
    )
    rates = _SamplingRates(max_copies, length_power)

    # Documents with the same source and size share a rate, so the solver only needs their count.
    histogram_df = materialize(
        sizes_df.groupBy("source", "size").agg(count("*").alias("docs"))
    )
    plans = _solve_tilts(histogram_df, weights, epochs, rates)
    _set_cutoffs(sizes_df, plans, rates)

    plan_column = unique_column_name(docs, "plan")
    plan = col(plan_column)
    rate = rates.of(plan, size)
    rounds_up = (rate % 1 > 0) & (_rounding_priority(plan, rate, draw) < plan["cutoff"])
    new_columns = {
        "source_size": plan["size"],
        "target": zeroifnull(plan["target"]),
        "rate": rate,
        "copies": (floor(rate) + rounds_up.cast("int")).cast("int"),
    }
    return (
        _with_plans(docs, source, plans.values(), plan_column)
        .withColumns(new_columns)
        .drop(plan_column)
    )


def replicate_rows(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, dropping rows with zero copies."""
    temp_column = unique_column_name(mixed_df, "copy")
    return mixed_df.withColumn(
        temp_column, explode(array_repeat(lit(0), "copies"))
    ).drop(temp_column)


def compute_capped_targets[Source](
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_copies: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_copies`` times a size."""
    targets = dict.fromkeys(sizes, 0.0)
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights[source] > 0
    }
    budget = Fraction(total)
    weight_sum = sum(active_weights.values())
    # Sources reach their cap in ascending order of size-to-weight ratio.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        share = min(
            budget * active_weights[source] / weight_sum, max_copies * sizes[source]
        )
        targets[source], budget, weight_sum = (
            float(share),
            budget - share,
            weight_sum - active_weights[source],
        )
    return targets


@dataclass(frozen=True)
class _SamplingRates:
    """Computes a document's capped sampling rate from its size and its source's tilt."""

    cap: int
    length_power: float

    def lever(self, size: Column) -> Column:
        return F.pow(size, self.length_power)

    def of(self, plan: Column, size: Column) -> Column:
        capped_rate = least(exp(plan["tilt"] * self.lever(size)), lit(float(self.cap)))
        return when(plan["target"] > 0, capped_rate).otherwise(0.0)


def _solve_tilts(
    histogram_df: DataFrame,
    weights: Mapping[str | None, float],
    epochs: float,
    rates: _SamplingRates,
) -> dict[str | None, _SourcePlan]:
    """Compute each weighted source's token target and solve for the tilt that meets it."""
    plan = col("plan")
    size = col("size")
    source = col("source")
    tokens = col("docs") * size
    size_factor = rates.lever(size)

    def aggregate_by_source(
        plans: Iterable[_SourcePlan], *aggregates: Column
    ) -> dict[str | None, tuple]:
        planned_df = _with_plans(histogram_df, source, plans, "plan").filter(
            plan.isNotNull()
        )
        return {
            row[0]: row[1:]
            for row in planned_df.groupBy("source").agg(*aggregates).collect()
        }

    source_stats = aggregate_by_source(
        [_SourcePlan(name, 0, 0.0, 0) for name in weights],
        F.sum(tokens),
        F.sum("docs"),
        F.min(when(size > 0, size_factor)),
        try_divide(F.sum(tokens * size_factor), F.sum(tokens)),
        F.max(size_factor),
    )
    sizes = {name: stats[0] for name, stats in source_stats.items()}
    targets = compute_capped_targets(
        sizes, weights, epochs * sum(sizes.values()), rates.cap
    )
    plans, solvers = {}, {}
    for name, (
        token_count,
        doc_count,
        min_factor,
        mean_factor,
        max_factor,
    ) in source_stats.items():
        plans[name] = _SourcePlan(
            name, token_count, targets[name], math.isqrt(doc_count)
        )
        if targets[name] >= rates.cap * token_count > 0:
            plans[name].tilt = rates.cap / min_factor
        elif targets[name] > 0:
            log_ratio = math.log(targets[name] / token_count)
            plans[name].tilt = log_ratio / mean_factor
            solvers[name] = _TiltSolver(
                plans[name], *sorted([log_ratio / max_factor, log_ratio / min_factor])
            )

    rate = rates.of(plan, size)
    slope = when(rate < rates.cap, tokens * rate * size_factor).otherwise(0.0)
    for _ in range(_MAX_NEWTON_STEPS):
        if not solvers:
            return plans
        totals = aggregate_by_source(
            map(plans.get, solvers), F.sum(tokens * rate), F.sum(slope)
        )
        solvers = {
            name: solver
            for name, solver in solvers.items()
            if solver.step(*totals[name])
        }
    raise RuntimeError(f"the rates did not settle in {_MAX_NEWTON_STEPS} Newton steps")


def _set_cutoffs(
    sizes_df: DataFrame, plans: dict[str | None, _SourcePlan], rates: _SamplingRates
) -> None:
    """Set each plan's cutoff to the rounding priority at which its source reaches its target.

    To avoid sorting a whole source in one task, the priorities (``turn``) of its n documents are
    bucketed into sqrt(n) bands. Running totals over the bands locate the one where the target is
    reached, and only that band is sorted.
    """
    plan, size = col("plan"), col("size")
    rate = rates.of(plan, size)
    priorities_df = (
        _with_plans(sizes_df, col("source"), plans.values(), "plan")
        .filter(plan["target"] > 0)
        .select(
            "source",
            plan["target"].alias("target"),
            _rounding_priority(plan, rate, col("draw")).alias("turn"),
            (floor(rate) * size).alias("sure"),
            when(rate % 1 > 0, size).otherwise(0).alias("extra"),
        )
        .withColumn("band", floor("turn"))
    )

    source_window = Window.partitionBy("source")
    preceding_tokens = F.sum("extra").over(source_window.orderBy("band")) - col("extra")
    cutoff_bands_df = (
        priorities_df.groupBy("source", "target", "band")
        .agg(F.sum("sure").alias("sure"), F.sum("extra").alias("extra"))
        .withColumn(
            "open", col("target") - F.sum("sure").over(source_window) - preceding_tokens
        )
        .filter(col("open") >= 0)
        .groupBy(col("source").alias("last_source"))
        .agg(F.max("band").alias("last_band"), F.min("open").alias("open"))
    )

    in_cutoff_band = equal_null("source", "last_source") & (
        col("band") == col("last_band")
    )
    midpoint_tokens = (
        F.sum("extra").over(source_window.orderBy("turn")) - col("extra") / 2
    )
    cutoffs_df = (
        priorities_df.join(broadcast(cutoff_bands_df), in_cutoff_band)
        .groupBy("source", "band", "open", "turn")
        .agg(F.sum("extra").alias("extra"))
        .withColumn("too_late", when(midpoint_tokens > col("open"), col("turn")))
        .groupBy("source")
        .agg(coalesce(F.min("too_late"), F.max("band") + 1.0))
    )
    for name, cutoff in cutoffs_df.collect():
        plans[name].cutoff = cutoff


def _rounding_priority(plan: Column, rate: Column, draw: Column) -> Column:
    """Return a document's Pareto sampling priority. Lower values are rounded up first.

    This is the odds ratio of the draw to the rate's fractional part, mapped onto ``[0, bands]``.
    """
    odds_against = draw * (1 - rate % 1)
    odds_for = (1 - draw) * (rate % 1)
    return plan["bands"] * odds_against / (odds_against + odds_for)


def _with_plans(
    df: DataFrame, source: Column, plans: Iterable[_SourcePlan], plan_column: str
) -> DataFrame:
    """Add each row's source plan as a struct column. Plans are passed as a single JSON literal."""
    plans_json = lit(json.dumps([asdict(plan) for plan in plans]))
    parsed = explode(from_json(plans_json, f"array<struct<{_PLAN_SCHEMA}>>"))
    plans_df = df.sparkSession.range(1, numPartitions=1).select(
        parsed.alias(plan_column)
    )
    return df.join(
        broadcast(plans_df), source.eqNullSafe(col(plan_column)["source"]), "left"
    )
