"""Mix corpus sources to target weights by upsampling and downsampling documents."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stockweave.llm.workspace import with_corpus_join_hint, stored, temporary_workspace
from stockweave.operators.hot_keys import get_row_limit
from stockweave.operators.joins import null_safe_lookup
from stockweave.operators.running import (
    RunningAggregate,
    key_total,
    sum_before,
    with_running_aggregates,
)

Weights = Mapping[str | None, float] | Sequence[float]

# A source is resampled with the next seed if its sample size deviates from the target by more than this fraction.
_TOLERANCE = 0.02
_N_SEEDS = 16


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 4,
    seed: int = 0,
) -> DataFrame:
    """Add a ``copies`` column with the number of times each document appears in the mix.

    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each target
    is capped at ``max_repeats`` times the source size, and the excess is redistributed to the other
    sources by weight. The integer part of a source's sampling rate is the base number of copies, and
    the fractional part is the probability of one more, decided by a hash of the document's id and text.
    Sampling error can be large for sources with few documents, so each source uses the first of 16
    seeds that comes within 2% of its target, falling back to the closest.

    Also adds or replaces ``size`` (words split on ASCII whitespace; 0 for null text), ``source_size``
    and ``target``. Null is treated as a separate source. Sources with no words get no copies. Ids may be
    null or duplicated: rows share a random draw only if both id and text match.

    Args:
        weights: a mapping of source to weight, defaulting to 0 for unlisted sources; or a sequence
            assigned round-robin to the sources in code point order, nulls last.

    Raises:
        ValueError: if ``weights`` is empty, or a weight, ``budget`` or ``max_repeats`` is negative or not finite.
    """
    numeric_args = [
        *(weights.values() if isinstance(weights, Mapping) else weights),
        budget,
        max_repeats,
    ]
    if not weights or not all(0 <= value < math.inf for value in numeric_args):
        raise ValueError(
            "a mix needs weights, and they, the budget and the repeats must be finite and not negative"
        )
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )
    doc_hash = xxhash64("doc_id", "text")
    with temporary_workspace(docs.sparkSession) as workspace:
        doc_sizes = workspace.store(
            docs.select("source", word_count.alias("size"), doc_hash.alias("lot"))
        )
        sources = workspace.store(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets = workspace.store(
            _with_sampling_targets(sources, weights, budget, max_repeats)
        )
        source_plans = stored(
            _with_seeds(
                targets, doc_sizes, range(seed * _N_SEEDS, (seed + 1) * _N_SEEDS)
            )
        )

    plan = source_plans["plan"]
    output_columns = {
        "size": word_count,
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": _num_copies(doc_hash, plan["rate"], plan["seed"]),
    }
    joined = docs.join(
        with_corpus_join_hint(source_plans),
        docs["source"].eqNullSafe(source_plans["source"]),
    )
    return joined.withColumns(output_columns).drop(source_plans["source"], plan)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 4,
    seed: int = 0,
) -> DataFrame:
    """Explode the output of :func:`plan_mix` into one row per copy, with a zero-based ``copy`` index."""
    planned = plan_mix(docs, weights, budget, max_repeats, seed)
    return planned.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )


def _num_copies(doc_hash: Column, rate: Column, seed: Column) -> Column:
    uniform_draw = shiftrightunsigned(xxhash64(seed, doc_hash), 11) / 2.0**53
    return floor(rate) + (uniform_draw < rate - floor(rate)).cast("long")


def _with_sampling_targets(
    sources: DataFrame, weights: Weights, budget: float, max_repeats: float
) -> DataFrame:
    """Add each source's ``target`` word count and sampling ``rate``, scaling to any number of sources.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. Each source gives a
    candidate for the words per unit weight, assuming that all earlier sources are capped and the others
    share the remaining budget. The true value is the maximum of these candidates.
    """
    exceeds_row_limit = sources.count() > get_row_limit(sources.sparkSession)

    def with_corpus_aggregates(
        df: DataFrame, order_by: list[Column], **aggregates: RunningAggregate
    ) -> DataFrame:
        return with_running_aggregates(
            df,
            ["corpus"],
            [*order_by, asc_nulls_last("source")],
            exceeds_row_limit,
            **aggregates,
        )

    sources = sources.withColumn("corpus", lit("whole"))
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        sources = sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    else:
        round_robin_weight = lit([float(weight) for weight in weights])[
            col("place") % len(weights)
        ]
        sources = with_corpus_aggregates(
            sources, [], place=sum_before(lit(1))
        ).withColumn("weight", round_robin_weight)

    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    running_totals = with_corpus_aggregates(
        sources,
        [try_divide("source_size", weight).asc_nulls_last()],
        capped_size=sum_before(col("source_size")),
        capped_weight=sum_before(weight),
        all_size=key_total(col("source_size")),
        all_weight=key_total(weight),
    )
    remaining_budget = col("all_size") * float(budget) - col("capped_size") * float(
        max_repeats
    )
    words_per_weight = try_divide(
        remaining_budget, col("all_weight") - col("capped_weight")
    )
    target = least(
        cap,
        weight
        * (
            running_totals.filter(weight > 0).agg(F.max(words_per_weight)).first()[0]
            or 0.0
        ),
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _with_seeds(targets: DataFrame, doc_sizes: DataFrame, seeds: range) -> DataFrame:
    """Choose a sampling ``seed`` per ``source`` and return it with the ``targets`` columns in a ``plan`` struct."""
    size, target = col("size"), col("target")

    def evaluate_seed(seed: int) -> Column:
        sampled_size = F.sum(
            size * _num_copies(col("lot"), col("rate"), lit(seed).cast("long"))
        )
        error = greatest(F.abs(sampled_size - target), _TOLERANCE * target)
        return struct(error.alias("miss"), lit(seed).cast("long").alias("seed"))

    by_source = null_safe_lookup(
        doc_sizes, with_corpus_join_hint(targets), ["source"]
    ).groupBy(*targets.columns)
    best_seeds = by_source.agg(least(*map(evaluate_seed, seeds))["seed"].alias("seed"))
    return best_seeds.select(
        "source", struct("source_size", "target", "rate", "seed").alias("plan")
    )
