"""Resample sources to target weights by entropy balancing (Hainmueller, 2012) in Spark SQL.

Among all sampling rates that give each source its target word count, entropy balancing picks those
closest, in relative entropy, to sampling every document once. The solution is an exponential tilt,
``rate = min(max_copies, exp(tilt * size))``, with one multiplier per source. The multipliers
minimize a convex dual, whose gradient is each source's expected word count minus its target.

Document text is only measured, never shuffled: the fitted parameters are one row per source, which
is enough to compute the number of copies of any document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    exp,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
)

from proteotally.llm.sampling import uniform_draw
from proteotally.operators.ranking import add_running_totals
from proteotally.workspace import release_materialized, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-6
MAX_ITERATIONS = 200
# Large enough to saturate every sampling rate.
MAX_TILT = 1000.0


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code point order, nulls last. The total target is ``budget`` times
    the corpus word count. Each source is capped at ``max_copies`` times its own word count, and the
    excess is redistributed to the others by weight. Rates are tilted by ``size ** length_power``.
    At 1, the entropy weights all documents equally, so long ones absorb most of the change; at 0,
    it weights all words equally, and each source keeps its length distribution.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 3
    length_power: float = 1.0
    seed: int = 0


def mix_report(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, rate, copies`` for each input row.

    ``size`` is the word count of ``text``; null or blank text has size 0 and is never sampled. A
    null ``source`` is treated as a regular source. Each source's sampled word count is within half
    a document of its target. Duplicate rows are all counted and are rounded together as one unit.
    Extra columns are ignored, and empty input yields no rows. Text of any length is processed in a
    single pass.
    """
    doc_sizes = materialize(documents.select("doc_id", *_sampling_columns(config)))
    return _with_copies(
        doc_sizes, _fit_source_params(doc_sizes, config), config
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "rate",
        "copies",
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each input row unchanged, repeated ``copies`` times (see :func:`mix_report`)."""
    doc_sizes = materialize(documents.select(*_sampling_columns(config)))
    source_params = _fit_source_params(doc_sizes, config)
    release_materialized(doc_sizes)
    rows = documents.select(struct("*").alias("row"), *_sampling_columns(config))
    explode_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return (
        _with_copies(rows, source_params, config)
        .select("row", explode_copies)
        .select("row.*")
    )


def _sampling_columns(config: MixConfig) -> list[Column]:
    # Non-null join key that preserves the source sort order, with nulls last.
    source_key = coalesce(concat(lit("0"), "source"), lit("1"))
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast(
        "bigint"
    )
    draw = uniform_draw("mix", config.seed, "doc_id", "text")
    return [
        source_key.alias("source_key"),
        word_count.alias("size"),
        draw.alias("draw"),
    ]


def _fit_source_params(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, ``tilt`` and rounding ``cutoff``."""
    size_histogram = materialize(
        doc_sizes.groupBy("source_key", "size").agg(F.sum("size").alias("words"))
    )
    feature = when(col("size") > 0, _length_feature(config))
    source_stats = size_histogram.groupBy("source_key").agg(
        F.sum("words").alias("source_size"),
        F.min(feature).alias("least"),
        F.max(feature).alias("most"),
        try_divide(F.sum(feature * col("words")), F.sum("words")).alias("typical"),
    )
    targets = _with_targets(
        materialize(_with_weights(source_stats, config.weights)), config
    )
    return _with_cutoffs(
        _solve_tilts(size_histogram, targets, config), doc_sizes, config
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not weight_values or min(weight_values) < 0:
        raise ValueError("weights must be given, and must not be negative")
    weight_array = lit([float(weight) for weight in weight_values])
    if isinstance(weights, Mapping):
        key_array = lit(["1" if source is None else f"0{source}" for source in weights])
        weight = try_element_at(map_from_arrays(key_array, weight_array), "source_key")
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    ranked = add_running_totals(sources, [], ["source_key"], lit(1))
    weight = get(weight_array, (col("rank") % len(weights)).cast("int"))
    return ranked.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` word counts by water-filling, redistributing the excess of capped sources."""
    cap = col("source_size") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        remaining_budget = F.sum("source_size") * config.budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_words_per_weight = sources.select(
            try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if (
            next_words_per_weight is None
            or next_words_per_weight <= words_per_weight * (1 + 1e-14)
        ):
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        words_per_weight = next_words_per_weight


def _solve_tilts(
    size_histogram: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Solve for each source's tilt using Newton's method on the dual.

    The Hessian is diagonal because each document has one source. Steps are taken on the log of the
    expected word count, falling back to bisection when a step would leave the solution's bracket.
    """
    ratio = try_divide("target", "source_size")
    bounds = [log(ratio) / col(feature) for feature in ("least", "most")]
    saturated_tilt = when(col("target") == 0, -MAX_TILT).when(
        ratio >= config.max_copies, MAX_TILT
    )
    state = materialize(
        targets.select(
            "source_key",
            "source_size",
            "target",
            coalesce(saturated_tilt, log(ratio) / col("typical")).alias("tilt"),
            least(*bounds).alias("low"),
            greatest(*bounds).alias("high"),
            saturated_tilt.isNotNull().alias("solved"),
        )
    )
    for _ in range(MAX_ITERATIONS):
        if state.filter("NOT solved").isEmpty():
            return state.select("source_key", "source_size", "target", "tilt")
        previous_state = state
        state = materialize(_newton_step(size_histogram, state, config))
        release_materialized(previous_state)
    raise ArithmeticError(
        f"entropy balancing did not converge in {MAX_ITERATIONS} steps"
    )


def _newton_step(
    size_histogram: DataFrame, state: DataFrame, config: MixConfig
) -> DataFrame:
    rate = _sampling_rate(config)
    tilt = col("tilt")
    target = col("target")
    derivative = when(
        rate < config.max_copies, col("words") * rate * _length_feature(config)
    )
    moments = (
        size_histogram.join(state, "source_key")
        .groupBy(*state.columns)
        .agg(
            F.sum(col("words") * rate).alias("expected"),
            F.sum(derivative).alias("curvature"),
        )
    )
    expected = col("expected")
    converged = col("solved") | (F.abs(expected - target) <= TOLERANCE * target)
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    newton_tilt = tilt - log(try_divide(expected, target)) * try_divide(
        expected, "curvature"
    )
    next_tilt = when(converged, tilt).when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    )
    updates = dict(
        tilt=next_tilt.otherwise((low + high) / 2), low=low, high=high, solved=converged
    )
    return moments.withColumns(updates).select(*state.columns)


def _with_cutoffs(
    source_params: DataFrame, doc_sizes: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the ``cutoff`` used to round rates by Pareto order sampling (Rosen, 1997).

    Every document gets ``floor(rate)`` copies. Documents then get one extra copy in priority order,
    up to the ``cutoff`` that brings their source closest to its target.
    """
    doc_rates = doc_sizes.join(source_params, "source_key").withColumn(
        "rate", _sampling_rate(config)
    )
    shortfalls = doc_rates.groupBy("source_key").agg(
        (first("target") - F.sum(floor("rate") * col("size"))).alias("lacking")
    )
    words_by_priority = (
        doc_rates.groupBy("source_key", _pareto_priority().alias("priority"))
        .agg(F.sum("size").alias("words"))
        .filter("priority IS NOT NULL")
    )
    cumulative_words = add_running_totals(
        words_by_priority, ["source_key"], ["priority"], "words"
    )
    cutoffs = (
        cumulative_words.join(materialize(shortfalls), "source_key")
        .filter("running_total - words / 2 <= lacking")
        .groupBy("source_key")
        .agg(F.max("priority").alias("cutoff"))
    )
    return materialize(source_params.join(cutoffs, "source_key", "left"))


def _with_copies(
    df: DataFrame, source_params: DataFrame, config: MixConfig
) -> DataFrame:
    doc_rates = df.join(source_params, "source_key").withColumn(
        "rate", _sampling_rate(config)
    )
    extra_copy = when(_pareto_priority() <= col("cutoff"), 1).otherwise(0)
    return doc_rates.withColumn("copies", floor("rate") + extra_copy)


def _length_feature(config: MixConfig) -> Column:
    return F.pow("size", config.length_power)


def _sampling_rate(config: MixConfig) -> Column:
    capped_rate = least(
        exp(col("tilt") * _length_feature(config)), lit(float(config.max_copies))
    )
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _pareto_priority() -> Column:
    """Return the odds ratio of ``draw`` to the fractional part of ``rate``; null if that is 0."""
    draw, fraction = col("draw"), col("rate") % 1
    return try_divide(draw * (1 - fraction), (1 - draw) * fraction)
