"""Sample a corpus to match target token shares for source, language and topic simultaneously.

Tokens are summed per *cell*, a combination of one value from each margin. Iterative proportional
fitting (raking) then rescales the cell weights to each margin in turn until convergence. Weights
are converted to probabilities, and documents are sampled deterministically by hash.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    percentile,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from larder.llm.documents import DOC_KEY, join_results, key_columns, only, text_or_empty
from larder.llm.expressions import WORD_PATTERN
from larder.llm.working import KeyCounts, n_rows, store, store_with_metrics

#: Maximum number of cells to rake in memory. Larger tables use joins, with the same result.
MAX_IN_MEMORY_CELLS = 200_000
#: Raking stops when an iteration redistributes less than this fraction of the weighted tokens.
RAKING_TOLERANCE = 1e-7
#: Warn if a margin still misses its targets by more than this fraction of the tokens after raking.
_NONCONVERGENCE_THRESHOLD = 0.01
_CONTENT_WORD_PATTERN = r"\p{L}{6,}"


@dataclass(frozen=True)
class Margin:
    """A document attribute and the target token share for each of its values.

    ``value`` is the expression to evaluate, defaulting to the column ``name``. Values are compared
    as strings, with null as its own category. ``targets`` gives relative weights: unlisted values
    get zero, and listed values absent from the corpus are ignored. Without ``targets``, a value
    with ``k`` times the mean token count is downweighted to ``k ** damping`` times the mean if
    ``k`` exceeds 1, and the smaller categories keep their relative proportions.
    """

    name: str
    value: Column | None = None
    targets: Mapping[str | None, float] | None = None
    damping: float = 0.5


@dataclass(frozen=True)
class MixConfig:
    """Configuration for sampling a data mix from a corpus.

    Without a ``token_budget``, the sample is the largest that meets the targets without repeating
    a document. A larger budget samples underrepresented cells in full and still misses their
    targets. ``trim`` does the same for the most underrepresented cells that make up this fraction
    of the corpus, so a few outliers cannot shrink the whole sample. ``tokens`` is the per-row token
    count, defaulting to the word count. ``seed`` is the sampling seed.
    """

    margins: Sequence[Margin]
    token_budget: int | None = None
    trim: float = 0.0
    tokens: Column | None = None
    seed: int = 0


def minhash_topic(n_topics: int = 8) -> Column:
    """Approximate a topic label by min-hashing the text's long words into ``n_topics`` buckets.

    The more vocabulary two texts share, the more likely they are to get the same label. Returns
    null for a text with no long words.
    """
    words = regexp_extract_all(text_or_empty(), lit(_CONTENT_WORD_PATTERN), 0)
    return pmod(array_min(transform(words, lambda word: xxhash64(word))), lit(n_topics))


def balanced_mix_config() -> MixConfig:
    """Return a config that downweights the corpus's dominant sources, languages and topics."""
    topic = Margin("topic", minhash_topic(), damping=0.8)
    return MixConfig([Margin("source"), Margin("lang", damping=0.7), topic], trim=0.01)


def plan_mix(
    docs: DataFrame, mix: MixConfig, in_memory_cells: int = MAX_IN_MEMORY_CELLS
) -> DataFrame:
    """Add each derived margin, ``n_tokens``, ``weight``, ``probability`` and ``sampled`` to ``docs``.

    ``weight`` is the raked weight: weighted token counts meet the targets and preserve the total.
    Rows with no tokens (e.g. null or empty text) are never sampled. The random draw depends only on
    the seed, the id (which may be null) and the text, so it is stable across task retries and
    duplicate rows. Rows with the same id and text count once, in the cell that sorts first.
    Conflicting targets trigger a warning, and the last margin takes precedence.
    Texts are not truncated, empty input gives empty output, and same-named columns are overwritten.
    """
    derived_columns = [
        col(f"value_{i}").alias(margin.name)
        for i, margin in enumerate(mix.margins)
        if margin.value is not None
    ]
    output_columns = [*derived_columns, "n_tokens", "weight", "probability", "sampled"]
    return join_results(
        docs, _draw_sample(docs, mix, in_memory_cells).select(*DOC_KEY, *output_columns)
    )


def sample_mix(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Return the rows that ``plan_mix`` marks as sampled, with their columns unchanged."""
    return only(docs, _draw_sample(docs, mix, MAX_IN_MEMORY_CELLS).where("sampled"))


def _draw_sample(docs: DataFrame, mix: MixConfig, in_memory_cells: int) -> DataFrame:
    features = store(_extract_features(docs, mix))
    value_columns = [f"value_{i}" for i in range(len(mix.margins))]
    totals = features.groupBy("cell", *value_columns).agg(
        n_rows(), F.sum("n_tokens").alias("tokens")
    )
    cells = KeyCounts(totals, ["cell"])
    raked = _rake(
        _with_targets(cells.table, mix.margins), len(value_columns), in_memory_cells
    )
    weights = cells.table.select("cell", "n_rows").join(
        raked.drop("tokens"), "cell", "left"
    )
    weight = when(col("n_tokens") > 0, coalesce("weight", lit(0.0))).otherwise(0.0)
    probability = least(weight * _compute_calibration_factor(raked, mix), lit(1.0))
    uniform_draw = shiftrightunsigned(xxhash64(lit(mix.seed), *DOC_KEY), 11) / float(
        2**53
    )
    return cells.join(features, weights).withColumns(
        {
            "weight": weight,
            "probability": probability,
            "sampled": uniform_draw < probability,
        }
    )


def _compute_calibration_factor(raked: DataFrame, mix: MixConfig) -> float:
    """Compute the scale factor that converts weights to sampling probabilities."""
    weight = col("weight")
    if mix.token_budget is not None:
        factor = mix.token_budget / F.sum(weight * col("tokens"))
    elif mix.trim:
        # Rounding bounds the number of distinct weights, regardless of the number of cells.
        factor = exp(-percentile(F.round(log(weight), 3), 1 - mix.trim, col("tokens")))
    else:
        factor = 1 / F.max(weight)
    return raked.agg(factor).first()[0] or 0.0


def _extract_features(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Return one row per document with its margin values, cell key and token count."""
    values = {
        f"value_{i}": col(margin.name) if margin.value is None else margin.value
        for i, margin in enumerate(mix.margins)
    }
    tokens = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN))
        if mix.tokens is None
        else mix.tokens
    )
    features = struct(
        *(value.cast("string").alias(name) for name, value in values.items()),
        greatest(tokens.cast("long"), lit(0)).alias("n_tokens"),
    )
    return (
        docs.select(*key_columns(), features.alias("described"))
        .groupBy(*DOC_KEY)
        .agg(F.min("described").alias("described"))
        .select(*DOC_KEY, "described.*")
        .withColumn("cell", to_json(array(*values)))
    )


def _with_targets(cells: DataFrame, margins: Sequence[Margin]) -> DataFrame:
    """Return the cells eligible for sampling, with ``group_N`` and ``target_N`` for each margin."""
    values = [col(f"value_{i}") for i in range(len(margins))]
    tokens = col("tokens")
    total_tokens = cells.agg(F.sum(tokens)).scalar()
    cells = cells.where(tokens > 0)
    for margin, value in zip(margins, values):
        if margin.targets is not None:
            cells = cells.where(_lookup_target_weight(margin.targets, value) > 0)
    memberships = cells.select(
        posexplode(array(*values)).alias("margin", "value"), tokens
    )
    margin_filters = [col("margin") == i for i in range(len(margins))]
    groups, means = store_with_metrics(
        memberships.groupBy("margin", "value").agg(F.sum(tokens).alias("tokens")),
        *(avg(when(in_margin, tokens)) for in_margin in margin_filters),
    )
    for i, margin in enumerate(margins):
        if margin.targets is None:
            mean = means[i] or 1.0
            target_weight = least(tokens, mean * F.pow(tokens / mean, margin.damping))
        else:
            target_weight = _lookup_target_weight(margin.targets, col("value"))
        margin_groups = groups.where(margin_filters[i])
        group_column = f"group_{i}"
        target = (
            target_weight
            * total_tokens
            / margin_groups.agg(F.sum(target_weight)).scalar()
        )
        targets = margin_groups.select(to_json(array("value")), target).toDF(
            group_column, f"target_{i}"
        )
        cells = cells.withColumn(group_column, to_json(array(values[i]))).join(
            targets, group_column
        )
    return cells


def _lookup_target_weight(targets: Mapping[str | None, float], value: Column) -> Column:
    non_null_targets = {
        str(name): float(weight) for name, weight in targets.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(non_null_targets)).cast("array<string>"),
        lit(list(non_null_targets.values())).cast("array<double>"),
    )
    target_weight = coalesce(try_element_at(weight_map, value), lit(0.0))
    return when(value.isNull(), float(targets.get(None, 0))).otherwise(target_weight)


def _rake(cells: DataFrame, n_margins: int, in_memory_cells: int) -> DataFrame:
    """Run iterative proportional fitting and return each cell's ``tokens`` and fitted ``weight``."""
    cells, (n_cells,) = store_with_metrics(cells, n_rows())
    fit = _rake_in_memory if n_cells <= in_memory_cells else _rake_by_joins
    raked, max_residual = fit(cells, n_margins)
    if max_residual > _NONCONVERGENCE_THRESHOLD:
        message = (
            f"the margins contradict each other by {max_residual:.1%} of the tokens"
        )
        warnings.warn(message, stacklevel=4)
    return raked.select("cell", "tokens", "weight")


def _rake_in_memory(cells: DataFrame, n_margins: int) -> tuple[DataFrame, float]:
    """Rake on the driver. Return the weighted cells and the final iteration's largest residual."""
    table = cells.toArrow()
    tokens = table["tokens"].to_numpy().astype(float)
    margins = [
        (
            table[f"group_{i}"].combine_chunks().dictionary_encode().indices.to_numpy(),
            table[f"target_{i}"].to_numpy(),
        )
        for i in range(n_margins)
    ]
    mass, delta, max_residual = tokens, np.inf, 0.0
    while len(tokens) and delta > RAKING_TOLERANCE:
        previous_mass, max_residual = mass, 0.0
        for groups, targets in margins:
            scaled = mass * targets / np.bincount(groups, mass)[groups]
            mass, max_residual = scaled, max(
                max_residual, np.abs(scaled - mass).sum() / scaled.sum()
            )
        delta = np.abs(mass - previous_mass).sum() / mass.sum()
    raked = table.select(["cell", "tokens"]).append_column(
        "weight", pa.array(mass / tokens)
    )
    return cells.sparkSession.createDataFrame(raked), max_residual


def _rake_by_joins(cells: DataFrame, n_margins: int) -> tuple[DataFrame, float]:
    """Rake using distributed joins. Equivalent to ``_rake_in_memory``, for tables of any size."""
    mass = col("mass")
    cells = cells.withColumn("mass", col("tokens").cast("double"))
    delta = np.inf
    residuals = []
    while delta > RAKING_TOLERANCE:
        cells = cells.withColumn("before", mass)
        for i in range(n_margins):
            group_totals = cells.groupBy(f"group_{i}").agg(F.sum(mass).alias("reached"))
            scaled = mass * col(f"target_{i}") / col("reached")
            updates = {"mass": scaled, f"miss_{i}": F.abs(scaled - mass)}
            cells = store(
                cells.join(group_totals, f"group_{i}")
                .withColumns(updates)
                .drop("reached")
            )
        residual_columns = (f"miss_{i}" for i in range(n_margins))
        changes = [F.abs(mass - col("before")), *residual_columns]
        relative_changes = cells.agg(
            *(F.sum(change) / F.sum(mass) for change in changes)
        ).first()
        delta, *residuals = (value or 0.0 for value in relative_changes)
    return cells.withColumn("weight", mass / col("tokens")), max(residuals, default=0.0)
