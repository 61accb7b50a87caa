"""Mix sources according to target weights, without sorting the corpus.

Each document is hashed to a deterministic sample key (`ticket`). A source is repeated for as many
full epochs as fit its target, plus a partial epoch of the keys below a threshold. The threshold
comes from a histogram of word counts by key prefix: only the bucket in which the target is reached
is refined, until it holds one key. Sampling is monotonic in the budget, so a larger budget's mix is
a superset of every smaller one.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.documents import WHITE_SPACE, doc_id, text_or_empty
from skytally.operators.lookups import Lookup
from skytally.sources.scratch import materialize, materialize_with_metric

_SAMPLE_KEY_BITS = 60
_BUCKET_BITS = 12

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
WeightFn = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: dict[str | None, float]) -> WeightFn:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), value)
        for name, value in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(0.0))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(pattern: Sequence[float]) -> WeightFn:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return lambda sources: sources.withColumn(
        "weight", F.lit(list(pattern))[index % len(pattern)]
    )


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    The budget is allocated to sources by weight. Each source is capped at `max_epochs` epochs, and
    any shortfall is redistributed to the others. Changing `seed` samples different documents.
    """

    weigh: WeightFn
    max_epochs: int = 3
    seed: int = 0


def plan_mix(
    docs: DataFrame, config: MixConfig, budgets: Sequence[float] = (1.0,)
) -> DataFrame:
    """Compute how many copies of each document the mix includes, for each budget.

    `docs` has `doc_id`, `text` and `source`; a budget is a multiple of the corpus word count. The
    result has one row per document and `budget`: `doc_id`, `size` (word count), its source's
    `source_size` and `target`, `taken` (size times copies), `copies` and `source`. Documents are
    never split, so a source deviates from its target by at most half a document.

    Null text counts as zero words, and a null source is its own group. A source with no words or
    no positive weight contributes nothing. Rows with the same id and text share a sample key, and
    are sampled together as if they were one larger document.
    """
    doc_sizes = materialize(_measure_documents(docs, config))
    planned = _compute_sampling_thresholds(doc_sizes, config, budgets).join(
        doc_sizes, salt_by="ticket"
    )
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * _copy_count()).alias("taken"),
        _copy_count().alias("copies"),
        "origin.source",
        "budget",
    )


def mix(docs: DataFrame, config: MixConfig, budget: float = 1.0) -> DataFrame:
    """Return the rows of `docs` with all columns, each repeated by its `plan_mix` copy count."""
    thresholds = _compute_sampling_thresholds(
        materialize(_measure_documents(docs, config)), config, [budget]
    )
    keyed_docs = docs.select(*_sampling_columns(config), F.struct("*").alias("row"))
    copies = F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
    return (
        thresholds.join(keyed_docs, salt_by="ticket")
        .select("row", copies)
        .select("row.*")
    )


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Return `origin` (the source wrapped as a null-safe join key) and the sample key `ticket`."""
    sample_key = F.xxhash64(F.lit(config.seed), doc_id(), text_or_empty())
    sample_key = F.shiftrightunsigned(sample_key, 64 - _SAMPLE_KEY_BITS)
    return [F.struct("source").alias("origin"), sample_key.alias("ticket")]


def _measure_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(f"[^{WHITE_SPACE}]+")).cast(
        "long"
    )
    return docs.select(doc_id(), word_count.alias("size"), *_sampling_columns(config))


def _copy_count() -> Column:
    return F.col("epochs") + (F.col("ticket") < F.col("threshold")).cast("long")


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, config: MixConfig, budgets: Sequence[float]
) -> Lookup:
    """Compute the full `epochs` and the partial-epoch `threshold` for each source and budget."""
    source_sizes = doc_sizes.groupBy("origin.source").agg(
        F.sum("size").alias("source_size")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")
    source_key = F.struct("source").alias("origin")
    sources = materialize(
        config.weigh(source_sizes).select(source_key, "source_size", weight)
    )
    targets = (
        _allocate_budget(sources, float(budget), config.max_epochs)
        for budget in set(budgets)
    )
    target_words = F.round("target").cast("long")
    epoch_words = F.greatest("source_size", F.lit(1))
    plans = reduce(DataFrame.union, targets).withColumns(
        {
            "epochs": F.floor(target_words / epoch_words),
            "missing": target_words % epoch_words,
        }
    )
    thresholds = _find_partial_epoch_thresholds(
        doc_sizes, plans.where(F.col("missing") > 0)
    )
    planned = plans.join(thresholds, ["origin", "budget"], "left").fillna(
        {"threshold": 0}
    )
    return Lookup(planned, ["origin"])


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate words by weighted water-filling until the budget is met or all sources are capped."""
    budget_words = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    capacity = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = capacity <= level * F.col("weight")
        capped_words, active_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (budget_words - (capped_words or 0)) / active_weight
            if active_weight
            else level
        )
        if next_level <= level:
            target = F.least(capacity, level * F.col("weight"))
            return sources.withColumns({"budget": F.lit(budget), "target": target})
        level = next_level


def _find_partial_epoch_thresholds(doc_sizes: DataFrame, plans: DataFrame) -> DataFrame:
    """Find each plan's sample key `threshold` that selects the word count closest to `missing`."""
    boundaries = plans.select(
        "origin", "budget", "missing", F.lit(0).cast("long").alias("bucket")
    )
    bucket_window = Window.partitionBy("origin", "budget").orderBy("bucket")
    for shift in range(_SAMPLE_KEY_BITS, 0, -_BUCKET_BITS):
        bucketed = doc_sizes.withColumn("bucket", F.shiftright("ticket", shift))
        candidates = Lookup(boundaries, ["origin", "bucket"]).join(
            bucketed, salt_by="ticket"
        )
        sub_bucket = F.shiftright("ticket", shift - _BUCKET_BITS).alias("bucket")
        histogram = candidates.groupBy("origin", "budget", "missing", sub_bucket).agg(
            F.sum("size").alias("words"),
            F.min("ticket").alias("low"),
            F.max("ticket").alias("high"),
        )
        remaining_words = F.col("missing") - (
            F.sum("words").over(bucket_window) - F.col("words")
        )
        is_boundary = (F.col("missing") >= 0) & (F.col("missing") < F.col("words"))
        boundaries, num_unresolved = materialize_with_metric(
            histogram.withColumn("missing", remaining_words).where(is_boundary),
            F.count_if(F.col("low") < F.col("high")),
        )
        if not num_unresolved:
            break
    round_up = (2 * F.col("missing") >= F.col("words")).cast("long")
    return boundaries.select(
        "origin", "budget", (F.col("low") + round_up).alias("threshold")
    )
