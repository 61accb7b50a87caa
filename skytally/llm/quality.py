"""Perplexity-based document quality filtering.

A Kneser-Ney model is trained on trusted documents and used to score every document by perplexity.
Typical perplexity varies by language, so the cutoff is a per-language quantile (Wenzek et al.,
"CCNet", 2020). It is calibrated on trusted text only, so low-quality documents cannot shift it.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm import kneser_ney
from skytally.llm.bloom import bloom_prefilter
from skytally.llm.documents import doc_id, row_key, text_or_empty, exclude_rows
from skytally.operators.lookups import Lookup
from skytally.session import SHUFFLE_CLEANUP_SETTINGS, unless_chosen
from skytally.sources.scratch import materialize, materialize_with_metric

# Quantiles come from a histogram of log perplexity with this many bins per nat.
_BINS_PER_NAT = 100
# Broadcasting this many ids takes about 30 MB, which is far cheaper than shuffling the texts.
MAX_BROADCAST_IDS = 1_000_000
# The trigram shuffle is larger than the compressed corpus, so scoring runs in sequential passes.
_SCORING_PASSES = 2


@dataclass(frozen=True)
class QualityConfig:
    """Settings for model training and cutoff calibration.

    One in `hold_out_one_in` trusted texts is held out from training. A language's cutoff is the
    `trusted_quantile` of its held-out perplexities. A language with fewer than `min_held_out`
    held-out texts falls back to the pooled statistics of all languages.

    Perplexity is noisy for short texts, so the quantile is computed over each text's excess: its
    log perplexity minus the median, divided by `sqrt(median tokens / tokens)` if the text is
    shorter than the median length.
    """

    hold_out_one_in: int = 5
    trusted_quantile: float = 0.99
    min_held_out: int = 10


def score_quality(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Score every document and flag whether it passes the quality filter.

    `docs` has `doc_id`, `text` and `lang`; `trusted_ids` lists the `doc_id` of trusted documents.
    The result has `doc_id`, `kept`, `lang`, `tokens`, `perplexity`, the `cutoff` for the document's
    language and length, `bucket` (per-language tertile: "head", "middle" or "tail") and `row_key`.

    Null, empty and blank texts have no perplexity or bucket and are rejected. A null language is
    treated as a separate language. Duplicate rows get the same result, and duplicate texts count
    once in the quantiles. The cutoff is inclusive. A null id is never trusted. If the training set
    or the held-out set is empty, every document with at least one word is kept.
    """
    trusted = trusted_ids.select(doc_id()).dropna().distinct()
    text_key = F.xxhash64(text_or_empty()).alias("text_key")
    texts = docs.select(doc_id(), row_key(), text_key, "lang", "text")
    is_held_out = F.pmod("text_key", F.lit(config.hold_out_one_in)) == 0

    with unless_chosen(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        model = kneser_ney.train(
            _select_texts_by_id(texts.where(~is_held_out), trusted)
        )
        pass_id = F.pmod(F.hash("row_key"), F.lit(_SCORING_PASSES))
        parts = (
            kneser_ney.score(texts.where(pass_id == n), model)
            for n in range(_SCORING_PASSES)
        )
        scores = reduce(DataFrame.union, map(materialize, parts))

    labelled = scores.join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left")
    thresholds = _compute_language_thresholds(
        labelled, F.col("trusted") & is_held_out, config
    )
    by_language = scores.withColumn("language", F.struct("lang"))
    with_thresholds = Lookup(thresholds, ["language"]).join(
        by_language, "left", salt_by="row_key"
    )

    log_perplexity = F.log("perplexity")
    cutoff = F.exp(F.col("median") + F.col("allowance") * _length_noise_factor())
    is_uncalibrated = cutoff.isNull() | F.lit(model.counts.isEmpty())
    is_kept = log_perplexity.isNotNull() & (
        is_uncalibrated | (F.col("perplexity") <= cutoff)
    )
    bucket = (
        F.when(log_perplexity <= F.col("head"), "head")
        .when(log_perplexity <= F.col("middle"), "middle")
        .when(log_perplexity.isNotNull(), "tail")
    )
    return with_thresholds.select(
        "doc_id",
        is_kept.alias("kept"),
        "lang",
        "tokens",
        "perplexity",
        cutoff.alias("cutoff"),
        bucket.alias("bucket"),
        "row_key",
    )


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` keeps, with all their columns."""
    return exclude_rows(
        docs, score_quality(docs, trusted_ids, config).where(~F.col("kept")), "lang"
    )


def _select_texts_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the texts of the documents in `ids`, in a form that is cheap to read repeatedly."""
    ids, num_ids = materialize_with_metric(ids, F.count("*"))
    if num_ids <= MAX_BROADCAST_IDS:
        return docs.join(F.broadcast(ids), "doc_id", "left_semi").select("text")
    candidates = bloom_prefilter(docs.select("doc_id", "text"), F.col("doc_id"), ids)
    return materialize(
        candidates.join(ids.hint("merge"), "doc_id", "left_semi").select("text")
    )


def _compute_language_thresholds(
    scores: DataFrame, is_calibration: Column, config: QualityConfig
) -> DataFrame:
    """Compute the log-perplexity tertile bounds and calibration statistics per `language`."""
    binned_log_perplexity = (
        F.floor(F.log("perplexity") * _BINS_PER_NAT) + 1
    ) / _BINS_PER_NAT
    texts = scores.where(F.col("tokens") > 0).select(
        F.struct("lang").alias("language"),
        binned_log_perplexity.alias("level"),
        "tokens",
        "text_key",
        is_calibration.alias("calibrates"),
    )
    held_out = materialize(texts.where("calibrates").distinct())
    by_language = _with_excess(held_out, "language")
    fallback = _fallback_tolerance(by_language, config)

    quantile = F.percentile("excess", config.trusted_quantile)
    tolerance = F.when(_has_enough_samples(config), quantile).otherwise(
        F.greatest(quantile, fallback)
    )
    medians = (F.max(name).alias(name) for name in ("median", "median_tokens"))
    stats = F.struct(*medians, tolerance.alias("allowance"))
    has_min_held_out = F.count("*") >= config.min_held_out
    per_language = by_language.groupBy("language").agg(
        F.when(has_min_held_out, stats).alias("own")
    )
    pooled = _with_excess(held_out.withColumn("pool", F.lit(0)), "pool").agg(
        stats.alias("pooled")
    )
    return (
        _compute_tertiles(texts.drop("calibrates").distinct())
        .join(per_language, "language", "left")
        .crossJoin(F.broadcast(pooled))
        .withColumn("norms", F.coalesce("own", "pooled"))
        .select("language", "head", "middle", "norms.*")
    )


def _length_noise_factor() -> Column:
    """Return the log-perplexity spread at this text length, relative to the median length."""
    return F.sqrt(F.greatest(F.try_divide("median_tokens", "tokens"), F.lit(1.0)))


def _with_excess(texts: DataFrame, group: str) -> DataFrame:
    """Add each group's `median` log perplexity and `median_tokens`, and each text's `excess`."""
    medians = texts.groupBy(group).agg(
        F.median("level").alias("median"), F.median("tokens").alias("median_tokens")
    )
    excess = (
        F.ceil(
            (F.col("level") - F.col("median")) / _length_noise_factor() * _BINS_PER_NAT
        )
        / _BINS_PER_NAT
    )
    return (
        Lookup(medians, [group])
        .join(texts, salt_by="text_key")
        .withColumn("excess", excess)
    )


def _has_enough_samples(config: QualityConfig) -> Column:
    """Check whether a group is large enough to expect at least one text above the quantile."""
    return F.count("*") * (1 - config.trusted_quantile) >= 1


def _fallback_tolerance(texts: DataFrame, config: QualityConfig) -> Column:
    """Return the minimum tolerance for languages with too few texts to estimate their quantile.

    This is the quantile across all languages. If that sample is also too small, the quantile is
    bounded from the spread above the median using the one-sided Vysochanskij-Petunin inequality.
    """
    excess = F.col("excess")
    tail_prob = 1 - config.trusted_quantile
    num_stddevs = math.sqrt(max(4 / (9 * tail_prob) - 1, 0)) if tail_prob else 0
    bound = num_stddevs * F.sqrt(F.avg(F.when(excess > 0, excess**2)))
    bound = F.ceil(bound * _BINS_PER_NAT) / _BINS_PER_NAT
    quantile = F.percentile(excess, config.trusted_quantile)
    return F.lit(
        texts.agg(
            F.when(_has_enough_samples(config), quantile).otherwise(bound)
        ).first()[0]
    )


def _compute_tertiles(texts: DataFrame) -> DataFrame:
    """Compute the upper log-perplexity bounds of `head` and `middle` per `language`."""
    window = Window.partitionBy("language")
    cdf = F.sum("count").over(window.orderBy("level")) / F.sum("count").over(window)

    def quantile(probability: float) -> Column:
        return F.min(F.when(F.col("below") >= probability, F.col("level")))

    histogram = texts.groupBy("language", "level").count().withColumn("below", cdf)
    return histogram.groupBy("language").agg(
        quantile(1 / 3).alias("head"), quantile(2 / 3).alias("middle")
    )
