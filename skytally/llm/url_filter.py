"""Allow or block URLs using explicit rules, with a word-based classifier as the fallback.

The names in a URL's host and path are segmented into words, so "bestcasinobonus" becomes "best",
"casino" and "bonus". A multinomial naive Bayes classifier scores these words. It is trained on
labelled URLs or, if none are given, on weak labels from the corpus: hosts containing a seed word
are labelled as blocked, so the classifier learns which words co-occur with the seeds.
"""

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.segmentation import count_words, extract_letter_runs, segment_names
from skytally.operators.lookups import Lookup
from skytally.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Words that indicate gambling, adult, pharmacy, spam and advertising hosts.
SEED_WORDS = tuple("""
    casino poker bets betting gambling jackpot adult porn xxx escorts pills viagra cialis spam
    phishing warez ads adserver
    """.split())

# Log odds are summed as integer multiples of this step, so the result is order-independent.
_FIXED_POINT_STEP = 1e-6
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text after the first "://" up to "/", "?" or "#", else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to "?" or "#"; empty if there is no "://"."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def count_page_words(pages: DataFrame) -> DataFrame:
    """Count the words in `html`, excluding tags and entities, for use in name segmentation."""
    return count_words(pages, F.regexp_replace("html", r"<[^<>]*>|&#?\w+;", " "))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    word_counts: DataFrame,
    examples: DataFrame | None = None,
    seed_words: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, `rule`, `verdict` and `block_probability`.

    `rules` has `host`, `path` and `verdict`. A rule matches URLs on its host or any subdomain by
    path prefix. The longest matching rule wins; ties go to the longer host, then to a blocking
    rule. If no rule matches, a URL is blocked when its block probability exceeds 0.5.
    `word_counts` is as for `segment_names`, and `examples` has `url` and `blocked`.

    A null `url`, or one without "://", has an empty host and path and is classified by the class
    prior alone. Rules and examples with nulls are ignored. Duplicate rows get the same result and
    count once in training. With no training data, any URL not blocked by a rule is allowed.
    """
    # Materialize so that the row IDs stay stable across task retries.
    urls = materialize(
        pages.select("page_id", *_host_and_path_columns()).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    training_urls = (
        urls
        if examples is None
        else examples.select(*_host_and_path_columns(), "blocked").dropna()
    )
    all_urls = urls.select("host", "path").union(training_urls.select("host", "path"))
    segmentations = segment_names(
        all_urls.select(_explode_url_names()),
        _add_seed_word_counts(word_counts, seed_words),
    )
    segmentations = Lookup(segmentations, ["name"])
    if examples is None:
        training_urls = _label_by_seed_words(urls, segmentations, seed_words)
    prior, weights = _train_classifier(training_urls, segmentations)

    weighted_names = weights.join(
        urls.select("row", _explode_url_names()), salt_by="row"
    )
    url_weights = weighted_names.groupBy("row").agg(F.sum("weight").alias("weight"))
    scored_urls = urls.join(url_weights, "row", "left").join(
        _match_url_rules(urls, rules), "row", "left"
    )
    log_odds = prior + F.coalesce("weight", F.lit(0)) * _FIXED_POINT_STEP
    return scored_urls.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(log_odds > 0, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        (1 / (1 + F.exp(-log_odds))).alias("block_probability"),
    )


def _host_and_path_columns() -> list[Column]:
    return [
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    ]


def _explode_url_names() -> Column:
    """Explode the host and path into one row per distinct `name`. Percent escapes are delimiters."""
    path = F.regexp_replace("path", "%[0-9A-Fa-f]{2}", " ")
    return F.explode(
        F.array_distinct(extract_letter_runs(F.concat_ws(" ", "host", path)))
    ).alias("name")


def _add_seed_word_counts(
    word_counts: DataFrame, seed_words: Sequence[str]
) -> DataFrame:
    """Add one occurrence of each seed word, so it is recognized even if absent from the corpus."""
    seed_counts = word_counts.sparkSession.range(1).select(
        F.explode(_string_array_literal(seed_words)), F.lit(1)
    )
    return word_counts.select("word", "uses").union(seed_counts)


def _string_array_literal(words: Sequence[str]) -> Column:
    return F.lit(list(words)).cast("array<string>")


def _label_by_seed_words(
    urls: DataFrame, segmentations: Lookup, seed_words: Sequence[str]
) -> DataFrame:
    hosts = (
        urls.select("host")
        .distinct()
        .withColumn("name", F.explode(extract_letter_runs(F.col("host"))))
    )
    seed_matches = segmentations.join(hosts).where(
        F.arrays_overlap("words", _string_array_literal(seed_words))
    )
    blocked_hosts = Lookup(
        seed_matches.select("host", F.lit(True).alias("blocked")).distinct(), ["host"]
    )
    return blocked_hosts.join(urls, "left", salt_by="row").fillna({"blocked": False})


def _train_classifier(
    examples: DataFrame, segmentations: Lookup
) -> tuple[float, Lookup]:
    """Return the prior log odds of blocking and a lookup of each `name`'s log-odds `weight`."""
    blocked = F.col("blocked")
    class_counts = F.count_if(blocked).alias("bad"), F.count_if(~blocked).alias("good")
    examples = examples.where(F.col("host") != "").select("host", "path", "blocked")
    examples = materialize(examples.distinct())
    num_blocked_urls, num_allowed_urls = examples.agg(*class_counts).first()

    name_counts = segmentations.join(
        examples.select("blocked", _explode_url_names())
        .groupBy("name")
        .agg(*class_counts)
    )
    class_sums = F.sum("bad").alias("bad"), F.sum("good").alias("good")
    word_counts = materialize(
        name_counts.withColumn("word", F.explode("words"))
        .groupBy("word")
        .agg(*class_sums)
    )
    num_blocked_words, num_allowed_words = (
        1 + (total or 0) for total in word_counts.agg(*class_sums).first()
    )
    # Smoothing splits each word's two pseudo-counts in proportion to class size. An equal split
    # would make every rare word evidence for the minority class, even one never seen in it.
    blocked_share = num_blocked_words / (num_blocked_words + num_allowed_words)
    log_ratio = F.log1p(F.col("bad") / (2 * blocked_share)) - F.log1p(
        F.col("good") / (2 - 2 * blocked_share)
    )
    word_weights = word_counts.select(
        "word", F.round(log_ratio / _FIXED_POINT_STEP).cast("long").alias("weight")
    )
    words = segmentations.table.select("name", F.explode("words").alias("word"))
    name_weights = (
        words.join(word_weights, "word")
        .groupBy("name")
        .agg(F.sum("weight").alias("weight"))
    )
    return math.log((num_blocked_urls + 1) / (num_allowed_urls + 1)), Lookup(
        name_weights, ["name"]
    )


def _match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority `rule` and its `verdict` for each `row` that matches a rule."""
    domain_rules = rules.select(
        extract_host(F.concat(F.lit("://"), "host")).alias("domain"),
        F.col("path").alias("prefix"),
        "verdict",
    )
    domain_rules = Lookup(
        domain_rules.dropna().where(F.col("domain") != "").distinct(), ["domain"]
    )
    max_depth = (
        domain_rules.table.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    suffixes = (
        F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    )
    domains = F.explode(F.array_distinct(F.array(*suffixes))).alias("domain")
    domain_matches = domain_rules.join(
        urls.select("row", "path", domains), salt_by="row"
    )
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.length("domain"), "verdict", rule.alias("rule")
    )
    matches_by_row = domain_matches.where(F.startswith("path", "prefix")).groupBy("row")
    return matches_by_row.agg(F.max(priority).alias("best")).select(
        "row", "best.rule", "best.verdict"
    )
