import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from skytally.llm import kneser_ney, quality
from skytally.llm.kneser_ney import WORDS_PER_SHARD, Sharding
from skytally.llm.packing import unpack_numbers
from skytally.llm.quality import score_quality
from skytally.llm.vocabulary import BOUNDARY_TOKEN
from tests.llm.corpora import make_corpus, generate_text, table

SCHEMA = "doc_id long, text string, lang string"
DIVERSE_TEXT = "an be ci do eu fa gi ho il ju ka lo mi nu op pe qu ra"


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, vocabulary):
        self.vocabulary = vocabulary
        counts = Counter(
            ngram for text in texts for ngram in self.trigrams(text, training=True)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text, training=False):
        tokens = self.vocabulary.encode([text.encode()])[0].tolist()
        tokens = [t for t in tokens if not training or t != self.vocabulary.stutter]
        padded = [BOUNDARY_TOKEN, BOUNDARY_TOKEN, *tokens, BOUNDARY_TOKEN]
        return list(zip(padded, padded[1:], padded[2:]))

    def probability(self, ngram):
        lower_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / self.vocabulary.size
        )
        next_counts = self.followers[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        if not next_counts:
            return lower_prob
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(n, 3)] for n in next_counts.values())
        return (count - discount[min(count, 3)] + backoff_mass * lower_prob) / sum(
            next_counts.values()
        )

    def perplexity(self, text):
        ngrams = self.trigrams(text)
        is_oov = self.vocabulary.is_unknown
        probs = [
            self.probability(g) / kneser_ney.WORDS_PER_SHAPE ** is_oov(g[2])
            for g in ngrams
        ]
        return math.exp(-np.log(probs).mean())


@pytest.mark.parametrize("words_per_shard", [WORDS_PER_SHARD, 20])
def test_sharded_perplexities_match_reference(spark, words_per_shard):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 400)) for _ in range(40)]
    training = texts[:36] + [
        f"{'x' * n}{mark}" for n in range(1, 30, 2) for mark in "!;#"
    ]
    model = kneser_ney.train(
        make_corpus(spark, enumerate(training)), words_per_shard=words_per_shard
    )
    reference = ReferenceKneserNey(training, model.vocabulary)
    tokens = range(model.vocabulary.size)
    assert sum(
        reference.probability((1, 2, token)) for token in tokens
    ) == pytest.approx(1)

    cases = [*texts[34:], "w1", "Quite NEW w1 w1 w1 w1 w2"]
    docs = make_corpus(spark, enumerate(cases)).select("doc_id", "text")
    scores = sorted(kneser_ney.score(docs, model, trigrams_per_lane=100).collect())
    assert [row.tokens for row in scores] == [len(text.split()) + 1 for text in cases]
    expected = [reference.perplexity(text) for text in cases]
    assert [row.perplexity for row in scores] == pytest.approx(expected, rel=2e-4)


def test_words_seen_twice_have_distinct_tokens_and_counts(spark):
    words = [f"w{n:05}" for n in range(70_000)]
    model = kneser_ney.train(make_corpus(spark, enumerate([" ".join(words)] * 2)))
    tokens, _ = model.vocabulary.encode([" ".join(words).encode()])
    assert (
        len(set(tokens)) == len(words) and not model.vocabulary.is_unknown(tokens).any()
    )

    docs = make_corpus(spark, enumerate([" ".join(words), " ".join(reversed(words))]))
    forward, backward = sorted(
        kneser_ney.score(docs.select("doc_id", "text"), model).collect()
    )
    # The trigram and bigram orders each pass half their probability mass to the next lower order.
    assert forward.perplexity == pytest.approx(4 / 3, rel=1e-3)
    assert backward.perplexity > len(words)


def test_sharding_scales_with_corpus_size_and_splits_frequent_tokens():
    token_counts = np.array([3000, 10, 0, 990, 5])
    small, large = (
        Sharding.balanced(token_counts * scale, 100_000) for scale in (1, 10_000)
    )
    assert (small.shards, large.shards) == (64, 401)
    assert large.first.tolist() == [0, 300, 301, 301, 400]
    assert large.pieces.tolist() == [301, 2, 1, 100, 1]


def test_frequent_word_does_not_cause_shard_skew(spark):
    text = " ".join(f"w{n % 97} the w{n % 89}" for n in range(5000))
    model = kneser_ney.train(make_corpus(spark, [(1, text)]))
    shard_sizes = [len(unpack_numbers(row.grams)) for row in model.counts.collect()]
    assert sum(shard_sizes) > 14_000 and max(shard_sizes) < sum(shard_sizes) / 25


def test_undefined_discounts_fall_back_to_defaults():
    assert kneser_ney.estimate_discounts(np.array([0, 9, 0, 0, 0, 0])).tolist() == [
        0,
        0.5,
        1,
        1.5,
    ]


@pytest.fixture(scope="module")
def judged(spark):
    """Score a corpus where ids below 200 are trusted, below 1000 clean and the rest low quality."""
    rows = [(n, generate_text(n, 150), "plain") for n in range(0, 400, 2)]
    rows += [(n, generate_text(n, 150, DIVERSE_TEXT), "rich") for n in range(1, 400, 2)]
    rows += [
        (500, generate_text(500, 200_000), "plain"),
        (501, generate_text(501, 2), "plain"),
    ]
    rows += [
        (502, generate_text(502, 150), None),
        *[(None, generate_text(503, 150), "plain")] * 2,
    ]
    words = generate_text(1000, 150).split()
    # Deliberately corrupted synthetic text.
    bad_texts = [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        "ta " * 150,
    ]
    bad_texts += [generate_text(1001, 150, "xq zzw kkj vbn"), None, "", " \n"]
    rows += [(n, text, "plain") for n, text in enumerate(bad_texts, start=1000)]
    trusted = table(spark, "doc_id long", zip([*range(200), 7, None]))
    return score_quality(table(spark, SCHEMA, rows), trusted).collect()


def test_rejects_low_quality_text_and_keeps_unseen_clean_text(judged):
    assert len(judged) == 413
    assert sorted(row.doc_id for row in judged if not row.kept) == list(
        range(1000, 1008)
    )


def test_cutoffs_and_tertiles_are_computed_per_language(judged):
    cutoffs = {row.lang: row.cutoff for row in judged}
    assert cutoffs["rich"] > 2 * cutoffs["plain"]
    bucket_counts = Counter(row.bucket for row in judged if row.lang == "rich")
    assert all(
        60 <= bucket_counts[bucket] <= 74 for bucket in ("head", "middle", "tail")
    )


def test_rejects_low_quality_text_making_up_half_or_all_of_a_language(spark):
    rows = [
        (n, generate_text(n, 150), "labelled" if n < 200 else "unlabelled")
        for n in range(220)
    ]
    # Deliberately corrupted synthetic text.
    bad_doc_langs = ["labelled"] * 200 + ["unlabelled"] * 20 + ["only junk"] * 20
    rows += [
        (n, generate_text(n, 150, "xq zzw kkj vbn"), lang)
        for n, lang in enumerate(bad_doc_langs, start=1000)
    ]
    docs = table(spark, SCHEMA, rows)
    scores = score_quality(docs, docs.where("doc_id < 150")).collect()
    assert sorted(row.doc_id for row in scores if row.kept) == list(range(220))


def test_rejects_partially_corrupted_text_and_reports_applied_cutoff(spark):
    rows = [(n, generate_text(n, 40 + n % 160), "xx") for n in range(2000)]
    # Deliberately corrupted synthetic text.
    rows += [
        (n, f"{generate_text(n, 90)} {generate_text(n, 10, 'xq zzw kkj')}", "xx")
        for n in range(2000, 2050)
    ]
    docs = table(spark, SCHEMA, rows)
    scores = score_quality(docs, docs.where("doc_id < 1000")).collect()
    kept_counts = Counter(row.doc_id // 1000 for row in scores if row.kept)
    assert kept_counts[1] >= 970 and kept_counts[2] == 0
    assert all(row.kept == (row.perplexity <= row.cutoff) for row in scores)


def test_blank_texts_have_null_perplexity(judged):
    blank_rows = {
        (row.doc_id, row.perplexity, row.bucket) for row in judged if row.tokens == 0
    }
    assert blank_rows == {(n, None, None) for n in (1005, 1006, 1007)}


def test_empty_trusted_set_keeps_all_non_blank_documents(spark):
    docs = table(
        spark, SCHEMA, [(1, "a", "xx"), (2, "b", "xx"), (3, "### " * 999, "xx")]
    )
    assert all(row.kept for row in score_quality(docs, docs.limit(0)).collect())


def test_scores_are_unchanged_when_trusted_ids_exceed_broadcast_limit(
    spark, monkeypatch
):
    docs = table(
        spark, SCHEMA, [(n % 38, generate_text(n, 60), "xx") for n in range(40)]
    )
    trusted = docs.where("doc_id < 30")
    broadcast_scores = sorted(score_quality(docs, trusted).collect())
    monkeypatch.setattr(quality, "MAX_BROADCAST_IDS", 29)
    assert sorted(score_quality(docs, trusted).collect()) == broadcast_scores


def test_scores_corpus_in_batches_with_shuffle_cleanup_enabled(spark, monkeypatch):
    docs = table(spark, SCHEMA, [(n, generate_text(n, 30), "xx") for n in range(200)])
    original_score, batch_sizes = kneser_ney.score, []

    def score_spy(batch, model):
        assert (
            spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
            == "true"
        )
        batch_sizes.append(batch.count())
        return original_score(batch, model)

    monkeypatch.setattr(kneser_ney, "score", score_spy)
    scores = score_quality(docs, docs.where("doc_id < 100")).collect()
    assert sorted(row.doc_id for row in scores) == list(range(200))
    assert sum(batch_sizes) == 200 and max(batch_sizes) < 120
