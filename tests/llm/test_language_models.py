"""Test PPM and word model scores against reference implementations and on held-out text."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    random_text,
    split_words,
    with_clashing_columns,
)
from tickwright.llm.additive_models import with_scores
from tickwright.llm.ppm import train_ppm
from tickwright.llm.word_model import train_word_model
from tickwright.operators.rows import create_local_dataframe


def count_ngrams(text: str | None, order: int) -> Counter:
    symbols = (*[256] * order, *(text or "").encode().lower(), 256)
    return Counter(symbols[i : i + order + 1] for i in range(len(symbols) - order))


def train_reference_ppm(train_texts: list[str | None], order: int):
    counts_by_context = defaultdict(Counter)
    for text in train_texts:
        for ngram, frequency in count_ngrams(text, order).items():
            for start in range(order + 1):
                counts_by_context[ngram[start:-1]][ngram[-1]] += frequency

    def compute_probability(ngram: tuple) -> float:
        excluded, escape_probability = set(), 1.0
        for counts in filter(
            None, (counts_by_context[ngram[start:-1]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if ngram[-1] in counts:
                return escape_probability * counts[ngram[-1]] / total
            escape_probability *= len(counts) / total
            excluded |= set(counts)
        return escape_probability / (257 - len(excluded))

    return lambda text: sum(
        frequency * math.log10(compute_probability(ngram))
        for ngram, frequency in count_ngrams(text, order).items()
    )


def tokenize(text: str | None) -> list[bytes]:
    return [*(word.encode().lower() for word in split_words(text)), b" end "]


@pytest.mark.parametrize(
    ("order", "max_broadcast_keys"), [(4, 1_000_000), (5, 40), (0, 0)]
)
def test_scores_match_reference_at_any_broadcast_limit(
    spark, order, max_broadcast_keys, many_partitions
):
    rng = random.Random(5)
    train_texts = [random_text(rng, 60).title() for _ in range(25)] + [
        None,
        "",
        "É" * 3,
        "</s> end",
    ]
    texts = [
        *train_texts,
        random_text(rng, 80),
        "zq9 ÷ unseen zq9",
        "kalo miren " * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "another text"),
        (None, "no id"),
        (None, None),
    ]
    train_df = documents(spark, enumerate(train_texts))
    word_model, n_training_tokens = train_word_model(train_df)
    docs = with_clashing_columns(documents(spark, rows))
    scored_df = with_scores(
        docs,
        word_model,
        train_ppm(train_df, order),
        max_broadcast_keys=max_broadcast_keys,
    )

    reference_scorer = train_reference_ppm(train_texts, order)
    counts = Counter(token for text in train_texts for token in tokenize(text))
    scored_rows = collect(scored_df, clashing=True)
    assert (len(scored_rows), n_training_tokens) == (len(rows), counts.total())
    for row in scored_rows:
        frequencies = [counts[token] for token in tokenize(row["text"])]
        base_score = sum(
            math.log10((count + 1) / (n_training_tokens + len(counts) + 1))
            for count in frequencies
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert (row["base_score"], row["score"]) == pytest.approx(
            (base_score, reference_scorer(row["text"])), rel=1e-9
        )


def test_next_symbol_probabilities_sum_to_one(spark):
    model = train_ppm(documents(spark, [(1, "abracadabra"), (2, "a cadaver")]), order=2)
    ((_, ngram_keys),) = model.keys_of(pa.array(["abzad"]))
    keys = [
        (context << 9 | symbol,)
        for context in set((ngram_keys >> 9).tolist())
        for symbol in range(257)
    ]
    probability_sums = Counter()
    for key, score in model.weigh(
        create_local_dataframe(spark, "key bigint", keys)
    ).collect():
        probability_sums[key >> 9] += 10**score
    assert list(probability_sums.values()) == pytest.approx([1.0] * 6)


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(6)
    model = train_ppm(
        documents(spark, [(doc_id, random_text(rng, 100)) for doc_id in range(50)])
    )
    held_out = [random_text(rng, 30) for _ in range(20)]
    shuffled = ["".join(rng.sample(text, len(text))) for text in held_out]
    scores = [
        row["score"]
        for row in collect(
            with_scores(documents(spark, enumerate(held_out + shuffled)), model)
        )
    ]
    assert all(
        held_out_score > shuffled_score / 3
        for held_out_score, shuffled_score in zip(scores[:20], scores[20:])
    )


def test_empty_training_set_gives_uniform_distribution(spark):
    (row,) = collect(
        with_scores(documents(spark, [(1, "abc")]), train_ppm(documents(spark, [])))
    )
    assert row["score"] == pytest.approx(-4 * math.log10(257))
