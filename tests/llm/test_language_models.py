"""Tests for PPM and unigram scores against hand-computed values and a reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from airtally.llm.ppm import train_ppm
from airtally.llm.queries import language_model_scores
from airtally.llm.scoring import score_documents
from airtally.llm.unigram import train_unigram
from tests.llm.corpora import (
    make_document_rows,
    create_df,
    make_edge_case_rows,
    generate_text,
    write_dataset,
)

END_SYMBOL = 256


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    symbols = [END_SYMBOL] * order + list((text or "").encode().lower()) + [END_SYMBOL]
    return [tuple(symbols[i : i + order + 1]) for i in range(len(symbols) - order)]


def train_reference_ppm(train_texts: list[str | None], order: int):
    counts_by_context = defaultdict(Counter)
    for text in train_texts:
        for *context, symbol in extract_ngrams(text, order):
            for backoff in range(order + 1):
                counts_by_context[tuple(context[backoff:])][symbol] += 1

    @cache
    def get_probability(ngram: tuple) -> float:
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            if counts := counts_by_context.get(ngram[backoff:-1]):
                total = len(counts) + sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                )
                if ngram[-1] in counts:
                    return escape_prob * counts[ngram[-1]] / total
                escape_prob *= len(counts) / total
                excluded |= set(counts)
        return escape_prob / (257 - len(excluded))

    assert sum(
        get_probability((*b"there"[:order], symbol)) for symbol in range(257)
    ) == pytest.approx(1)
    return lambda text: sum(
        math.log10(get_probability(ngram)) for ngram in extract_ngrams(text, order)
    )


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END_SYMBOL]


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[-1]))

    assert sort_rows(actual) == [
        pytest.approx(row, abs=1e-7) for row in sort_rows(expected)
    ]


def test_ppm_escape_and_exclusion_match_hand_computed_values(spark):
    model = train_ppm(create_df(spark, make_document_rows(["abac"])), order=1)
    scores_df = score_documents(
        create_df(spark, make_document_rows(["ab", "z"])), {"ppm": model}
    )
    # Order-0 counts: a=2, b=1, c=1, end=1, escape=4. Escaping from the "b" or start context excludes "a".
    prob_ab = 1 / 2 * 1 / 4 * (1 / 2 * 1 / 7)
    prob_z = (1 / 2 * 4 / 7 * 1 / 253) * 1 / 9
    assert_close(
        scores_df.select("doc_id", "ppm.log10_p").collect(),
        [(0, math.log10(prob_ab)), (1, math.log10(prob_z))],
    )


def test_scores_match_reference(spark, tmp_path):
    rows = make_edge_case_rows() + [
        (600 + i, generate_text(i), "en", "site", 0) for i in range(40)
    ]

    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    train_texts = [text for doc_id, text, *_ in rows if not is_held_out(doc_id)]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    score_ppm = train_reference_ppm(train_texts, 4)
    total, expected = counts.total(), []
    for doc_id, text, *_ in rows:
        freqs = [counts[token] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in freqs
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(freqs),
                len(freqs) - freqs.count(0),
                total,
                unigram_score,
                score_ppm(text),
            )
        )
    scores_df = language_model_scores(spark, write_dataset(tmp_path, rows)).drop(
        "bits_per_byte"
    )
    assert_close(scores_df.collect(), expected)


@pytest.mark.parametrize("order, broadcast_keys", [(5, 0), (2, 50), (0, 5)])
def test_ppm_scores_are_independent_of_broadcast_limit(
    spark, as_if_large, order, broadcast_keys
):
    train_texts = [generate_text(seed) for seed in range(20)]
    texts = [
        generate_text(3),
        generate_text(50),
        generate_text(51, lang="fr"),
        "q " * 500,
        None,
    ]
    train_df = create_df(spark, make_document_rows(train_texts))
    docs_df = create_df(spark, make_document_rows(texts))
    scores_df = score_documents(
        docs_df, {"ppm": train_ppm(train_df, order)}, broadcast_keys
    )
    expected = list(enumerate(map(train_reference_ppm(train_texts, order), texts)))
    assert_close(scores_df.select("doc_id", "ppm.log10_p").collect(), expected)


def test_rare_words_stay_in_vocabulary_when_not_broadcast(spark):
    model = train_unigram(create_df(spark, make_document_rows(["a a a a b"])))
    [(_, score)] = score_documents(
        create_df(spark, make_document_rows(["A b c b"])), {"words": model}, 1
    ).collect()
    assert tuple(score) == pytest.approx((5, 4, math.log10(5 * 2 * 1 * 2 * 2 / 10**5)))


def test_empty_training_set_gives_uniform_distribution(spark, empty_dir):
    scores_df = score_documents(
        create_df(spark, make_document_rows(["ab"])),
        {"ppm": train_ppm(create_df(spark, []))},
    )
    assert scores_df.first().ppm.log10_p == pytest.approx(-3 * math.log10(257))
    assert language_model_scores(spark, empty_dir).isEmpty()
