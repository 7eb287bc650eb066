"""Tests for quality metrics against a reference implementation, rule ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql.functions import raise_error, when

from airtally.llm.quality_rules import (
    RULES,
    Rule,
    blocked_words_rule,
    evaluate_quality,
    filter_by_quality,
    order_by_rejection_rate,
    plan_cascade,
)
from airtally.llm.queries import quality_verdicts, read_documents
from tests.llm.corpora import (
    make_document_rows,
    create_df,
    generate_text,
    read_sample_rows,
    count_by_columns,
    write_dataset,
)


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_quality_metrics_match_reference(spark, tmp_path, mixed_rows):
    rng = random.Random(6)
    unique_words = [f"word{i}" for i in range(100)]
    texts = [
        "".join(rng.choices(["a ", "b ", "c\n", "#\t"], k=n_words))
        for n_words in range(120)
    ]
    texts += [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words[:50],
            unique_words[:75] + unique_words[:25],
        )
    ]
    texts += [
        " ".join(unique_words[:75] + unique_words[:26]),
        " ".join(map(str, range(200_000))),
    ]
    rows = mixed_rows + make_document_rows(texts)
    actual = quality_verdicts(spark, write_dataset(tmp_path, rows)).collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        (row[0], *reference_quality_metrics(row[1])) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Synthetic low-quality examples, one per rule, based on the same clean text.
    words = generate_text(11).split()
    text_by_rule = {
        None: generate_text(11),
        "too_short": generate_text(11, 49),
        "repeated_phrases": " ".join(words * 2),
        "odd_word_length": " ".join(word * 4 for word in words),
        "many_symbols": "# ".join(words),
        "repeated_lines": generate_text(11)
        + "".join(f"\nmenu\n{word}" for word in words[:30])
        + "\nmenu" * 3,
        "few_letters": " ".join(map(str, range(1_000, 1_100))),
        "mostly_capitals": generate_text(11).upper(),
        "blocked_words": generate_text(11) + " Gros-Mot!",
    }
    rules = [*RULES, blocked_words_rule(["gros-mot", "th."])]
    result_df = evaluate_quality(
        create_df(spark, make_document_rows(text_by_rule.values())), rules
    )
    assert dict(result_df.select("doc_id", "rejected_by").collect()) == dict(
        enumerate(text_by_rule)
    )


def test_verdicts_agree_with_quality_labels(spark, sample_dir):
    labels = {
        doc_id: label for doc_id, label, _ in read_sample_rows(sample_dir, "labels")
    }
    results = [
        row
        for row in quality_verdicts(spark, sample_dir).collect()
        if row.n_words >= 50
    ]
    confusion = Counter((labels.get(row.doc_id), row.kept) for row in results)
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_filter_by_quality_matches_evaluate_quality(spark, mixed_dir):
    docs_df = read_documents(spark, mixed_dir)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert count_by_columns(filtered_df, "doc_id") == count_by_columns(
        evaluate_quality(docs_df).where("kept"), "doc_id"
    )


def test_orders_rules_by_marginal_rejections_per_second():
    slow_rule, fast_rule, redundant_rule, noop_rule = rules = RULES[:4]
    rejected_ids = [{1, 2, 3, 4, 5, 6}, {1, 2, 3}, {1, 2}, set()]
    assert order_by_rejection_rate(rules, rejected_ids, [10, 1, 1, 0.5]) == [
        fast_rule,
        slow_rule,
        noop_rule,
        redundant_rule,
    ]


def test_cascade_starts_with_rule_that_rejects_sampled_rows(spark):
    docs_df = create_df(
        spark, make_document_rows(generate_text(seed).upper() for seed in range(30))
    )
    assert plan_cascade(docs_df)[0].name == "mostly_capitals"


def test_cascade_short_circuits_after_first_rejection(spark, monkeypatch, mixed_dir):
    monkeypatch.setattr(
        "airtally.llm.quality_rules.plan_cascade", lambda docs, rules: rules
    )
    raising_rule = Rule(
        "trap",
        lambda metrics: when(
            metrics["n_words"] < 50, raise_error("evaluated")
        ).otherwise(False),
    )
    assert (
        filter_by_quality(
            read_documents(spark, mixed_dir), [RULES[0], raising_rule]
        ).count()
        > 0
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert quality_verdicts(spark, empty_dir).isEmpty()
