"""Tests for the quality rules and the rule cascade. The low-quality texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from hearthlink.llm import queries
from hearthlink.llm.quality_rules import (
    REPETITIVE,
    RULES,
    TOO_SHORT,
    QualityRule,
    apply_quality_rules,
    order_rules,
    plan_cascade,
    run_cascade,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    make_edge_case_documents,
    documents,
    generate_prose,
    words_in,
    write_corpus,
)
from tests.support.compare import assert_rows


def reference_metrics(text: str | None) -> tuple:
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def test_job_matches_reference_metrics_and_quality_labels(
    spark, corpus, texts, tmp_path
):
    rng = random.Random(0)
    fragments = ["a", "b", "é😀", "#", " ", " ", " ", "\n", "\r\n", "\t", "\xa0"]
    fuzz_texts = {-n: "".join(rng.choices(fragments, k=n)) for n in range(1, 400)}
    rows = list((texts | fuzz_texts).items())
    results = queries.quality_verdicts(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert_rows(
        [row[:-1] for row in results],
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )
    assert not any(row.kept and row.base_failed for row in results)
    kept_by_id = {row.doc_id: row.kept for row in results}
    assert all(kept_by_id[doc_id] == quality for doc_id, quality, _ in corpus[1][:-2])


def test_each_rule_rejects_matching_low_quality_text(spark):
    clean = generate_prose(random.Random(0), 300)
    text_by_rule = {
        None: clean,
        "too_short": clean[:100],
        "repetitive": clean[:200] * 9,
        "symbols": clean.replace("a", "#"),
        "duplicate_lines": clean + "".join(f"\nmenu\npage{n}" for n in range(60)),
        "long_words": clean.replace(" ", "abcdefghij "),
        "short_words": " ".join(
            random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=99)
        ),
        "shouting": clean.upper(),
        "few_letters": clean.replace(" ", "1234 "),
        "broken_encoding": clean.replace("é", "�"),
        "bullet_list": "- " + clean.replace("\n", "\n • "),
        "teasers": clean.replace("\n", "..\r\n"),
    }
    results = run_cascade(documents(spark, text_by_rule.values()), RULES).collect()
    assert [row.rejected_by for row in results] == list(text_by_rule)


def test_cascade_short_circuits_after_first_failure(spark):
    def raise_if_too_short(n_words):
        return F.when(n_words < 50, F.raise_error("reached")).otherwise(False)

    rules = [TOO_SHORT, QualityRule("fragile", ("n_words",), raise_if_too_short)]
    results = run_cascade(
        documents(spark, ["short", "word " * 60]).repartition(2), rules
    )
    assert_rows(results.select("doc_id", "kept"), [(0, False), (1, True)])


def test_rules_are_ordered_by_cost_and_conditional_rejection_rate():
    rules = [QualityRule(name, (), bool) for name in ("dear", "twin", "cheap", "rare")]
    costs = {"dear": 100, "twin": 2, "cheap": 1, "rare": 3}
    failures = {
        frozenset(["cheap", "twin", "dear"]): 50,
        frozenset(["rare"]): 5,
        frozenset(): 45,
    }
    steps = order_rules(rules, costs, failures)
    assert [step.rule.name for step in steps] == ["cheap", "rare", "twin", "dear"]
    assert [step.rejection for step in steps] == [0.5, 0.1, 0, 0]


def test_plan_starts_with_the_rule_that_rejects_the_sample(spark):
    steps = plan_cascade(
        documents(spark, ["a few words"] * 900), [REPETITIVE, TOO_SHORT]
    )
    assert [(step.rule, step.rejection) for step in steps] == [
        (TOO_SHORT, 1),
        (REPETITIVE, 0),
    ]


def test_handles_duplicates_null_ids_and_column_collisions(spark):
    docs = make_edge_case_documents(spark, generate_prose(random.Random(0), 99))
    rows = apply_quality_rules(
        docs, [TOO_SHORT, REPETITIVE], report=["n_words"]
    ).collect()
    assert [(row.n_words, row.kept) for row in rows] == [(99, True)] * 3 + [
        (0, False)
    ] * 2
    assert_columns_preserved(rows, "n_words", "kept")
