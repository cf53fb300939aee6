"""Heuristic quality rules, applied as a cascade that stops at the first rule a document fails.

Each rule's cost and selectivity are profiled on a sample. Rules are then ordered greedily by
rejections per second among the remaining documents. The order affects only the cost: a document
is kept if it passes all rules.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlink.llm.columns import (
    nest_row,
    pushdown_barrier,
    lot,
    text_or_empty,
    unnest_row,
)
from hearthlink.llm.ranking import bounded_sample
from hearthlink.llm.text_measures import MEASURES
from hearthlink.storage.scratch import drop_materialized, materialize

# Timing differences between two short jobs below this many seconds are noise.
TIMER_RESOLUTION = 0.005


@dataclass(frozen=True)
class QualityRule:
    """A predicate over ``MEASURES``. ``fails`` takes its arguments in the order of ``measures``."""

    name: str
    measures: tuple[str, ...]
    fails: Callable[..., Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its cost in seconds and its rejection rate on the sample.

    The rate is relative to the sampled documents that passed all previous steps.
    """

    rule: QualityRule
    cost: float
    rejection: float


def max_percent_rule(
    name: str, numerator: str, percent: int, denominator: str
) -> QualityRule:
    """Build a rule that fails when one measure exceeds a percentage of another."""
    return QualityRule(
        name, (numerator, denominator), lambda num, denom: 100 * num > percent * denom
    )


TOO_SHORT = QualityRule("too_short", ("n_words",), lambda n_words: n_words < 50)
REPETITIVE = max_percent_rule("repetitive", "n_repeat_words", 50, "n_words")

RULES = (
    TOO_SHORT,
    REPETITIVE,
    max_percent_rule("symbols", "n_symbols", 10, "n_words"),
    max_percent_rule("duplicate_lines", "n_dup_lines", 30, "n_lines"),
    max_percent_rule("long_words", "word_chars", 1200, "n_words"),
    max_percent_rule("short_words", "n_words", 40, "word_chars"),
    max_percent_rule("shouting", "n_capitals", 30, "word_chars"),
    max_percent_rule("few_letters", "n_non_letters", 30, "word_chars"),
    max_percent_rule("broken_encoding", "n_broken_chars", 1, "word_chars"),
    max_percent_rule("bullet_list", "n_bullet_lines", 90, "n_lines"),
    max_percent_rule("teasers", "n_ellipsis_lines", 30, "n_lines"),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the first rule in the cascade that ``text`` fails.

    Measures listed in ``report`` are computed for every document and added as columns; the rest
    are evaluated only when a rule that needs them is reached. The sample determines only the rule
    order, so ``kept`` is deterministic, but ``rejected_by`` may vary between runs for documents
    that fail multiple rules.

    Null text is treated as empty, so it has no words and is too short. Long texts are not
    truncated. Rows are evaluated independently, including duplicates, and empty input gives empty
    output. Tied rules keep their input order. Other columns pass through, nulls included, unless
    an output column has the same name.
    """
    steps = plan_cascade(docs, rules, report, sample_rows)
    return run_cascade(docs, [step.rule for step in steps], report)


def run_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply the rules in the given order, short-circuiting at each document's first failure."""
    rejection_reasons = [F.when(_fails_rule(rule, report), rule.name) for rule in rules]
    first_failed = F.coalesce(*rejection_reasons, F.lit(None).cast("string"))
    evaluated = _with_measures(docs, report).withColumn(
        "rejected_by", pushdown_barrier(first_failed)
    )
    evaluated = evaluated.withColumn("kept", F.col("rejected_by").isNull())
    return unnest_row(evaluated, *report, "kept", "rejected_by")


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str] = (),
    sample_rows: int = 1000,
) -> list[CascadeStep]:
    """Order the rules by cost and rejection rate on at most ``sample_rows`` random documents."""
    sampled_docs = bounded_sample(
        docs.select("doc_id", "text"), lot(0, "doc_id"), sample_rows
    )
    sample = materialize(
        _with_measures(sampled_docs, report).drop("row"), "rule-sample"
    )
    outcomes = (
        sample.groupBy(*(_fails_rule(rule, report) for rule in rules)).count().collect()
    )
    failure_counts = Counter()
    for *flags, n_docs in outcomes:
        failure_counts[
            frozenset(rule.name for rule, failed in zip(rules, flags) if failed)
        ] += n_docs

    def time_condition(condition: Column) -> float:
        start_time = time.perf_counter()
        sample.select(F.length("text"), condition).write.format("noop").mode(
            "append"
        ).save()
        return time.perf_counter() - start_time

    overhead = min(time_condition(F.lit(False)) for _ in range(2))
    costs = {
        rule.name: (
            0
            if {*rule.measures} <= {*report}
            else time_condition(_fails_rule(rule, report)) - overhead
        )
        for rule in rules
    }
    drop_materialized(sample)
    return order_rules(rules, costs, failure_counts)


def order_rules(
    rules: Sequence[QualityRule],
    costs: Mapping[str, float],
    failure_counts: Mapping[frozenset[str], int],
) -> list[CascadeStep]:
    """Greedily order the rules by rejections per unit cost among the remaining documents.

    ``failure_counts`` maps each combination of failed rules to its document count. Rejection
    counts are smoothed by adding 0.5, so rules that reject nothing in the sample run cheapest first.
    """
    steps, pending_rules, remaining = [], list(rules), dict(failure_counts)
    while pending_rules:
        cost = {rule: max(costs[rule.name], TIMER_RESOLUTION) for rule in pending_rules}
        rejections = {
            rule: sum(n for names, n in remaining.items() if rule.name in names)
            for rule in pending_rules
        }
        best = max(
            pending_rules, key=lambda rule: (rejections[rule] + 0.5) / cost[rule]
        )
        steps.append(
            CascadeStep(
                best, cost[best], rejections[best] / max(sum(remaining.values()), 1)
            )
        )
        pending_rules.remove(best)
        remaining = {
            names: n for names, n in remaining.items() if best.name not in names
        }
    return steps


def _with_measures(docs: DataFrame, report: Sequence[str]) -> DataFrame:
    text = text_or_empty()
    return nest_row(docs, text=text, **{name: MEASURES[name](text) for name in report})


def _fails_rule(rule: QualityRule, report: Sequence[str]) -> Column:
    text = F.col("text")
    return rule.fails(
        *(F.col(m) if m in report else MEASURES[m](text) for m in rule.measures)
    )
