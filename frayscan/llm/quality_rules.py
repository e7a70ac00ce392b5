"""Rule-based quality filtering with a short-circuit cascade.

Every rule is profiled on a sample, and the rules are ordered by documents rejected per second of runtime. Each
document in the corpus is then checked in that order until a rule rejects it. The sample determines only the evaluation
order, and therefore the cost; it does not affect which documents are kept.
"""

from __future__ import annotations

import copy
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscan.llm.batches import map_texts
from frayscan.llm.measures import TextMetrics
from frayscan.llm.tables import sample_texts

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class Rule:
    """A named quality filter. `rejects` must handle any input, including empty text, because any rule may run first."""

    name: str
    rejects: Callable[[TextMetrics], bool]


RULES = (
    Rule("too_short", lambda metrics: metrics.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda metrics: 100 * metrics.n_repeat_words
        > MAX_REPEATED_PERCENT * metrics.n_words,
    ),
    Rule(
        "repeated_lines", lambda metrics: 2 * metrics.n_dup_lines > len(metrics.lines)
    ),
    Rule("stuttering", lambda metrics: 3 * metrics.n_echoes > metrics.n_words),
    Rule(
        "dominant_word", lambda metrics: metrics.n_top_word > 5 + 0.3 * metrics.n_words
    ),
    Rule("symbols", lambda metrics: 25 * metrics.n_symbols > metrics.word_chars),
    Rule("few_letters", lambda metrics: 2 * metrics.n_letters < metrics.word_chars),
    Rule("shouting", lambda metrics: 2 * metrics.n_capitals > metrics.n_letters),
    Rule(
        "word_length",
        lambda metrics: not 2 * metrics.n_words
        <= metrics.word_chars
        <= 20 * metrics.n_words,
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: total runtime per rule, and document counts per set of rejecting rules."""

    nanoseconds: Sequence[int]
    rejections: Mapping[frozenset[int], int]

    def best_order(self) -> list[int]:
        """Order rule indices greedily by rejections per unit cost, counting only documents that pass earlier rules."""
        order, passing_counts = [], dict(self.rejections)
        remaining_rules = sorted(
            range(len(self.nanoseconds)), key=self.nanoseconds.__getitem__
        )

        def rejections_per_ns(rule: int) -> float:
            return sum(n for rules, n in passing_counts.items() if rule in rules) / max(
                self.nanoseconds[rule], 1
            )

        while remaining_rules:
            order.append(best := max(remaining_rules, key=rejections_per_ns))
            remaining_rules.remove(best)
            passing_counts = {
                rules: n for rules, n in passing_counts.items() if best not in rules
            }
        return order


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Add `kept` and `rejected_by`, the name of the first rule in the cascade that rejects the document, or null.

    `report` lists integer `TextMetrics` attributes to add as columns for every document, including rejected ones. Rule
    order is based on timings from about `sample_size` documents, so `rejected_by` may vary between runs when several
    rules reject a document; `kept` is deterministic.

    Each row is evaluated independently, so duplicate rows get the same result. Null or empty text has no words and is
    rejected by the default rules.
    """
    ordered_rules = [
        rules[index]
        for index in profile_rules(docs, rules, report, sample_size).best_order()
    ]

    def evaluate_batch(texts: list[bytes]) -> Iterator[tuple]:
        for metrics in map(TextMetrics, texts):
            rejected_by = next(
                (rule.name for rule in ordered_rules if rule.rejects(metrics)), None
            )
            yield *(
                getattr(metrics, metric_name) for metric_name in report
            ), rejected_by is None, rejected_by

    schema_fields = [
        *(f"{metric_name} long" for metric_name in report),
        "kept boolean",
        "rejected_by string",
    ]
    return map_texts(docs, evaluate_batch, ", ".join(schema_fields))


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str], sample_size: int
) -> RuleProfile:
    """Profile every rule on a sample. Metrics in `report` are always computed, so they are excluded from timings."""

    def profile_batch(texts: list[bytes]) -> Iterator[tuple]:
        for metrics in map(TextMetrics, texts):
            for metric_name in report:
                getattr(metrics, metric_name)
            rejecting_rules, nanoseconds = [], []
            for index, rule in enumerate(rules):
                metrics_copy = copy.copy(metrics)
                start_ns = time.perf_counter_ns()
                if rule.rejects(metrics_copy):
                    rejecting_rules.append(index)
                nanoseconds.append(time.perf_counter_ns() - start_ns)
            yield rejecting_rules, nanoseconds

    profile_df = map_texts(
        sample_texts(docs, sample_size),
        profile_batch,
        "rejecting array<int>, nanoseconds array<long>",
    )
    total_times = F.array(
        *(F.sum(F.col("nanoseconds")[index]) for index in range(len(rules)))
    )
    summary_rows = (
        profile_df.groupBy("rejecting")
        .agg(F.count("*").alias("n"), total_times.alias("times"))
        .collect()
    )
    return RuleProfile(
        nanoseconds=[
            sum(row.times[index] for row in summary_rows) for index in range(len(rules))
        ],
        rejections={frozenset(row.rejecting): row.n for row in summary_rows},
    )
