"""Document quality rules, evaluated as a short-circuit cascade.

Each rule is profiled on a sample. Rules are then ordered greedily by how many remaining documents
they reject per second, and each runs only on documents that passed the earlier rules. The order
affects the cost and the reported rejection reason, but never whether a document passes.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tallyard.llm.tasks import (
    Batches,
    Columns,
    limit_batch_size,
    map_batches,
    repartition_small_input,
    with_computed_columns,
)
from tallyard.llm.text_measures import MEASURES, Measure


@dataclass(frozen=True)
class Rule:
    """A document rejection rule. The `rejects` predicate receives one array per name in `measures`.

    Each name refers to a standard text measure or a custom one in `own_measures`.
    """

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., np.ndarray]
    own_measures: Mapping[str, Measure] = field(default_factory=dict, compare=False)


TOO_SHORT = Rule("too_short", ("n_words",), lambda words: words < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases",
    ("n_repeat_words", "n_words"),
    lambda repeats, words: 2 * repeats > words,
)
STANDARD_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda dup_lines, lines: 2 * dup_lines > lines,
    ),
    Rule(
        "symbols", ("n_symbols", "n_words"), lambda symbols, words: 10 * symbols > words
    ),
    Rule(
        "word_length",
        ("word_chars", "n_words"),
        lambda chars, words: (chars < 3 * words) | (chars > 10 * words),
    ),
    Rule(
        "few_letters",
        ("n_letter_words", "n_words"),
        lambda letter_words, words: 5 * letter_words < 4 * words,
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: CPU `seconds` per measure and a rules-by-documents `rejections` matrix."""

    rules: Sequence[Rule]
    seconds: dict[str, float]
    rejections: np.ndarray

    def cascade(self) -> list[Rule]:
        """Order rules by rejections per second, excluding documents and measures already covered by earlier rules."""
        ordered_rules, computed_measures = [], set()
        pending = dict(zip(self.rules, self.rejections, strict=True))
        is_passing = np.ones(self.rejections.shape[1], bool)

        def score_rule(rule: Rule) -> float:
            cost = sum(
                self.seconds[name]
                for name in rule.measures
                if name not in computed_measures
            )
            # Add a 0.5 pseudocount so that rules with no rejections in the sample are ordered by cost.
            return ((pending[rule] & is_passing).sum() + 0.5) / max(cost, 1e-9)

        while pending:
            ordered_rules.append(max(pending, key=score_rule))
            computed_measures.update(ordered_rules[-1].measures)
            is_passing &= ~pending.pop(ordered_rules[-1])
        return ordered_rules


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add a `kept` flag and `rejected_by`, the first rule in the cascade that the document fails.

    Rule order is chosen from a sample of about `sample_rows` documents, then every document is evaluated
    on its full text. Measures listed in `report` are added for every document, even if the cascade
    did not need them. `carry` lists the input columns to pass through (default: all).

    Null or empty text scores 0 on every measure and is therefore too short. Rows are evaluated independently,
    regardless of id, so duplicate rows get the same result. Empty input returns an empty result.
    """
    return run_cascade(
        docs, profile_rules(docs, rules, sample_rows).cascade(), report, carry
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return the input rows that pass `evaluate_quality`, unchanged."""
    row_without_text = struct("*").withField("text", lit(""))
    evaluated_df = evaluate_quality(
        docs.select(row_without_text.alias("row"), "text"), rules
    )
    return (
        evaluated_df.filter("kept")
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int
) -> RuleProfile:
    """Time every measure and evaluate every rule on a random sample of about `sample_rows` documents."""
    measure_names = sorted({name for rule in rules for name in rule.measures})
    measures = _resolve_measures(rules)

    def profile_batches(batches: Batches) -> Iterator[Columns]:
        for batch in limit_batch_size(batches):
            values, seconds = {}, []
            for name in measure_names:
                start_time = time.thread_time()
                values[name] = measures[name](batch["text"])
                seconds.append(time.thread_time() - start_time)
            yield [seconds], [
                [
                    rule.rejects(*map(values.get, rule.measures)).tolist()
                    for rule in rules
                ]
            ]

    sample_df = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    # Use few partitions, since timings are unreliable on very small batches.
    repartitioned_df = sample_df.repartition(1 + sample_rows // 1_000)
    results = map_batches(
        repartitioned_df,
        profile_batches,
        "seconds array<double>, rejections array<array<boolean>>",
    ).collect()
    seconds = {
        name: sum(result.seconds[idx] for result in results)
        for idx, name in enumerate(measure_names)
    }
    rejections = [
        np.array(result.rejections, bool) for result in results if result.rejections
    ]
    return RuleProfile(
        rules, seconds, np.hstack([np.zeros((len(rules), 0), bool), *rejections])
    )


def run_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Apply the rules in the given order, adding the same columns as `evaluate_quality`."""
    measures = _resolve_measures(rules)

    def evaluate_batch(texts: pa.Array) -> Columns:
        cache = _MeasureCache(texts, measures)
        all_rows = passing_rows = np.arange(len(texts))
        reasons = np.full(len(texts), None)
        for rule in rules:
            is_rejected = rule.rejects(
                *(cache.get(name, passing_rows) for name in rule.measures)
            )
            reasons[passing_rows[is_rejected]] = rule.name
            passing_rows = passing_rows[~is_rejected]
        return [
            *(cache.get(name, all_rows) for name in report),
            np.isin(all_rows, passing_rows),
            reasons,
        ]

    added_schema = ", ".join(
        [*(f"{name} long" for name in report), "kept boolean", "rejected_by string"]
    )
    return with_computed_columns(
        repartition_small_input(docs), ["text"], evaluate_batch, added_schema, carry
    )


def _resolve_measures(rules: Sequence[Rule]) -> dict[str, Measure]:
    measures = dict(MEASURES)
    for rule in rules:
        for name, measure in rule.own_measures.items():
            if measures.setdefault(name, measure) is not measure:
                raise ValueError(f"Two different measures are called {name}.")
    return measures


class _MeasureCache:
    """Per-batch cache that computes each measure lazily, at most once per requested row."""

    def __init__(self, texts: pa.Array, measures: Mapping[str, Measure]) -> None:
        self._texts, self._measures = texts, measures
        self._values: dict[str, np.ndarray] = {}

    def get(self, name: str, row_indices: np.ndarray) -> np.ndarray:
        values = self._values.setdefault(name, np.full(len(self._texts), -1))
        missing = row_indices[values[row_indices] < 0]
        if len(missing):
            values[missing] = self._measures[name](self._texts.take(missing))
        return values[row_indices]
