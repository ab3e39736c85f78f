"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

Each rule is grown greedily by information gain on two thirds of the examples, then pruned to the prefix
that performs best on the held-out third. The examples it covers are removed, and the next rule is learned
from the remainder. All counting runs as Spark aggregations; only histograms with a few hundred bins per
feature are collected to the driver.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.frames import named_struct

BINS_PER_LOG_UNIT = 16
MIN_SCALE = 1e-3


class Condition(NamedTuple):
    """``feature > threshold`` if ``above``, otherwise ``feature <= threshold``. Null values never match."""

    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        """Return the condition as a non-nullable boolean column."""
        value = F.col(self.feature)
        return F.coalesce(
            value > self.threshold if self.above else value <= self.threshold,
            F.lit(False),
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Conjunctive rules evaluated in order. The first matching rule flags the row."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE WHEN`` expression that returns the text of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _rule_predicate(rule), " AND ".join(map(str, rule))
            )
        return case_expr

    def to_json(self) -> str:
        """Serialize the rules to JSON for review or storage."""
        return json.dumps(
            [[condition._asdict() for condition in rule] for rule in self.rules]
        )

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize rules produced by ``to_json``."""
        return cls(
            tuple(
                tuple(Condition(**condition) for condition in rule)
                for rule in json.loads(text)
            )
        )


class _Split(NamedTuple):
    gain: float
    margin: int
    condition: Condition
    misses: int


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    min_precision: float = 0.8,
    min_support: float = 0.001,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that predict when the boolean ``label`` column is true.

    ``examples`` is scanned repeatedly, so materialize it first.

    Training stops at the first rule whose precision is below ``min_precision``, or whose true positives
    number fewer than 2 or less than a ``min_support`` fraction of all examples. Ties between conditions are
    broken by the widest margin around the threshold, then by feature order. Rows with a null label are
    ignored. The list is empty unless both classes are present.
    """
    remaining = examples.filter(F.col(label).isNotNull())
    target = F.col(label)
    is_holdout = F.pmod(F.xxhash64(*features), F.lit(3)) == 0
    min_positives = max(2, math.ceil(min_support * remaining.count()))
    rules = []
    while candidate_rule := _grow_rule(
        remaining.filter(~is_holdout), features, target, max_conditions
    ):
        rule, true_positives, n_covered = _prune_rule(
            candidate_rule, remaining, target, is_holdout
        )
        if true_positives < min_positives or true_positives < min_precision * n_covered:
            break
        rules.append(rule)
        remaining = remaining.filter(~_rule_predicate(rule))
    return DecisionList(tuple(rules))


def _rule_predicate(rule: Rule) -> Column:
    return reduce(and_, (condition.holds() for condition in rule), F.lit(True))


def _grow_rule(
    examples: DataFrame, features: Sequence[str], target: Column, max_conditions: int
) -> Rule:
    """Greedily add up to ``max_conditions`` conditions, stopping at zero false positives or no further gain."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        splits = _candidate_splits(
            examples.filter(_rule_predicate(rule)), features, target
        )
        best_split = max(
            splits, key=lambda split: (split.gain, split.margin), default=None
        )
        if best_split is None or best_split.gain <= 0:
            break
        rule += (best_split.condition,)
        if not best_split.misses:
            break
    return rule


def _candidate_splits(
    examples: DataFrame, features: Sequence[str], target: Column
) -> Iterator[_Split]:
    """Score both sides of each bin boundary, using log-scale feature histograms built in a single pass."""
    values = F.array(*[F.col(name).cast("double") for name in features])
    bin_index = F.ceil(F.asinh(F.col("value") / MIN_SCALE) * BINS_PER_LOG_UNIT)
    histogram = (
        examples.select(
            target.alias("target"), F.posexplode(values).alias("feature", "value")
        )
        .filter(F.abs("value") < math.inf)
        .groupBy("feature", bin_index.alias("cell"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count_if("target").alias("hits"),
            F.count("*").alias("rows"),
        )
    )
    for feature_index, group in groupby(
        sorted(histogram.collect()), lambda row: row.feature
    ):
        bins = list(group)
        total_positives = sum(b.hits for b in bins)
        total_rows = sum(b.rows for b in bins)
        left_positives = left_rows = 0
        for lower, upper in pairwise(bins):
            left_positives = left_positives + lower.hits
            left_rows = left_rows + lower.rows
            threshold = _rounded_midpoint(lower.high, upper.low)
            sides = {
                False: (left_positives, left_rows),
                True: (total_positives - left_positives, total_rows - left_rows),
            }
            for above, (n_positives, n_rows) in sides.items():
                if n_positives:
                    gain = n_positives * math.log2(
                        n_positives * total_rows / (n_rows * total_positives)
                    )
                    condition = Condition(features[feature_index], above, threshold)
                    yield _Split(
                        gain, upper.cell - lower.cell, condition, n_rows - n_positives
                    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    rule: Rule, examples: DataFrame, target: Column, is_holdout: Column
) -> tuple[Rule, int, int]:
    """Return the rule prefix with the fewest holdout errors, with its true positive and covered row counts.

    Counts are over all ``examples``. Ties are broken by the fewest errors overall, then by the shorter prefix.
    """
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    agg_exprs = [
        named_struct(
            held_out_worth=F.count_if(predicate & is_holdout & target)
            - F.count_if(predicate & is_holdout & ~target),
            hits=F.count_if(predicate & target),
            covered=F.count_if(predicate),
        )
        for predicate in map(_rule_predicate, prefixes)
    ]
    best_prefix, stats = max(
        zip(prefixes, examples.agg(*agg_exprs).first()),
        key=lambda pair: (pair[1].held_out_worth, 2 * pair[1].hits - pair[1].covered),
    )
    return best_prefix, stats.hits, stats.covered
