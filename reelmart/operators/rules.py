"""Data quality rules that return the violating rows."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import total
from reelmart.operators.frames import literal_rows, union_by_name


@dataclass(frozen=True)
class Rule:
    """A data quality rule: its ID, an issue description, and the condition that is true for violating rows."""

    rule_id: str
    issue: str
    broken: Callable[[], Column]


def find_violations(
    df: DataFrame, rules: Sequence[Rule], context_columns: Sequence[str]
) -> DataFrame:
    """Return one row per violation, with ``rule_id``, ``issue`` and the context columns, in a single pass."""
    conditions = [rule.broken() for rule in rules]
    rule_results = (
        F.struct(
            F.lit(rule.rule_id).alias("rule_id"),
            F.lit(rule.issue).alias("issue"),
            condition.alias("_broken"),
        )
        for rule, condition in zip(rules, conditions)
    )
    invalid_df = df.filter(reduce(operator.or_, conditions))
    return (
        invalid_df.select(F.inline(F.array(*rule_results)), *context_columns)
        .filter("_broken")
        .drop("_broken")
    )


def count_violations(
    violation_dfs: Sequence[DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Count the violating rows per ``rule_id``, returning 0 for rules with no violations."""
    rule_ids_df = literal_rows(
        violation_dfs[0].sparkSession,
        [(rule.rule_id,) for rule in rules],
        rule_id="string",
    )
    count_dfs = (
        df.select("rule_id", F.lit(1).alias("violations")) for df in violation_dfs
    )
    return (
        union_by_name([*count_dfs, rule_ids_df])
        .groupBy("rule_id")
        .agg(total("violations").alias("violations"))
    )
