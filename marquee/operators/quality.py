"""Named data-quality expectations: drop rules, warn rules and their counts.

A rule is a Spark SQL predicate.  A row passes a rule only when the predicate
is TRUE; FALSE and NULL are both violations.  Drop rules remove the row, warn
rules keep it.  Counts are gathered with ``DataFrame.observe`` on the frame
the rules are applied to, so they are computed by the same job that writes
the dataset rather than by a second pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.schemas import Rule

FAILED_RULES = "_failed_rules"

REPORT_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("rule", StringType()),
        StructField("action", StringType()),
        StructField("passed", LongType()),
        StructField("failed", LongType()),
    ]
)


def holds(rule: Rule) -> Column:
    """TRUE when the rule passes; NULL is treated as a failure."""
    return F.coalesce(F.expr(rule.predicate), F.lit(False))


def all_hold(rules: Sequence[Rule]) -> Column:
    cond = F.lit(True)
    for r in rules:
        cond = cond & holds(r)
    return cond


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules a row fails, in declaration order."""
    return F.filter(
        F.array(*[F.when(~holds(r), F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull(),
    )


def rule_metrics(rules: Sequence[Rule]) -> list[Column]:
    out = []
    for r in rules:
        out.append(F.count_if(holds(r)).alias(f"{r.name}__passed"))
        out.append(F.count_if(~holds(r)).alias(f"{r.name}__failed"))
    return out


@dataclass
class QualityLedger:
    """Collects per-rule counts observed while datasets are written."""

    entries: list[tuple[str, str, Sequence[Rule], Observation]] = field(default_factory=list)

    def expect_all_or_drop(self, df: DataFrame, dataset: str, rules: Sequence[Rule]) -> DataFrame:
        obs = Observation(f"quality_{dataset}_{len(self.entries)}")
        self.entries.append((dataset, "drop", rules, obs))
        return df.observe(obs, *rule_metrics(rules)).filter(all_hold(rules))

    def expect_warn(self, df: DataFrame, dataset: str, rules: Sequence[Rule]) -> DataFrame:
        obs = Observation(f"warn_{dataset}_{len(self.entries)}")
        self.entries.append((dataset, "warn", rules, obs))
        return df.observe(obs, *rule_metrics(rules))

    def rows(self) -> list[tuple[str, str, str, int, int]]:
        """Counts of every observed dataset; call after the datasets were written."""
        out = []
        for dataset, action, rules, obs in self.entries:
            m = obs.get
            for r in rules:
                out.append(
                    (dataset, r.name, action, int(m[f"{r.name}__passed"]), int(m[f"{r.name}__failed"]))
                )
        return out

    def report(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), REPORT_SCHEMA)


def expect_all_or_drop(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep only rows passing every rule (no counting)."""
    return df.filter(all_hold(rules))


def rule_counts(df: DataFrame, dataset: str, rules: Sequence[Rule], action: str = "drop") -> DataFrame:
    """Per-rule passed/failed counts of ``df`` as a (dataset, rule, action, passed, failed) frame.

    One global aggregate (partial counts per task, one row to merge), then a
    ``stack`` turns the single row into one row per rule.
    """
    agg = df.agg(*rule_metrics(rules))
    stack_args = ", ".join(
        f"'{r.name}', `{r.name}__passed`, `{r.name}__failed`" for r in rules
    )
    return agg.selectExpr(f"stack({len(rules)}, {stack_args}) as (rule, passed, failed)").select(
        F.lit(dataset).alias("dataset"),
        "rule",
        F.lit(action).alias("action"),
        F.col("passed").cast("bigint"),
        F.col("failed").cast("bigint"),
    )


def quarantine(df: DataFrame, dataset: str, key: str, rules: Sequence[Rule]) -> DataFrame:
    """Rows failing at least one rule, with the names of every rule they fail."""
    return (
        df.withColumn(FAILED_RULES, failed_rules(rules))
        .filter(F.size(F.col(FAILED_RULES)) > 0)
        .select(
            F.lit(dataset).alias("dataset"),
            F.col(key).cast("string").alias("record_key"),
            F.col(FAILED_RULES).alias("failed_rules"),
            F.col("source_file"),
        )
    )
