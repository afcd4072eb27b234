"""Named data-quality rules: flags, a drop gate, a fail gate and their metrics.

A rule is a name, a boolean expression and an action. ``drop`` removes failing
rows; ``fail`` stops the whole update. All rules are evaluated as columns in
one projection and counted in one aggregate, whatever their number, so the
gates never add a pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



@dataclass(frozen=True)
class Rule:
    name: str
    action: str  # "drop" or "fail"
    condition: Column | str

    def __post_init__(self) -> None:
        if self.action not in ("drop", "fail"):
            raise ValueError(f"unknown action {self.action!r} for rule {self.name!r}")

    def passes(self) -> Column:
        """The rule as a flag that is never NULL: a NULL result is a failure."""
        cond = F.expr(self.condition) if isinstance(self.condition, str) else self.condition
        return F.coalesce(cond, F.lit(False))


def with_flags(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add one boolean column per rule, named after it."""
    return df.withColumns({r.name: r.passes() for r in rules})


def passes_drop_rules(rules: list[Rule]) -> Column:
    flags = [F.col(r.name) for r in rules if r.action == "drop"]
    out = F.lit(True)
    for f in flags:
        out = out & f
    return out


def keep_valid(flagged: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows that pass every drop rule, without the flag columns."""
    return flagged.where(passes_drop_rules(rules)).drop(*[r.name for r in rules])


def failed_drop_rules(rules: list[Rule]) -> Column:
    """Names of the drop rules a flagged row fails, in rule order."""
    names = [F.when(~F.col(r.name), F.lit(r.name)) for r in rules if r.action == "drop"]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def rule_totals(flagged: DataFrame, rules: list[Rule], by: list[str] | None = None) -> DataFrame:
    """input_rows, dropped_rows and ``failed_<rule>`` for every rule, in one aggregate.

    One row overall, or one per group of ``by``.
    """
    aggs = [F.count(F.lit(1)).alias("input_rows"), F.count_if(~passes_drop_rules(rules)).alias("dropped_rows")]
    aggs += [F.count_if(~F.col(r.name)).alias(f"failed_{r.name}") for r in rules]
    return flagged.groupBy(*(by or [])).agg(*aggs)


def totals_by_rule(totals: DataFrame, rules: list[Rule], extra: list[str] | None = None) -> DataFrame:
    """Reshape ``rule_totals`` output (one row per group) to one row per rule."""
    extra = extra or []
    per_rule = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                F.lit(r.action).alias("action"),
                (F.col("input_rows") - F.col(f"failed_{r.name}")).alias("passed"),
                F.col(f"failed_{r.name}").alias("failed"),
            )
            for r in rules
        ]
    )
    return totals.select(*extra, F.inline(per_rule), "input_rows", "dropped_rows")


def metrics_payload(rules: list[Rule]) -> Column:
    """The metrics event's JSON text, from a ``rule_totals`` row."""
    quality = F.struct(
        F.col("input_rows").alias("input_rows"),
        F.col("dropped_rows").alias("dropped_rows"),
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("name"),
                    F.lit(r.action).alias("action"),
                    (F.col("input_rows") - F.col(f"failed_{r.name}")).alias("passed"),
                    F.col(f"failed_{r.name}").alias("failed"),
                )
                for r in rules
            ]
        ).alias("rules"),
    )
    return F.to_json(F.struct(F.lit("COMPLETED").alias("status"), quality.alias("quality")))
