"""Ordered cross-column imputation of missing measures.

Rules run in order and each sees the results of those before it.  A present value is
never changed.  A NULL target takes the rule's formula when every input is present and
0 when any input is missing; a formula that divides by zero leaves the target NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ImputeRule:
    """Fill ``target`` from ``inputs`` with ``formula`` (called with the input columns)."""

    target: str
    inputs: tuple[str, ...]
    formula: Callable[..., Column]


def imputed_value(rule: ImputeRule, cols: dict[str, Column]) -> Column:
    """The rule's result as an expression over the current column expressions."""
    inputs = [cols[name] for name in rule.inputs]
    present = inputs[0].isNotNull()
    for c in inputs[1:]:
        present = present & c.isNotNull()
    filled = F.when(present, rule.formula(*inputs)).otherwise(F.lit(0))
    return F.coalesce(cols[rule.target], filled)


def impute_measures(df: DataFrame, rules: Sequence[ImputeRule]) -> DataFrame:
    """Apply the rules in order, one projection each (later rules see earlier results).

    Separate projections keep each filled measure a column reference for the next rule
    instead of inlining every earlier formula into the later ones.
    """
    out = df
    types = {f.name: f.dataType for f in df.schema.fields}
    for rule in rules:
        cols = {name: F.col(name) for name in (rule.target, *rule.inputs)}
        out = out.withColumn(rule.target, imputed_value(rule, cols).cast(types[rule.target]))
    return out


def _round5(c: Column) -> Column:
    return F.round(c, 5)


# The order-line measure rules, in the order they must run: unit price from sales and
# quantity, quantity from sales and price (truncated), sales, then discount amount,
# discount rate and total from the unit price (quantity is not used for the last three).
ORDER_MEASURE_RULES: tuple[ImputeRule, ...] = (
    ImputeRule("product_price", ("sales", "quantity"), lambda s, q: _round5(F.try_divide(s, q))),
    ImputeRule(
        "quantity", ("sales", "product_price"), lambda s, p: F.try_divide(s, p).try_cast("int")
    ),
    ImputeRule("sales", ("quantity", "product_price"), lambda q, p: _round5(q * p)),
    ImputeRule("discount_amount", ("discount_rate", "product_price"), lambda r, p: _round5(r * p)),
    ImputeRule(
        "discount_rate", ("discount_amount", "product_price"),
        lambda a, p: _round5(F.try_divide(a, p)),
    ),
    ImputeRule("total_amount", ("product_price", "discount_amount"), lambda p, a: _round5(p - a)),
)
