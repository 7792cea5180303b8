"""Eligibility and risk-class expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanwise.functions.exact import col, pct_tenths
from scanwise.model import ACTIONS, CLASS_ORDER, NEEDS_COORDINATION, NO_HISTORY, SAFE


def is_eligible(size_threshold_gb: float | Column) -> Column:
    """Partitioned, not yet governed and at least the threshold in size.

    A NULL in any of the three columns makes the expression NULL, which a filter
    treats as false, so such rows are excluded.
    """
    threshold = size_threshold_gb if isinstance(size_threshold_gb, Column) else F.lit(float(size_threshold_gb))
    return (
        F.col("is_partitioned")
        & ~F.col("require_partition_filter")
        & (F.col("size_gb") >= threshold)
    )


def risk_class(total: str | Column, unfiltered: str | Column, safe_max_pct: float) -> Column:
    """'no_recent_history' without queries, 'safe' when the rounded percentage is at
    most safe_max_pct, otherwise 'needs_coordination'."""
    # Percentages have one decimal, so a finer limit is rounded down: 5.1 exceeds 5.08.
    safe_max_tenths = int(Decimal(str(safe_max_pct)) * 10)
    return (
        F.when(col(total) == 0, F.lit(NO_HISTORY))
        .when(pct_tenths(unfiltered, total) <= safe_max_tenths, F.lit(SAFE))
        .otherwise(F.lit(NEEDS_COORDINATION))
    )


def class_rank(risk: str | Column = "risk_class") -> Column:
    """Report rank of a class: safe 1, no_recent_history 2, needs_coordination 3."""
    expr = None
    for rank, label in enumerate(CLASS_ORDER, start=1):
        expr = (F.when if expr is None else expr.when)(col(risk) == label, F.lit(rank))
    return expr


def action_for(risk: str | Column = "risk_class") -> Column:
    expr = None
    for label, action in ACTIONS.items():
        expr = (F.when if expr is None else expr.when)(col(risk) == label, F.lit(action))
    return expr
