"""Partition-filter rollout audit for a data warehouse, written as Spark DataFrame jobs.

From a catalog of warehouse tables and a log of the queries run against them, the
package finds large partitioned tables that do not yet require a partition filter,
classifies how risky enforcing one would be, estimates the monthly saving and plans
the rollout. Every job is a function from DataFrames to a DataFrame, so Catalyst
sees the whole plan.
"""

from scanwise.model import AuditPolicy, DEFAULT_POLICY

__all__ = ["AuditPolicy", "DEFAULT_POLICY"]
