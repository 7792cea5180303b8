"""Reference SQL for the audit jobs, written for DuckDB over the same tables.

Each constant states, independently of the DataFrame code, what one job returns.
The tests run them on DuckDB over the Parquet tables (registered as views named
table_catalog, query_history, table_storage, audit_scenarios) and compare the
results with the Spark jobs. Rounding is done with integer arithmetic: the
percentage in tenths is (2000 * unfiltered + total) // (2 * total), and a saving
in cents is (2 * bytes * k + 10^13) // (2 * 10^13) with k = price * factor * 1000.
"""

from __future__ import annotations

# Per-table counters of the whole log; NULL flags count only in the total.
_STATS = """
stats AS (
    SELECT project_id, dataset_id, table_id,
           count(*) AS total_queries,
           count(*) FILTER (WHERE used_partition_filter = false) AS unfiltered_queries,
           CAST(coalesce(sum(bytes_processed) FILTER (WHERE used_partition_filter = false), 0) AS HUGEINT) AS unfiltered_bytes
    FROM {history}
    GROUP BY ALL
)"""


def _report(threshold: str = "10.0", k: str = "5625", history: str = "query_history", catalog: str = "table_catalog") -> str:
    """CTEs `stats` and `report` (unordered, with counters and the class rank)."""
    return (
        "WITH "
        + _STATS.format(history=history)
        + f""",
usage AS (
    SELECT c.project_id, c.dataset_id, c.table_id, c.size_gb, c.partition_column,
           coalesce(s.total_queries, 0) AS total_queries,
           coalesce(s.unfiltered_queries, 0) AS unfiltered_queries,
           coalesce(s.unfiltered_bytes, 0) AS unfiltered_bytes
    FROM {catalog} c
    LEFT JOIN stats s
      ON c.project_id = s.project_id AND c.dataset_id = s.dataset_id AND c.table_id = s.table_id
    WHERE c.is_partitioned AND NOT c.require_partition_filter AND c.size_gb >= {threshold}
),
report AS (
    SELECT *,
           CASE WHEN total_queries = 0 THEN 0.0
                ELSE ((2000 * unfiltered_queries + total_queries) // (2 * total_queries)) / 10.0 END AS pct_unfiltered,
           CASE WHEN total_queries = 0 THEN 'no_recent_history'
                WHEN (2000 * unfiltered_queries + total_queries) // (2 * total_queries) <= 50 THEN 'safe'
                ELSE 'needs_coordination' END AS risk_class,
           (2 * unfiltered_bytes * {k} + 10000000000000) // 20000000000000 AS cents
    FROM usage
),
ranked AS (
    SELECT *, CAST(cents AS DOUBLE) / 100 AS monthly_savings_usd,
           CASE risk_class WHEN 'safe' THEN 1 WHEN 'no_recent_history' THEN 2 ELSE 3 END AS class_rank
    FROM report
)
"""
    )


_REPORT_COLUMNS = """project_id, dataset_id, table_id, size_gb, partition_column, total_queries,
       pct_unfiltered, risk_class, monthly_savings_usd"""
_REPORT_ORDER = "class_rank, monthly_savings_usd DESC, project_id NULLS FIRST, dataset_id NULLS FIRST, table_id NULLS FIRST"

ROLLOUT_REPORT_SQL = _report() + f"SELECT {_REPORT_COLUMNS} FROM ranked ORDER BY {_REPORT_ORDER}"

# 50 GB at USD 5.00 per TB: k = 5.00 * 0.90 * 1000.
ROLLOUT_REPORT_CUSTOM_POLICY_SQL = _report("50.0", "4500") + f"SELECT {_REPORT_COLUMNS} FROM ranked ORDER BY {_REPORT_ORDER}"

_RECENT_HISTORY = "(SELECT * FROM query_history WHERE run_date BETWEEN DATE '2026-05-31' AND DATE '2026-07-01')"

_LAST_30_DAYS = "(SELECT * FROM query_history WHERE run_date BETWEEN DATE '2026-06-01' AND DATE '2026-07-01')"

RECENT_HISTORY_SQL = "SELECT * FROM " + _LAST_30_DAYS

RECENT_HISTORY_REPORT_SQL = (
    _report(history=_RECENT_HISTORY) + f"SELECT {_REPORT_COLUMNS} FROM ranked ORDER BY {_REPORT_ORDER}"
)

ELIGIBLE_TABLES_SQL = """
SELECT * FROM table_catalog
WHERE is_partitioned AND NOT require_partition_filter AND size_gb >= 10.0
"""

QUERY_STATS_SQL = (
    "WITH "
    + _STATS.format(history="query_history")
    + """
SELECT project_id, dataset_id, table_id, total_queries, unfiltered_queries,
       CAST(unfiltered_bytes AS DECIMAL(38,0)) AS unfiltered_bytes,
       ((2000 * unfiltered_queries + total_queries) // (2 * total_queries)) / 10.0 AS pct_unfiltered
FROM stats
"""
)

TABLE_USAGE_SQL = _report() + """
SELECT project_id, dataset_id, table_id, size_gb, partition_column, total_queries, unfiltered_queries,
       CAST(unfiltered_bytes AS DECIMAL(38,0)) AS unfiltered_bytes, pct_unfiltered
FROM ranked
"""

RISK_CLASSIFICATION_SQL = _report() + """
SELECT project_id, dataset_id, table_id, total_queries, pct_unfiltered, risk_class FROM ranked
"""

SAVINGS_ESTIMATE_SQL = _report() + """
SELECT project_id, dataset_id, table_id, CAST(unfiltered_bytes AS DECIMAL(38,0)) AS unfiltered_bytes, monthly_savings_usd
FROM ranked
"""

AUDIT_SUMMARY_SQL = _report() + """
SELECT count(*) AS eligible_tables,
       count(*) FILTER (WHERE risk_class = 'safe') AS safe_tables,
       count(*) FILTER (WHERE risk_class = 'needs_coordination') AS needs_coordination_tables,
       count(*) FILTER (WHERE risk_class = 'no_recent_history') AS no_recent_history_tables,
       CAST(coalesce(sum(cents) FILTER (WHERE risk_class = 'safe'), 0) AS DOUBLE) / 100 AS safe_savings_usd
FROM ranked
"""

TOP_TABLES_SQL = _report() + f"""
SELECT CAST(row_number() OVER (ORDER BY {_REPORT_ORDER}) AS INTEGER) AS position, {_REPORT_COLUMNS}
FROM ranked
ORDER BY position
LIMIT 10
"""

CLASS_TOTALS_SQL = _report() + """
, classes AS (SELECT * FROM (VALUES ('safe'), ('no_recent_history'), ('needs_coordination')) t(risk_class))
SELECT k.risk_class,
       count(r.risk_class) AS tables,
       CAST(coalesce(sum(r.total_queries), 0) AS BIGINT) AS total_queries,
       CAST(coalesce(sum(r.unfiltered_bytes), 0) AS DECIMAL(38,0)) AS unfiltered_bytes,
       CAST(coalesce(sum(r.cents), 0) AS DOUBLE) / 100 AS monthly_savings_usd
FROM classes k LEFT JOIN ranked r ON r.risk_class = k.risk_class
GROUP BY k.risk_class
"""


def _contacts(history: str) -> str:
    return _report(history=history) + f""",
coordination AS (SELECT DISTINCT project_id, dataset_id, table_id FROM ranked WHERE risk_class = 'needs_coordination'),
per_user AS (
    SELECT h.project_id, h.dataset_id, h.table_id, h.user_email,
           count(*) AS unfiltered_queries,
           CAST(coalesce(sum(h.bytes_processed), 0) AS DECIMAL(38,0)) AS unfiltered_bytes
    FROM {history} h
    JOIN coordination c
      ON h.project_id = c.project_id AND h.dataset_id = c.dataset_id AND h.table_id = c.table_id
    WHERE h.used_partition_filter = false
    GROUP BY ALL
),
contacts AS (
    SELECT *, CAST(row_number() OVER (
               PARTITION BY project_id, dataset_id, table_id
               ORDER BY unfiltered_bytes DESC, unfiltered_queries DESC, user_email ASC NULLS LAST) AS INTEGER) AS contact_rank
    FROM per_user
)
"""


COORDINATION_CONTACTS_SQL = _contacts("query_history") + "SELECT * FROM contacts WHERE contact_rank <= 3"

COORDINATION_CONTACTS_RECENT_SQL = _contacts(_RECENT_HISTORY) + "SELECT * FROM contacts WHERE contact_rank <= 3"

CONTACT_PRIORITIES_SQL = _contacts("query_history") + """
SELECT user_email, count(*) AS coordination_tables, min(contact_rank) AS best_rank,
       CAST(sum(unfiltered_bytes) AS DECIMAL(38,0)) AS unfiltered_bytes,
       CAST(sum(unfiltered_queries) AS BIGINT) AS unfiltered_queries
FROM contacts WHERE contact_rank <= 3
GROUP BY user_email
"""

ACTION_QUEUES_SQL = _report() + """
SELECT risk_class,
       CAST(row_number() OVER (PARTITION BY risk_class ORDER BY monthly_savings_usd DESC,
            project_id NULLS FIRST, dataset_id NULLS FIRST, table_id NULLS FIRST) AS INTEGER) AS queue_position,
       CASE risk_class WHEN 'safe' THEN 'enable' WHEN 'no_recent_history' THEN 'investigate_usage'
            ELSE 'contact_owner' END AS action,
       project_id, dataset_id, table_id, size_gb, partition_column, total_queries, pct_unfiltered, monthly_savings_usd
FROM ranked
"""

CUMULATIVE_ROLLOUT_SAVINGS_SQL = _report() + """
, safe AS (
    SELECT *, row_number() OVER (ORDER BY monthly_savings_usd DESC,
              project_id NULLS FIRST, dataset_id NULLS FIRST, table_id NULLS FIRST) AS pos
    FROM ranked WHERE risk_class = 'safe'
)
SELECT CAST(pos AS INTEGER) AS queue_position, project_id, dataset_id, table_id, monthly_savings_usd,
       CAST(sum(cents) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100
           AS cumulative_savings_usd
FROM safe
"""

DATASET_ROLLOUT_SUMMARY_SQL = _report() + """
SELECT project_id, dataset_id, count(*) AS tables,
       count(*) FILTER (WHERE risk_class = 'safe') AS safe_tables,
       count(*) FILTER (WHERE risk_class = 'needs_coordination') AS needs_coordination_tables,
       count(*) FILTER (WHERE risk_class = 'no_recent_history') AS no_recent_history_tables,
       CAST(coalesce(sum(cents) FILTER (WHERE risk_class = 'safe'), 0) AS DOUBLE) / 100 AS safe_savings_usd,
       CAST(sum(cents) AS DOUBLE) / 100 AS all_savings_usd
FROM ranked
GROUP BY project_id, dataset_id
"""

SAFE_TABLE_EXCEPTIONS_SQL = _report() + """
, safe AS (SELECT DISTINCT project_id, dataset_id, table_id FROM ranked WHERE risk_class = 'safe')
SELECT h.project_id, h.dataset_id, h.table_id, h.user_email,
       count(*) AS unfiltered_queries, max(h.run_date) AS last_run_date
FROM query_history h
JOIN safe s ON h.project_id = s.project_id AND h.dataset_id = s.dataset_id AND h.table_id = s.table_id
WHERE h.used_partition_filter = false
GROUP BY ALL
"""

GOVERNED_TABLE_VIOLATIONS_SQL = """
WITH governed AS (
    SELECT DISTINCT project_id, dataset_id, table_id FROM table_catalog WHERE require_partition_filter
)
SELECT h.project_id, h.dataset_id, h.table_id, h.user_email,
       count(*) AS rejected_queries, min(h.run_date) AS first_run_date, max(h.run_date) AS last_run_date
FROM query_history h
JOIN governed g ON h.project_id = g.project_id AND h.dataset_id = g.dataset_id AND h.table_id = g.table_id
WHERE h.used_partition_filter = false
GROUP BY ALL
"""

_STORAGE_TOTALS = """
totals AS (
    SELECT project_id, dataset_id, table_id,
           sum(size_bytes) AS bytes, sum(row_count) AS rows_, max(last_modified_date) AS modified,
           count(*) AS partitions
    FROM table_storage GROUP BY ALL
)"""

BUILD_CATALOG_SQL = "WITH " + _STORAGE_TOTALS + """
SELECT c.project_id, c.dataset_id, c.table_id, c.is_partitioned, c.partition_column,
       CAST(t.bytes AS DOUBLE) / 1e9 AS size_gb, CAST(t.rows_ AS BIGINT) AS row_count,
       c.require_partition_filter, c.created_date, t.modified AS last_modified_date
FROM table_catalog c
LEFT JOIN totals t ON c.project_id = t.project_id AND c.dataset_id = t.dataset_id AND c.table_id = t.table_id
"""

AUDIT_FROM_BUILT_CATALOG_SQL = (
    _report(catalog="(" + BUILD_CATALOG_SQL + ")")
    + f"SELECT {_REPORT_COLUMNS} FROM ranked ORDER BY {_REPORT_ORDER}"
)

CATALOG_SIZE_DRIFT_SQL = "WITH " + _STORAGE_TOTALS + """
SELECT c.project_id, c.dataset_id, c.table_id, c.size_gb AS catalog_size_gb,
       CAST(t.bytes AS DOUBLE) / 1e9 AS storage_size_gb,
       CASE WHEN c.size_gb = 0 THEN NULL
            ELSE 100 * (CAST(t.bytes AS DOUBLE) / 1e9 - c.size_gb) / c.size_gb END AS drift_pct
FROM table_catalog c
JOIN totals t ON c.project_id = t.project_id AND c.dataset_id = t.dataset_id AND c.table_id = t.table_id
WHERE c.size_gb IS NOT NULL AND t.bytes IS NOT NULL
"""

STORAGE_ORPHANS_SQL = "WITH " + _STORAGE_TOTALS + """
SELECT t.project_id, t.dataset_id, t.table_id, t.partitions,
       CAST(coalesce(t.bytes, 0) AS DECIMAL(38,0)) AS size_bytes, t.modified AS last_modified_date
FROM totals t
WHERE NOT EXISTS (
    SELECT 1 FROM table_catalog c
    WHERE c.project_id = t.project_id AND c.dataset_id = t.dataset_id AND c.table_id = t.table_id
)
"""

WINDOW_CLASS_CHANGES_SQL = """
WITH tables AS (
    SELECT DISTINCT project_id, dataset_id, table_id FROM table_catalog
    WHERE is_partitioned AND NOT require_partition_filter AND size_gb >= 10.0
),
counts AS (
    SELECT t.project_id, t.dataset_id, t.table_id,
           count(h.query_id) AS ta,
           count(h.query_id) FILTER (WHERE h.used_partition_filter = false) AS ua,
           count(h.query_id) FILTER (WHERE h.run_date BETWEEN DATE '2026-05-31' AND DATE '2026-07-01') AS tr,
           count(h.query_id) FILTER (WHERE h.run_date BETWEEN DATE '2026-05-31' AND DATE '2026-07-01'
                                       AND h.used_partition_filter = false) AS ur
    FROM tables t
    LEFT JOIN query_history h
      ON h.project_id = t.project_id AND h.dataset_id = t.dataset_id AND h.table_id = t.table_id
    GROUP BY ALL
),
classed AS (
    SELECT *,
           CASE WHEN ta = 0 THEN 'no_recent_history' WHEN (2000 * ua + ta) // (2 * ta) <= 50 THEN 'safe'
                ELSE 'needs_coordination' END AS ca,
           CASE WHEN tr = 0 THEN 'no_recent_history' WHEN (2000 * ur + tr) // (2 * tr) <= 50 THEN 'safe'
                ELSE 'needs_coordination' END AS cr
    FROM counts
)
SELECT project_id, dataset_id, table_id, ta AS total_queries_all, ca AS risk_class_all,
       tr AS total_queries_recent, cr AS risk_class_recent
FROM classed WHERE ca <> cr
"""

ROLLING_READINESS_SQL = """
WITH tables AS (
    SELECT DISTINCT project_id, dataset_id, table_id FROM table_catalog
    WHERE is_partitioned AND NOT require_partition_filter AND size_gb >= 10.0
),
days AS (
    SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2026-06-02', DATE '2026-07-02', INTERVAL 1 DAY) t(d)
),
grid AS (SELECT * FROM tables, days),
counts AS (
    SELECT g.project_id, g.dataset_id, g.table_id, g.as_of,
           count(h.query_id) AS t, count(h.query_id) FILTER (WHERE h.used_partition_filter = false) AS u
    FROM grid g
    LEFT JOIN query_history h
      ON h.project_id = g.project_id AND h.dataset_id = g.dataset_id AND h.table_id = g.table_id
     AND h.run_date BETWEEN g.as_of - INTERVAL 30 DAY AND g.as_of
    GROUP BY ALL
)
SELECT project_id, dataset_id, table_id, as_of, t AS total_queries,
       CASE WHEN t = 0 THEN 0.0 ELSE ((2000 * u + t) // (2 * t)) / 10.0 END AS pct_unfiltered,
       CASE WHEN t = 0 THEN 'no_recent_history' WHEN (2000 * u + t) // (2 * t) <= 50 THEN 'safe'
            ELSE 'needs_coordination' END AS risk_class
FROM counts
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(CAST(timezone('UTC', exported_at) AS DATE) - run_date AS INTEGER) AS lateness_days,
       count(*) AS rows, count(*) FILTER (WHERE used_partition_filter = false) AS unfiltered_rows
FROM query_history
GROUP BY 1
"""

OBSERVED_PRUNING_RATIO_SQL = """
WITH m AS (
    SELECT project_id, dataset_id, table_id,
           count(*) FILTER (WHERE used_partition_filter) AS filtered_queries,
           count(*) FILTER (WHERE NOT used_partition_filter) AS unfiltered_queries,
           avg(bytes_processed) FILTER (WHERE used_partition_filter) AS mean_filtered_bytes,
           avg(bytes_processed) FILTER (WHERE NOT used_partition_filter) AS mean_unfiltered_bytes
    FROM query_history
    WHERE bytes_processed IS NOT NULL AND used_partition_filter IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN mean_unfiltered_bytes = 0 THEN NULL
               ELSE 1 - mean_filtered_bytes / mean_unfiltered_bytes END AS pruning_ratio
FROM m WHERE filtered_queries >= 1 AND unfiltered_queries >= 1
"""

CONFORMED_CATALOG_SQL = """
SELECT project_id, dataset_id, table_id, is_partitioned, nullif(partition_column, '') AS partition_column,
       size_gb, row_count, require_partition_filter, created_date, last_modified_date
FROM table_catalog
"""

CONFORMED_HISTORY_SQL = """
SELECT query_id, project_id, dataset_id, table_id, run_date, bytes_processed, used_partition_filter, user_email
FROM query_history
"""

HISTORY_QUALITY_REPORT_SQL = """
WITH keys AS (
    SELECT DISTINCT project_id, dataset_id, table_id FROM table_catalog
)
SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM query_history)) AS repeated_rows,
       count(*) FILTER (WHERE dataset_id IS NULL) AS null_dataset_rows,
       count(*) FILTER (WHERE used_partition_filter IS NULL) AS null_flag_rows,
       count(*) FILTER (WHERE bytes_processed IS NULL) AS null_bytes_rows,
       count(*) FILTER (WHERE user_email IS NULL) AS null_email_rows,
       count(*) FILTER (WHERE bytes_processed = 0) AS zero_byte_rows,
       count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM keys k WHERE k.project_id = h.project_id AND k.dataset_id = h.dataset_id
                                  AND k.table_id = h.table_id)) AS orphan_rows,
       count(*) FILTER (WHERE run_date < DATE '2026-05-31') AS old_rows,
       count(*) FILTER (WHERE run_date > DATE '2026-07-01') AS future_rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', exported_at) AS DATE) - run_date > 1) AS late_rows
FROM query_history h
"""

CATALOG_QUALITY_REPORT_SQL = """
SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM table_catalog)) AS repeated_rows,
       (SELECT count(*) FROM (
            SELECT project_id, dataset_id, table_id FROM table_catalog
            WHERE project_id IS NOT NULL AND dataset_id IS NOT NULL AND table_id IS NOT NULL
            GROUP BY ALL HAVING count(*) >= 2)) AS repeated_keys,
       count(*) FILTER (WHERE project_id IS NULL OR dataset_id IS NULL OR table_id IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE is_partitioned IS NULL OR require_partition_filter IS NULL OR size_gb IS NULL)
           AS null_eligibility_rows,
       count(*) FILTER (WHERE is_partitioned AND coalesce(partition_column, '') = '') AS partitioned_without_column,
       count(*) FILTER (WHERE NOT is_partitioned AND coalesce(partition_column, '') <> '') AS unpartitioned_with_column,
       (SELECT count(*) FROM (
            SELECT table_id FROM (SELECT DISTINCT table_id, project_id, dataset_id FROM table_catalog
                                  WHERE table_id IS NOT NULL)
            GROUP BY table_id HAVING count(*) >= 2)) AS shared_table_ids
FROM table_catalog
"""

ORPHAN_HISTORY_TABLES_SQL = """
SELECT h.project_id, h.dataset_id, h.table_id, count(*) AS rows,
       CAST(coalesce(sum(h.bytes_processed) FILTER (WHERE h.used_partition_filter = false), 0) AS DECIMAL(38,0))
           AS unfiltered_bytes,
       min(h.run_date) AS first_run_date, max(h.run_date) AS last_run_date
FROM query_history h
WHERE NOT EXISTS (
    SELECT 1 FROM table_catalog c
    WHERE c.project_id = h.project_id AND c.dataset_id = h.dataset_id AND c.table_id = h.table_id
)
GROUP BY h.project_id, h.dataset_id, h.table_id
"""

DUPLICATE_HISTORY_ROWS_SQL = """
SELECT query_id, project_id, dataset_id, table_id, run_date, bytes_processed, used_partition_filter,
       user_email, exported_at, count(*) AS copies
FROM query_history
GROUP BY ALL
HAVING count(*) >= 2
"""

SCENARIO_SWEEP_SQL = _report(threshold="-1e308") + """
SELECT s.scenario_id,
       count(r.risk_class) AS eligible_tables,
       count(r.risk_class) FILTER (WHERE r.risk_class = 'safe') AS safe_tables,
       count(r.risk_class) FILTER (WHERE r.risk_class = 'needs_coordination') AS needs_coordination_tables,
       count(r.risk_class) FILTER (WHERE r.risk_class = 'no_recent_history') AS no_recent_history_tables,
       CAST(coalesce(sum((2 * r.unfiltered_bytes * CAST(round(s.price_per_tb * 900) AS BIGINT) + 10000000000000)
                         // 20000000000000) FILTER (WHERE r.risk_class = 'safe'), 0) AS DOUBLE) / 100
           AS safe_savings_usd
FROM audit_scenarios s
LEFT JOIN ranked r ON r.size_gb >= s.size_threshold_gb
GROUP BY s.scenario_id
"""

USER_UNFILTERED_SPEND_SQL = """
WITH u AS (
    SELECT user_email, count(*) AS queries,
           count(*) FILTER (WHERE used_partition_filter = false) AS unfiltered_queries,
           CAST(coalesce(sum(bytes_processed) FILTER (WHERE used_partition_filter = false), 0) AS HUGEINT) AS b
    FROM query_history GROUP BY user_email
)
SELECT user_email, queries, unfiltered_queries, CAST(b AS DECIMAL(38,0)) AS unfiltered_bytes,
       CAST((2 * b * 6250 + 10000000000000) // 20000000000000 AS DOUBLE) / 100 AS unfiltered_cost_usd
FROM u
"""

DAILY_UNFILTERED_TREND_SQL = """
SELECT run_date, count(*) AS queries,
       count(*) FILTER (WHERE used_partition_filter = false) AS unfiltered_queries,
       CAST(coalesce(sum(bytes_processed) FILTER (WHERE used_partition_filter = false), 0) AS DECIMAL(38,0))
           AS unfiltered_bytes,
       ((2000 * count(*) FILTER (WHERE used_partition_filter = false) + count(*)) // (2 * count(*))) / 10.0
           AS pct_unfiltered
FROM query_history
GROUP BY run_date
"""

TABLE_DAILY_COUNTERS_SQL = """
SELECT project_id, dataset_id, table_id, run_date, count(*) AS total_queries,
       count(*) FILTER (WHERE used_partition_filter = false) AS unfiltered_queries,
       CAST(coalesce(sum(bytes_processed) FILTER (WHERE used_partition_filter = false), 0) AS DECIMAL(38,0))
           AS unfiltered_bytes
FROM query_history
GROUP BY ALL
"""

EXCLUSION_REASONS_SQL = """
SELECT project_id, dataset_id, table_id, size_gb,
       CASE WHEN is_partitioned IS NULL OR require_partition_filter IS NULL OR size_gb IS NULL THEN 'null_attribute'
            WHEN NOT is_partitioned THEN 'not_partitioned'
            WHEN require_partition_filter THEN 'already_governed'
            ELSE 'below_threshold' END AS reason
FROM table_catalog
WHERE NOT coalesce(is_partitioned AND NOT require_partition_filter AND size_gb >= 10.0, false)
"""

TOP_UNFILTERED_QUERIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bytes_processed DESC, query_id NULLS FIRST, project_id NULLS FIRST,
                               dataset_id NULLS FIRST, table_id NULLS FIRST) AS INTEGER) AS rank,
       query_id, project_id, dataset_id, table_id, user_email, run_date, bytes_processed
FROM query_history
WHERE used_partition_filter = false AND bytes_processed IS NOT NULL
ORDER BY rank
LIMIT 100
"""

TABLE_USER_COUNTS_SQL = """
SELECT project_id, dataset_id, table_id, count(*) AS total_queries,
       count(DISTINCT user_email) AS distinct_users,
       count(DISTINCT user_email) FILTER (WHERE used_partition_filter = false) AS unfiltered_users
FROM query_history
GROUP BY ALL
"""

REPORT_CSV_ROUNDTRIP_SQL = _report() + f"""
SELECT CAST(row_number() OVER (ORDER BY {_REPORT_ORDER}) AS INTEGER) AS line, {_REPORT_COLUMNS}
FROM ranked
"""

METADATA_CSV_EXPORT_SQL = """
SELECT 'table_catalog' AS table_name, count(*) AS rows FROM table_catalog
UNION ALL
SELECT 'query_history', count(*) FROM query_history
"""

DEDUPLICATED_HISTORY_SQL = "SELECT DISTINCT * FROM query_history"

AUDIT_HEADLINE_SQL = (
    "SELECT format('{} eligible tables: {} safe to enforce now, {} need coordination, {} without "
    "recent history. Enforcing the safe tables saves USD {:,.2f} per month.', "
    "eligible_tables, safe_tables, needs_coordination_tables, no_recent_history_tables, safe_savings_usd) "
    "AS headline FROM (" + AUDIT_SUMMARY_SQL + ") AS summary"
)

# The report of each scenario by a plain comparison of every table with every threshold.
SCENARIO_ROLLOUT_REPORTS_SQL = _report(threshold="-1e308") + f"""
, priced AS (
    SELECT s.scenario_id, r.* EXCLUDE (monthly_savings_usd),
           CAST((2 * r.unfiltered_bytes * CAST(round(s.price_per_tb * 900) AS BIGINT) + 10000000000000)
                // 20000000000000 AS DOUBLE) / 100 AS monthly_savings_usd
    FROM audit_scenarios s JOIN ranked r ON r.size_gb >= s.size_threshold_gb
)
SELECT scenario_id, {_REPORT_COLUMNS} FROM priced ORDER BY scenario_id, {_REPORT_ORDER}
"""

_UNFILTERED_READS = """
reads AS (
    SELECT h.query_id, h.user_email, t.step
    FROM query_history h
    JOIN tables t ON h.project_id = t.project_id AND h.dataset_id = t.dataset_id AND h.table_id = t.table_id
    WHERE h.used_partition_filter = false
)"""

# Distinct jobs and users are counted anew for every position.
ROLLOUT_BREAKAGE_FORECAST_SQL = _report() + """
, safe AS (SELECT DISTINCT project_id, dataset_id, table_id, cents FROM ranked WHERE risk_class = 'safe'),
tables AS (
    SELECT *, CAST(row_number() OVER (ORDER BY cents DESC, project_id NULLS FIRST, dataset_id NULLS FIRST,
                                      table_id NULLS FIRST) AS INTEGER) AS step
    FROM safe
),""" + _UNFILTERED_READS + """,
totals AS (
    SELECT t.step, count(DISTINCT r.query_id) AS jobs, count(DISTINCT r.user_email) AS users
    FROM tables t LEFT JOIN reads r ON r.step <= t.step GROUP BY t.step
)
SELECT t.step AS rollout_position, t.project_id, t.dataset_id, t.table_id,
       n.jobs - coalesce(b.jobs, 0) AS newly_failing_jobs, n.jobs AS failing_jobs, n.users AS affected_users
FROM tables t JOIN totals n ON n.step = t.step LEFT JOIN totals b ON b.step = t.step - 1
"""

RISK_LIMIT_TRADEOFF_SQL = _report() + """
, tables AS (
    SELECT DISTINCT project_id, dataset_id, table_id, CAST(pct_unfiltered AS DECIMAL(4,1)) AS step, cents
    FROM ranked WHERE total_queries > 0
),""" + _UNFILTERED_READS + """
SELECT l.step AS max_pct,
       (SELECT count(*) FROM tables t WHERE t.step <= l.step) AS safe_tables,
       (SELECT CAST(sum(cents) AS DOUBLE) / 100 FROM tables t WHERE t.step <= l.step) AS monthly_savings_usd,
       (SELECT count(DISTINCT query_id) FROM reads r WHERE r.step <= l.step) AS failing_jobs,
       (SELECT count(DISTINCT user_email) FROM reads r WHERE r.step <= l.step) AS affected_users
FROM (SELECT DISTINCT step FROM tables) l
"""

IDLE_TABLE_REVIEW_SQL = f"""
WITH eligible AS (
    SELECT project_id, dataset_id, table_id, max(last_modified_date) AS changed FROM table_catalog
    WHERE is_partitioned AND NOT require_partition_filter AND size_gb >= 10.0 GROUP BY ALL
),
days AS (
    SELECT e.*, (SELECT max(run_date) FROM query_history h WHERE h.project_id = e.project_id
                 AND h.dataset_id = e.dataset_id AND h.table_id = e.table_id) AS last_query_date
    FROM eligible e
    WHERE NOT EXISTS (SELECT 1 FROM {_LAST_30_DAYS} h WHERE h.project_id = e.project_id
                      AND h.dataset_id = e.dataset_id AND h.table_id = e.table_id)
)
SELECT d.project_id, d.dataset_id, d.table_id, d.last_query_date,
       (SELECT min(user_email) FROM query_history h WHERE h.project_id = d.project_id AND h.dataset_id = d.dataset_id
           AND h.table_id = d.table_id AND h.run_date = d.last_query_date) AS last_user_email,
       greatest(d.changed, (SELECT max(last_modified_date) FROM table_storage s WHERE s.project_id = d.project_id
           AND s.dataset_id = d.dataset_id AND s.table_id = d.table_id)) AS last_write_date,
       (SELECT CAST(sum(size_bytes) AS DECIMAL(38,0)) FROM table_storage s WHERE s.project_id = d.project_id
           AND s.dataset_id = d.dataset_id AND s.table_id = d.table_id) AS stored_bytes
FROM days d
"""

GOVERNANCE_REPORT_SQL = (
    _report(catalog="(" + BUILD_CATALOG_SQL + ")", history=_LAST_30_DAYS)
    + f""", per_user AS (
    SELECT project_id, dataset_id, table_id, user_email, count(*) AS n, coalesce(sum(bytes_processed), 0) AS b
    FROM {_LAST_30_DAYS} WHERE used_partition_filter = false AND user_email IS NOT NULL GROUP BY ALL
),
whom AS (
    SELECT project_id, dataset_id, table_id, list(user_email ORDER BY b DESC, n DESC, user_email)[1:3] AS contacts
    FROM per_user GROUP BY ALL
)
SELECT r.project_id, r.dataset_id, r.table_id, size_gb, partition_column, total_queries, pct_unfiltered, risk_class,
       CASE risk_class WHEN 'safe' THEN 'enable' WHEN 'no_recent_history' THEN 'investigate_usage'
            ELSE 'contact_owner' END AS action,
       monthly_savings_usd,
       CASE WHEN risk_class = 'needs_coordination' THEN coalesce(contacts, []) ELSE [] END AS contacts
FROM ranked r
LEFT JOIN whom w ON r.project_id = w.project_id AND r.dataset_id = w.dataset_id AND r.table_id = w.table_id
ORDER BY class_rank, monthly_savings_usd DESC, r.project_id NULLS FIRST, r.dataset_id NULLS FIRST, r.table_id NULLS FIRST
"""
)
