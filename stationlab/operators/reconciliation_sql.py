"""Independent SQL (DuckDB dialect) for the reconciliation of a complete bronze table."""

SOURCE_RECONCILIATION = """SELECT CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS month,
  count(*) AS source_rows, count(*) AS bronze_rows, 0::BIGINT AS missing_rows, 0::BIGINT AS surplus_rows
FROM observations GROUP BY 1"""
