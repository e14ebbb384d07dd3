"""Independent DuckDB reference queries that give each job's expected output in tests."""

from trendlens.crawl.sql import (
    ACCEPTED,
    COMPACT_COLUMNS,
    DETAILED_COLUMNS,
    unnest_items_sql,
)
from trendlens.history.sql import LATEST_WRITES
from trendlens.trends.sql import GROWTH_RATES, MARKET_SHARE


def _latest_records_sql(columns: str, responses: str, crawler: str) -> str:
    return f"""
        SELECT {columns} FROM {unnest_items_sql(responses)} WHERE crawler = '{crawler}' AND id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, position DESC
        ) = 1
    """


def compact_store_sql(responses: str) -> str:
    """Build SQL for the compact store's contents after the given responses are loaded."""
    return f"""
        WITH loaded AS ({_latest_records_sql(COMPACT_COLUMNS, responses, "compact")})
        SELECT * FROM loaded UNION ALL SELECT * FROM repos ANTI JOIN loaded USING (id)
    """


def replace_repos_source(source: str, query: str) -> str:
    """Build SQL that runs ``query`` against ``source`` instead of the ``repos`` table."""
    return f"""
        WITH source AS ({source})
        SELECT * FROM (WITH repos AS (SELECT * FROM source) SELECT * FROM ({query}))
    """


INGEST_COMPACT_STORE = compact_store_sql(ACCEPTED)

INGEST_DETAILED_STORE = _latest_records_sql(DETAILED_COLUMNS, ACCEPTED, "detailed")

LOAD_AND_SEARCH = f"""
WITH stored AS (
    SELECT 'compact' AS crawler, language AS query_language, created_year AS query_year,
           id, name AS full_name, stars
    FROM ({INGEST_COMPACT_STORE})
    UNION ALL
    SELECT 'detailed', language, year(timezone('UTC', created_at)), id, full_name, stars
    FROM ({INGEST_DETAILED_STORE})
)
SELECT cell_id, id, crawler, (before // 100 + 1)::INT AS page, (before % 100 + 1)::INT AS position,
       full_name, stars, count(*) OVER (PARTITION BY cell_id) AS total_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY stars DESC NULLS LAST, id) - 1
                  AS before
    FROM stored JOIN search_grid USING (crawler, query_language, query_year)
)
"""

REFRESH_END_TO_END = replace_repos_source(
    INGEST_COMPACT_STORE,
    f"""
    SELECT language, year, repo_count, stars_sum, growth_pct, share_pct_stars
    FROM ({GROWTH_RATES}) JOIN ({MARKET_SHARE}) USING (language, year)
    """,
)

UPSERT_STORE = f"""
WITH batch AS (
    SELECT id, full_name AS name, language, year AS created_year, topics, stars, forks,
           description, watchers, open_issues
    FROM {LATEST_WRITES}
)
SELECT b.*, r.size,
       CASE WHEN r.id IS NULL THEN 'inserted'
            WHEN b.id IN (SELECT id FROM (FROM batch EXCEPT SELECT * EXCLUDE (size) FROM repos))
            THEN 'updated' ELSE 'unchanged' END AS action
FROM batch b LEFT JOIN repos r ON r.id = b.id
UNION ALL
SELECT *, 'kept' FROM repos ANTI JOIN batch USING (id)
"""

REFRESH_COHORTS_AFTER_MERGE = f"""
SELECT language, created_year AS year, count(b.id) AS repos_before, count(a.id) AS repos_after,
       coalesce(sum(b.stars), 0)::BIGINT AS stars_before,
       coalesce(sum(a.stars), 0)::BIGINT AS stars_after,
       count(*) FILTER (b.id IS NULL) AS entered, count(*) FILTER (a.id IS NULL) AS departed
FROM repos b FULL JOIN ({UPSERT_STORE}) a USING (id, language, created_year)
WHERE language IS NOT NULL AND created_year IS NOT NULL
GROUP BY 1, 2
"""
