"""Batch DuckDB reference queries that tests compare with each live table's final state."""

from trendlens.crawl.sql import RESPONSES
from trendlens.exports.sql import RECORDS
from trendlens.history.sql import WRITE_ORDER_WINDOW, LATEST_WRITES, WRITES
from trendlens.plans.sql import compact_store_sql, replace_repos_source
from trendlens.trends.sql import TOPIC_COUNTS

INGEST_INCREMENTAL = compact_store_sql(RESPONSES)

STREAM_REQUEST_HEALTH = f"""
SELECT crawler, timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour,
       count(*) AS requests, count(*) FILTER (attempt > 1) AS retries,
       count(*) FILTER (status = 403) AS rate_limited, count(*) FILTER (status IS NULL) AS timeouts,
       count(*) FILTER (status = 200 AND doc IS NULL) AS broken,
       sum(item_count)::BIGINT AS item_count
FROM {RESPONSES} GROUP BY 1, 2
"""

STREAM_CRAWL_SESSIONS = """
SELECT run_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS requests,
       count(*) FILTER (status = 403) AS rate_limited
FROM (
    SELECT *, count(*) FILTER (fetched_at > previous + INTERVAL 60 SECOND)
                  OVER (PARTITION BY run_id ORDER BY fetched_at, request_id) AS session
    FROM (
        SELECT *, lag(fetched_at) OVER (PARTITION BY run_id ORDER BY fetched_at, request_id)
                      AS previous
        FROM (SELECT DISTINCT request_id, run_id, fetched_at, status FROM search_pages)
    )
)
GROUP BY run_id, session
"""

STREAM_COHORT_TOTALS = f"""
SELECT language, year, count(*) AS repo_count, coalesce(sum(stars), 0)::BIGINT AS stars_sum
FROM {LATEST_WRITES} GROUP BY language, year
"""

STREAM_TOP_REPOS = f"""
SELECT (row_number() OVER (ORDER BY stars DESC, id))::INT AS position, *
FROM (SELECT id, full_name, language, year, coalesce(stars, 0) AS stars FROM {LATEST_WRITES})
QUALIFY position <= 20
"""

STREAM_NEW_REPOS = f"""
SELECT collected_utc::DATE AS day, language, count(*) AS new_repos,
       coalesce(sum(stars), 0)::BIGINT AS stars_sum
FROM (SELECT * FROM {WRITES} QUALIFY row_number() OVER {WRITE_ORDER_WINDOW} = 1) ANTI JOIN repos USING (id)
GROUP BY 1, 2
"""

STREAM_STAR_MILESTONES = f"""
SELECT id, milestone::BIGINT AS milestone, collected_at AS reached_at, stars
FROM (
    SELECT *, first_value(stars) OVER {WRITE_ORDER_WINDOW} AS first_stars FROM {WRITES}
    WHERE stars IS NOT NULL
)
JOIN (VALUES (100), (1000), (10000), (100000)) AS milestones(milestone)
    ON first_stars < milestone AND stars >= milestone
QUALIFY row_number() OVER (PARTITION BY id, milestone ORDER BY collected_at, write_id) = 1
"""

STREAM_TOPIC_COUNTS = replace_repos_source(RECORDS, TOPIC_COUNTS)
