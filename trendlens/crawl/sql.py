"""Independent DuckDB SQL implementations of the crawl queries, used as a test reference."""

from trendlens.exports.sql import json_of_type
from trendlens.history.sql import LATEST_WRITES

_CELL = "crawler, query_language, query_year"
_SEARCH = f"run_id, {_CELL}"

RESPONSES = f"""(
    SELECT *, coalesce(json_array_length(doc, '$.items'), 0)::INT AS item_count FROM (
        SELECT *, CASE WHEN status = 200 THEN {json_of_type("body", "OBJECT")} END AS doc
        FROM (SELECT DISTINCT * FROM search_pages)
    )
)"""

ACCEPTED = f"""(
    SELECT * FROM {RESPONSES} JOIN search_grid USING ({_CELL})
    WHERE item_count > 0 AND page BETWEEN 1 AND max_pages
    QUALIFY page = dense_rank() OVER (PARTITION BY {_SEARCH} ORDER BY page)
)"""


def unnest_items_sql(responses_sql: str) -> str:
    """Build a subquery that unnests responses into one row per item."""
    return f"""(
        SELECT *, (item ->> '$.id')::BIGINT AS id FROM (
            SELECT * EXCLUDE (body, doc),
                   CASE WHEN json_exists(doc, '$.total_count')
                        THEN (doc ->> '$.total_count')::BIGINT ELSE 0 END AS total_count,
                   unnest(doc -> '$.items[*]') AS item,
                   unnest(range(1, item_count + 1))::INT AS position
            FROM {responses_sql}
        )
    )"""


def _field_or_default(key: str, type_spec: str, default: str) -> str:
    value = f"""from_json(item -> '$.{key}', '{type_spec}')"""
    return f"CASE WHEN json_exists(item, '$.{key}') THEN {value} ELSE {default} END"


def _count_field(key: str) -> str:
    return _field_or_default(key, '"BIGINT"', "0")


_TOPICS = _field_or_default("topics", '["VARCHAR"]', "[]")
_DESCRIPTION = _field_or_default("description", '"VARCHAR"', "''")

COMPACT_COLUMNS = f"""
    id, item ->> '$.full_name' AS name,
    coalesce(nullif(item ->> '$.language', ''), query_language) AS language,
    coalesce(try_cast(regexp_extract(item ->> '$.created_at', '^[0-9]{{4}}') AS INT), query_year)
        AS created_year,
    {_TOPICS} AS topics, {_count_field("stargazers_count")} AS stars,
    {_count_field("forks_count")} AS forks, {_DESCRIPTION} AS description,
    {_count_field("watchers_count")} AS watchers, {_count_field("open_issues_count")} AS open_issues,
    {_count_field("size")} AS size
"""

DETAILED_COLUMNS = f"""
    id, item ->> '$.name' AS name, item ->> '$.full_name' AS full_name,
    item ->> '$.owner.login' AS owner, item ->> '$.html_url' AS html_url,
    item ->> '$.description' AS description, query_language AS language,
    {_count_field("stargazers_count")} AS stars, {_count_field("forks_count")} AS forks,
    {_count_field("watchers_count")} AS watchers, {_count_field("open_issues_count")} AS open_issues,
    {_TOPICS} AS topics, try_cast(item ->> '$.created_at' AS TIMESTAMPTZ) AS created_at,
    try_cast(item ->> '$.updated_at' AS TIMESTAMPTZ) AS updated_at,
    query_year AS year, fetched_at AS collected_at
"""

SEARCH_ITEMS = f"""
SELECT request_id, position, {_SEARCH}, page, total_count, id,
       item ->> '$.full_name' AS full_name, item ->> '$.language' AS language,
       (item ->> '$.stargazers_count')::BIGINT AS stargazers_count
FROM {unnest_items_sql(RESPONSES)}
"""

NORMALIZE_COMPACT = (
    f"SELECT request_id, position, {COMPACT_COLUMNS} FROM {unnest_items_sql(RESPONSES)}"
)

NORMALIZE_DETAILED = f"SELECT request_id, position, {DETAILED_COLUMNS} FROM {unnest_items_sql(RESPONSES)}"

ACCEPTED_PAGES = f"SELECT request_id, {_SEARCH}, page, item_count FROM {ACCEPTED}"

INGEST_PROGRESS = f"""
SELECT request_id, {_SEARCH}, page, count(*) AS received, count(id) AS written,
       (sum(count(id)) OVER (PARTITION BY {_SEARCH} ORDER BY fetched_at, request_id))::BIGINT
           AS search_total,
       (sum(count(id)) OVER (PARTITION BY run_id ORDER BY fetched_at, request_id))::BIGINT
           AS run_total
FROM {unnest_items_sql(ACCEPTED)} GROUP BY request_id, {_SEARCH}, page, fetched_at
"""

INGEST_TOTALS = f"""
SELECT run_id,
       CASE WHEN query_year IS NULL THEN 'run' WHEN query_language IS NULL THEN 'year'
            ELSE 'cohort' END AS level,
       query_year, query_language, count(DISTINCT request_id) AS responses, count(*) AS received,
       count(id) AS written, count(DISTINCT id) AS distinct_repos
FROM {unnest_items_sql(ACCEPTED)} GROUP BY run_id, ROLLUP (query_year, query_language)
"""

STORE_GROWTH = f"""
SELECT {_SEARCH}, max(fetched_at) AS finished_at, count(id) AS written,
       count(*) FILTER (is_new) AS inserted, max(grown) + (SELECT count(*) FROM repos) AS store_size
FROM (
    SELECT *, count(*) FILTER (is_new) OVER (ORDER BY fetched_at, request_id) AS grown
    FROM (
        SELECT *, id IS NOT NULL AND id NOT IN (SELECT id FROM repos)
                  AND row_number() OVER (PARTITION BY id ORDER BY fetched_at, request_id) = 1
                      AS is_new
        FROM {unnest_items_sql(ACCEPTED)} WHERE crawler = 'compact'
    )
)
GROUP BY {_SEARCH}
"""

RETRY_OUTCOMES = f"""
SELECT run_id, crawler, count(*) AS pages, count(*) FILTER (attempt <= 1) AS first_try,
       count(*) FILTER (attempt > 1) AS recovered, count(*) - count(attempt) AS given_up,
       sum(requests - coalesce(answers, 0))::BIGINT AS failed_requests,
       coalesce(sum(date_diff('second', asked_at, answered_at)), 0)::BIGINT AS seconds_waited
FROM (
    SELECT {_SEARCH}, page, count(DISTINCT request_id) AS requests, min(fetched_at) AS asked_at
    FROM search_pages GROUP BY ALL
) LEFT JOIN (
    SELECT {_SEARCH}, page, count(DISTINCT request_id) AS answers, min(attempt) AS attempt,
           min(fetched_at) AS answered_at
    FROM search_pages WHERE status IN (200, 422) GROUP BY ALL
) USING ({_SEARCH}, page)
GROUP BY run_id, crawler
"""

CRAWL_RESUME_POINTS = f"""
WITH responses AS {RESPONSES}, planned AS (
    SELECT {_SEARCH}, max_pages, unnest(range(1, max_pages + 2))::INT AS page
    FROM (SELECT DISTINCT run_id, crawler FROM search_pages) JOIN search_grid USING (crawler)
), stops AS (
    SELECT {_SEARCH}, max_pages, min(page) AS page
    FROM planned LEFT JOIN (SELECT * FROM responses WHERE item_count > 0) USING ({_SEARCH}, page)
    WHERE request_id IS NULL OR page > max_pages GROUP BY ALL
)
SELECT {_SEARCH},
       CASE WHEN page > max_pages OR bool_or(status = 422 OR doc IS NOT NULL) THEN 'complete'
            WHEN count(request_id) > 0 THEN 'failed' ELSE 'pending' END AS state,
       page - 1 AS pages_done, CASE WHEN state <> 'complete' THEN page END AS next_page
FROM stops LEFT JOIN responses USING ({_SEARCH}, page)
GROUP BY {_SEARCH}, page, max_pages
"""

SEARCH_CAP_COVERAGE = f"""
SELECT {_SEARCH}, reported AS total_count, count(position) AS received,
       count(DISTINCT id) AS distinct_repos, count(id) - count(DISTINCT id) AS repeats,
       count(DISTINCT id) / nullif(reported, 0) * 100 AS coverage_pct
FROM (
    SELECT {_SEARCH}, max(coalesce((doc ->> '$.total_count')::BIGINT, 0)) AS reported
    FROM {RESPONSES} WHERE doc IS NOT NULL GROUP BY ALL
) LEFT JOIN {unnest_items_sql(RESPONSES)} USING ({_SEARCH})
GROUP BY {_SEARCH}, reported
"""

SEARCH_MISMATCHES = f"""
SELECT crawler, query_language, language, count(*) AS item_count,
       count(*) / sum(count(*)) OVER (PARTITION BY crawler, query_language) * 100 AS share_pct
FROM (SELECT *, nullif(item ->> '$.language', '') AS language FROM {unnest_items_sql(RESPONSES)})
GROUP BY crawler, query_language, language QUALIFY language IS DISTINCT FROM query_language
"""

RUN_CHURN = f"""
SELECT {_SEARCH}, previous_run_id, len(ids) - len(list_intersect(ids, previous_ids)) AS entered,
       len(list_intersect(ids, previous_ids)) AS stayed, len(previous_ids) - stayed AS dropped
FROM (
    SELECT *, lag(run_id) OVER runs AS previous_run_id, lag(ids) OVER runs AS previous_ids
    FROM (
        SELECT {_SEARCH}, list(DISTINCT id) AS ids FROM {unnest_items_sql(RESPONSES)}
        WHERE id IS NOT NULL GROUP BY ALL
    )
    JOIN (SELECT {_SEARCH}, min(fetched_at) AS started FROM search_pages GROUP BY ALL)
    USING ({_SEARCH})
    WINDOW runs AS (PARTITION BY {_CELL} ORDER BY started, run_id)
)
WHERE previous_run_id IS NOT NULL
"""

_IN_CELL = "language = query_language AND created_year = query_year"

SELECT_COHORTS = f"""
SELECT * RENAME (created_year AS year) FROM repos SEMI JOIN search_grid ON {_IN_CELL}
"""

TOP_REPOS_PER_COHORT = f"""
SELECT cell_id, id, language, created_year AS year, position,
       (position + 99) // 100 AS page, name, stars
FROM (
    SELECT *, (row_number() OVER (
        PARTITION BY cell_id ORDER BY stars DESC NULLS LAST, id
    ))::INT AS position
    FROM repos JOIN search_grid ON {_IN_CELL}
)
WHERE position <= max_pages * 100
"""

GRID_COVERAGE = f"""
SELECT cell_id, {_CELL}, count(id) AS repo_count, coalesce(sum(stars), 0)::BIGINT AS stars_sum,
       count(id) >= max_pages * 100 AS at_cap
FROM search_grid LEFT JOIN repos ON {_IN_CELL} GROUP BY cell_id, {_CELL}, max_pages
"""

PLAN_SEARCH_RANGES = f"""
WITH RECURSIVE created AS (
    SELECT language, timezone('UTC', created_at)::DATE AS day, count(*) AS n FROM {LATEST_WRITES}
    GROUP BY ALL
), days AS MATERIALIZED (
    SELECT c.*, coalesce(n, 0) AS own,
           sum(coalesce(n, 0)) OVER (PARTITION BY cell_id ORDER BY c.day)::BIGINT AS so_far
    FROM (
        SELECT *, make_date(query_year, 1, 1) + unnest(range(366))::INT AS day FROM search_grid
    ) c LEFT JOIN created ON created.day = c.day AND language = query_language
    WHERE year(c.day) = query_year
), longest AS MATERIALIZED (
    SELECT a.cell_id, a.day AS first_day, max(b.day) AS last_day, a.crawler, a.query_language,
           max(b.so_far - a.so_far + a.own) AS repo_count, a.own > 100 * a.max_pages AS over_cap
    FROM days a JOIN days b ON a.cell_id = b.cell_id AND b.day >= a.day
    WHERE b.day = a.day OR b.so_far - a.so_far + a.own <= 100 * a.max_pages
    GROUP BY ALL
), chain AS (
    SELECT * FROM longest WHERE dayofyear(first_day) = 1
    UNION ALL
    SELECT l.* FROM chain c JOIN longest l ON l.cell_id = c.cell_id AND l.first_day = c.last_day + 1
)
SELECT * FROM chain
"""
