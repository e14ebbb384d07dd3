"""Independent DuckDB SQL implementations of the write log queries, used as test references."""

WRITES = """(
    SELECT DISTINCT *, timezone('UTC', collected_at) AS collected_utc
    FROM repo_snapshots WHERE id IS NOT NULL
)"""

WRITE_ORDER_WINDOW = "(PARTITION BY id ORDER BY collected_at, write_id)"

LATEST_WRITES = (
    f"(SELECT * FROM {WRITES} QUALIFY lead(write_id) OVER {WRITE_ORDER_WINDOW} IS NULL)"
)

LATEST_SNAPSHOTS = f"""
SELECT * EXCLUDE (collected_utc, write_id, writes), write_id, writes
FROM {LATEST_WRITES} JOIN (SELECT id, count(*) AS writes FROM {WRITES} GROUP BY id) USING (id)
"""

REPO_HISTORY = f"""
SELECT id, version, full_name, language, min(collected_at) AS valid_from,
       lead(min(collected_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       count(*) AS writes
FROM (
    SELECT *, (sum(opens::INT) OVER {WRITE_ORDER_WINDOW})::INT AS version FROM (
        SELECT *, lag([full_name, language]) OVER {WRITE_ORDER_WINDOW} IS DISTINCT FROM [full_name, language]
                      AS opens
        FROM {WRITES}
    )
)
GROUP BY id, version, full_name, language
"""

CANONICAL_REPOS = f"""
SELECT id, full_name AS name, owner, language, year AS created_year, topics, stars, forks,
       'detailed' AS source
FROM {LATEST_WRITES}
UNION ALL
SELECT id, name, string_split(name, '/')[1], language, created_year, topics, stars, forks, 'compact'
FROM repos ANTI JOIN repo_snapshots USING (id)
"""

SEARCH_REPOS = f"""
SELECT id, (place // 100 + 1)::INT AS page, (place % 100 + 1)::INT AS position,
       full_name, stars, created_at, total_count
FROM (
    SELECT *, row_number() OVER (ORDER BY stars DESC NULLS LAST, id) - 1 AS place,
           count(*) OVER () AS total_count
    FROM {LATEST_WRITES} WHERE language = 'Python' AND year(timezone('UTC', created_at)) = 2025
)
WHERE place < 1000
"""

DORMANCY_BY_COHORT = f"""
SELECT language, year, count(*) AS repo_count, count(updated_at) AS known,
       count(*) FILTER (idle) AS dormant,
       coalesce(sum(stars) FILTER (idle), 0)::BIGINT AS dormant_stars,
       dormant / nullif(known, 0) * 100 AS dormant_pct
FROM (SELECT *, collected_at > updated_at + INTERVAL 8760 HOUR AS idle FROM {LATEST_WRITES})
GROUP BY language, year
"""

COHORTS_AS_OF_MONTH = f"""
WITH writes AS {WRITES}, months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(collected_utc)), max(collected_utc), INTERVAL 1 MONTH
    ))::DATE AS month
    FROM writes
)
SELECT month, language, year, count(*) AS repo_count, coalesce(sum(stars), 0)::BIGINT AS stars_sum
FROM (
    SELECT * FROM months JOIN writes ON collected_utc < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY collected_at DESC, write_id DESC) = 1
)
GROUP BY month, language, year
"""

_STAR_CHANGES = f"""(
    SELECT *, stars - lag(stars) OVER {WRITE_ORDER_WINDOW} AS change FROM {WRITES} WHERE stars IS NOT NULL
    QUALIFY change IS NOT NULL
)"""

TRENDING_REPOS = f"""
SELECT week, (row_number() OVER (PARTITION BY week ORDER BY gain DESC, id))::INT AS position,
       id, full_name, stars, gain
FROM (
    SELECT date_trunc('week', collected_utc)::DATE AS week, id, sum(change)::BIGINT AS gain,
           last(full_name ORDER BY collected_at, write_id) AS full_name,
           last(stars ORDER BY collected_at, write_id) AS stars
    FROM {_STAR_CHANGES} GROUP BY 1, 2
)
WHERE gain > 0 QUALIFY position <= 20
"""

STARS_EARNED_MONTHLY = f"""
SELECT *, gained / nullif(sum(gained) OVER (PARTITION BY month), 0) * 100 AS share_pct
FROM (
    SELECT date_trunc('month', collected_utc)::DATE AS month, language,
           count(DISTINCT id) AS repo_count,
           coalesce(sum(change) FILTER (change > 0), 0)::BIGINT AS gained,
           coalesce(-sum(change) FILTER (change < 0), 0)::BIGINT AS lost
    FROM {_STAR_CHANGES} GROUP BY 1, 2
)
"""

LANGUAGE_SWITCHES = f"""
WITH routes AS (
    SELECT from_language, language AS to_language, count(*) AS switches,
           count(DISTINCT id) AS repo_count, coalesce(sum(stars), 0)::BIGINT AS stars_moved
    FROM (SELECT *, lag(language) OVER {WRITE_ORDER_WINDOW} AS from_language FROM {WRITES})
    WHERE from_language <> language GROUP BY 1, 2
)
SELECT r.*, r.switches - coalesce(back.switches, 0) AS net_switches
FROM routes r
LEFT JOIN routes back ON back.from_language = r.to_language AND back.to_language = r.from_language
"""
