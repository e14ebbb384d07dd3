"""Independent DuckDB SQL reference implementations of the account queries, used in tests."""

from trendlens.exports.sql import json_of_type

_ACCOUNTS = """(
    SELECT * REPLACE (lower(login) AS login) FROM user_lookups WHERE status = 200
    QUALIFY row_number() OVER (
        PARTITION BY lower(login) ORDER BY fetched_at DESC, lookup_id DESC
    ) = 1
)"""

_REPOS_WITH_OWNER = (
    "(SELECT *, string_split(name, '/')[1] AS owner FROM repos WHERE name IS NOT NULL)"
)

USER_BUNDLES = f"""
SELECT login, fetched_at, body AS profile,
       CASE WHEN entries IS NULL THEN '[]' ELSE repos_body END AS repos,
       coalesce(json_array_length(entries), 0)::INT AS repo_count
FROM (
    SELECT *, CASE WHEN repos_status = 200 THEN {json_of_type("repos_body", "ARRAY")} END AS entries
    FROM {_ACCOUNTS}
)
"""

USER_LANGUAGE_MIX = f"""
SELECT login, entry ->> '$.language' AS language, count(*) AS repo_count,
       coalesce(sum(try_cast(entry ->> '$.stargazers_count' AS BIGINT)), 0)::BIGINT AS stars_sum,
       count(*) / sum(count(*)) OVER (PARTITION BY login) * 100 AS share_pct
FROM (SELECT login, unnest(repos -> '$[*]') AS entry FROM ({USER_BUNDLES}))
WHERE json_type(entry) = 'OBJECT' GROUP BY 1, 2
"""

USER_PORTFOLIOS = f"""
SELECT login, body AS profile, count(id) AS repo_count,
       coalesce(list(
           struct_pack(id, name, language, stars) ORDER BY stars DESC NULLS LAST, id
       ) FILTER (id IS NOT NULL), [])[:100] AS repos
FROM {_ACCOUNTS} LEFT JOIN {_REPOS_WITH_OWNER} ON lower(owner) = login
GROUP BY login, body
"""

OWNER_LEADERBOARD = f"""
WITH main AS (
    SELECT owner, language AS main_language FROM {_REPOS_WITH_OWNER} WHERE language <> ''
    GROUP BY owner, language
    QUALIFY row_number() OVER (PARTITION BY owner ORDER BY count(*) DESC, language) = 1
)
SELECT owner, count(*) AS repo_count, coalesce(sum(stars), 0)::BIGINT AS stars_sum,
       count(DISTINCT nullif(language, '')) AS language_count, main_language,
       first(id ORDER BY coalesce(stars, 0) DESC, id) AS top_repo_id,
       rank() OVER (ORDER BY stars_sum DESC) AS rank
FROM {_REPOS_WITH_OWNER} LEFT JOIN main USING (owner) GROUP BY owner, main_language
"""

OWNER_LANGUAGE_MOVES = f"""
WITH main AS (
    SELECT owner, created_year AS year, language FROM {_REPOS_WITH_OWNER}
    WHERE language <> '' AND created_year IS NOT NULL GROUP BY owner, created_year, language
    QUALIFY row_number() OVER (PARTITION BY owner, year ORDER BY count(*) DESC, language) = 1
)
SELECT year, from_language, language AS to_language, count(*) AS owner_count,
       count(*) / sum(count(*)) OVER (PARTITION BY year, from_language) * 100 AS share_pct
FROM (SELECT *, lag(language) OVER (PARTITION BY owner ORDER BY year) AS from_language FROM main)
WHERE from_language IS NOT NULL GROUP BY year, from_language, language
"""

OWNER_TRANSFER_GROUPS = """
WITH RECURSIVE holdings AS (
    SELECT DISTINCT id, owner FROM repo_snapshots WHERE id IS NOT NULL AND owner IS NOT NULL
), links AS (
    SELECT DISTINCT a.owner, b.owner AS other FROM holdings a JOIN holdings b USING (id)
), reached AS (
    SELECT owner, other FROM links
    UNION
    SELECT r.owner, l.other FROM reached r JOIN links l ON l.owner = r.other
), members AS (
    SELECT owner, min(other) AS group_owner FROM reached GROUP BY owner
)
SELECT * FROM members JOIN (
    SELECT group_owner, count(DISTINCT owner) AS group_size, count(DISTINCT id) AS group_repos
    FROM members JOIN holdings USING (owner) GROUP BY group_owner
) USING (group_owner)
"""
