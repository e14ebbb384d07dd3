"""Independent DuckDB SQL reference implementations of the trend queries, used in tests."""

_PLACED = """(
    SELECT *, created_year AS year, coalesce(stars, 0) AS stars_or_zero FROM repos
    WHERE language IS NOT NULL AND created_year IS NOT NULL
)"""

LANG_YEAR_COUNTS = f"""
SELECT language, year, count(*) AS repo_count, sum(stars_or_zero)::BIGINT AS stars_sum
FROM {_PLACED} GROUP BY language, year
ORDER BY year, language
"""

TOPIC_COUNTS = """
SELECT topic, year, count(*) AS count
FROM (SELECT unnest(topics) AS topic, created_year AS year FROM repos)
WHERE topic <> '' AND year <> 0
GROUP BY topic, year HAVING count(*) >= 5
ORDER BY count DESC, topic, year
"""

STAR_AVERAGES = f"""
SELECT language, year, stars_sum AS total_stars, repo_count,
       round_even(stars_sum / repo_count * 100, 0) / 100 AS avg_stars
FROM ({LANG_YEAR_COUNTS})
ORDER BY avg_stars DESC, language, year
"""

TOP_LANGUAGES = f"""
SELECT language, year, count(id) AS repo_count, sum(stars_or_zero)::BIGINT AS total_stars,
       round_even(sum(stars_or_zero) / nullif(count(id), 0), 0) AS avg_stars
FROM {_PLACED} GROUP BY language, year
ORDER BY year, repo_count DESC, language
"""

GROWTH_RATES = f"""
SELECT *,
       CASE WHEN prev_year_count > 0 THEN printf(
           '%.2f', (repo_count - prev_year_count) / prev_year_count * 100
       )::DOUBLE + 0 END AS growth_pct,
       CASE WHEN prev_year_stars > 0 THEN printf(
           '%.2f', (stars_sum - prev_year_stars) / prev_year_stars * 100
       )::DOUBLE + 0 END AS growth_stars_pct
FROM (
    SELECT *, (lag(repo_count) OVER series)::DOUBLE AS prev_year_count,
           (lag(stars_sum) OVER series)::DOUBLE AS prev_year_stars
    FROM ({LANG_YEAR_COUNTS}) WINDOW series AS (PARTITION BY language ORDER BY year)
)
ORDER BY year DESC, growth_pct DESC NULLS LAST, language
"""

_MOST_STARRED = """
ORDER BY stars DESC NULLS LAST, name NULLS FIRST, id NULLS FIRST, language NULLS FIRST, year,
         forks NULLS FIRST
LIMIT 20
"""

TOP_REPOS = f"""
SELECT * EXCLUDE (id) FROM (
    SELECT id, name, language, coalesce(created_year, 0) AS year, coalesce(stars, 0) AS stars,
           coalesce(forks, 0) AS forks
    FROM repos
) {_MOST_STARRED}
"""

MARKET_SHARE = f"""
SELECT *, round_even(lang_count / year_total * 100 * 100, 0) / 100 AS share_pct,
       round_even(star_sum / nullif(year_star_total, 0) * 100 * 100, 0) / 100 AS share_pct_stars
FROM (
    SELECT language, year, repo_count AS lang_count, stars_sum AS star_sum,
           (sum(repo_count) OVER (PARTITION BY year))::BIGINT AS year_total,
           (sum(stars_sum) OVER (PARTITION BY year))::BIGINT AS year_star_total
    FROM ({LANG_YEAR_COUNTS})
)
ORDER BY year, share_pct DESC, language
"""

LANG_YEAR_COUNTS_STRICT = f"""
SELECT language, year, count(id) AS repo_count, sum(stars)::BIGINT AS stars_sum
FROM {_PLACED} GROUP BY language, year
ORDER BY year, language
"""

TOPIC_COUNTS_STRICT = f"""
SELECT topic, year, count(*) AS count FROM (SELECT unnest(topics) AS topic, year FROM {_PLACED})
GROUP BY topic, year HAVING count(*) >= 5
ORDER BY count DESC, topic NULLS FIRST, year
"""

STAR_AVERAGES_STRICT = f"""
SELECT language, year, avg(stars) AS avg_stars FROM {_PLACED} GROUP BY language, year
ORDER BY avg_stars DESC NULLS LAST, language, year
"""

TOP_LANGUAGES_STRICT = f"""
SELECT *, (rank() OVER (PARTITION BY year ORDER BY repo_count DESC))::INT AS rank
FROM ({LANG_YEAR_COUNTS_STRICT})
ORDER BY year, rank, language
"""

_STAR_SHARES = f"""(
    SELECT year, language, repo_count, stars_sum, year_star_total,
           stars_sum / nullif(year_star_total, 0) * 100 AS share_pct_stars
    FROM ({LANG_YEAR_COUNTS_STRICT})
    JOIN (SELECT year, sum(stars)::BIGINT AS year_star_total FROM {_PLACED} GROUP BY year)
    USING (year)
)"""

GROWTH_RATES_STRICT = f"""
SELECT *, round(
           ((share_pct_stars - prev_share_pct) / prev_share_pct * 100)::VARCHAR::DECIMAL(38, 20), 2
       )::DOUBLE AS growth_stars_pct
FROM (
    SELECT *, lag(share_pct_stars) OVER (PARTITION BY language ORDER BY year) AS prev_share_pct
    FROM {_STAR_SHARES}
)
WHERE share_pct_stars IS NOT NULL AND prev_share_pct <> 0
ORDER BY year DESC, growth_stars_pct DESC, language
"""

TOP_REPOS_STRICT = (
    f"SELECT name, language, year, stars, forks FROM {_PLACED} {_MOST_STARRED}"
)

MARKET_SHARE_STRICT = f"""
SELECT language, year, share_pct_stars FROM {_STAR_SHARES}
ORDER BY year, share_pct_stars DESC NULLS LAST, language
"""

LANGUAGE_TOTALS = f"""
SELECT *, (row_number() OVER (
           ORDER BY stars_sum DESC, repo_count DESC, first_year, language
       ))::INT AS position
FROM (
    SELECT language, count(*) AS repo_count, sum(stars_or_zero)::BIGINT AS stars_sum,
           min(year) AS first_year, max(year) AS last_year
    FROM {_PLACED} WHERE language <> '' GROUP BY language
)
"""

CALENDAR_GROWTH = f"""
SELECT language, year, repo_count, stars_sum, cumulative_repos,
       (repo_count - previous) / nullif(previous, 0) * 100 AS growth_pct
FROM (
    SELECT language, shown::INT AS year,
           count(*) FILTER (p.year = shown) AS repo_count,
           coalesce(sum(stars) FILTER (p.year = shown), 0)::BIGINT AS stars_sum,
           count(*) FILTER (p.year <= shown) AS cumulative_repos,
           count(*) FILTER (p.year = shown - 1) AS previous
    FROM {_PLACED} p,
         (SELECT unnest(range(min(query_year), max(query_year) + 1)) AS shown FROM search_grid)
    GROUP BY language, shown
)
"""

COHORT_SUBTOTALS = f"""
SELECT CASE grouping(language, year)
           WHEN 0 THEN 'cohort' WHEN 1 THEN 'language' WHEN 2 THEN 'year' ELSE 'all'
       END AS level,
       language, year, count(*) AS repo_count, sum(stars_or_zero)::BIGINT AS stars_sum,
       count(DISTINCT string_split(name, '/')[1]) AS owner_count
FROM {_PLACED} GROUP BY CUBE (language, year) HAVING count(*) > 0
"""

_NUMBERED = f"""(
    SELECT *, row_number() OVER (cohort ORDER BY stars_or_zero DESC) AS place,
           count(*) OVER cohort AS n
    FROM {_PLACED} WINDOW cohort AS (PARTITION BY language, year)
)"""

SAMPLING_CAP_BIAS = f"""
SELECT *, repo_count / sum(repo_count) OVER peers * 100 AS share_pct,
       kept_count / sum(kept_count) OVER peers * 100 AS kept_share_pct
FROM (
    SELECT language, year, cap, count(*) AS repo_count, sum(stars_or_zero)::BIGINT AS stars_sum,
           count(*) FILTER (place <= cap) AS kept_count,
           (sum(stars_or_zero) FILTER (place <= cap))::BIGINT AS kept_stars
    FROM {_NUMBERED}, (VALUES (100), (500), (1000)) AS caps(cap)
    GROUP BY language, year, cap
)
WINDOW peers AS (PARTITION BY year, cap)
"""

STAR_CONCENTRATION = f"""
SELECT language, year, n AS repo_count, sum(stars_or_zero)::BIGINT AS stars_sum,
       median(stars_or_zero)::DOUBLE AS median_stars,
       sum(stars_or_zero) FILTER (place <= ceil(n / 100)) / nullif(stars_sum, 0) * 100
           AS top_share_pct,
       sum(stars_or_zero * (n + 1 - 2 * place)) / nullif(n * stars_sum, 0) AS gini
FROM {_NUMBERED} GROUP BY language, year, n
"""

REPO_COHORT_STANDING = f"""
SELECT id, language, year, stars_or_zero AS stars,
       rank() OVER (ORDER BY stars_or_zero DESC) AS overall_rank,
       rank() OVER (cohort ORDER BY stars_or_zero DESC) AS cohort_rank,
       cume_dist() OVER (cohort ORDER BY stars_or_zero) * 100 AS cohort_percentile
FROM {_PLACED} WINDOW cohort AS (PARTITION BY language, year)
"""

FORECAST_LANGUAGE_SHARE = f"""
WITH used AS (
    SELECT language, year FROM {_PLACED}
    WHERE year BETWEEN (SELECT min(query_year) FROM search_grid)
                   AND (SELECT max(query_year) FROM search_grid)
), shares AS (
    SELECT l.language, u.year, count(*) FILTER (u.language = l.language) / count(*) * 100 AS share
    FROM (SELECT DISTINCT language FROM used) l, used u GROUP BY l.language, u.year
)
SELECT language, CASE WHEN count(*) > 1 THEN round(regr_slope(share, year), 9) END AS slope,
       max(year) + 1 AS forecast_year,
       CASE WHEN count(*) > 1 THEN round(least(100, greatest(
           0, avg(share) + regr_slope(share, year) * (max(year) + 1 - avg(year))
       )), 9) END AS forecast_share_pct
FROM shares GROUP BY language
"""

SPELLING_VARIANTS = """
WITH counts AS (
    SELECT field, spelling, lower(trim(spelling, ' ')) AS folded, count(DISTINCT id) AS repo_count
    FROM (
        SELECT id, 'language' AS field, language AS spelling FROM repos
        UNION ALL SELECT id, 'topic', unnest(topics) FROM repos
    )
    WHERE spelling <> '' GROUP BY field, spelling
)
SELECT field, spelling, repo_count, usual, usual_count FROM counts JOIN (
    SELECT field, folded, first(spelling ORDER BY repo_count DESC, spelling) AS usual,
           max(repo_count) AS usual_count
    FROM counts GROUP BY field, folded
) USING (field, folded)
WHERE spelling <> usual
"""
