"""Independent DuckDB SQL implementations of the dashboard queries, used as a test reference."""

from trendlens.trends import sql as trends

VIEW_LANG_TRENDS = trends.LANG_YEAR_COUNTS
VIEW_TOPIC_TRENDS = trends.TOPIC_COUNTS
VIEW_TOP_LANGUAGES = trends.TOP_LANGUAGES

VIEW_STAR_AVERAGES = f"""
SELECT * FROM ({trends.STAR_AVERAGES}) ORDER BY year, avg_stars DESC, language
"""

VIEW_GROWTH_RATES = f"""
SELECT * FROM ({trends.GROWTH_RATES}) WHERE growth_pct IS NOT NULL
ORDER BY year, growth_pct DESC, language
"""

VIEW_TOP_REPOS = (
    f"SELECT * FROM ({trends.TOP_REPOS}) ORDER BY stars DESC, name NULLS FIRST, year"
)

_SHARE = "coalesce(share_pct_stars, share_pct)"

VIEW_MARKET_SHARE = f"""
SELECT * FROM ({trends.MARKET_SHARE}) ORDER BY year, {_SHARE} DESC, share_pct DESC, language
"""


def _feed_sql(
    name: str, source_sql: str, label_col: str, value_expr: str, order_by: str
) -> str:
    return f"""
        SELECT '{name}' AS feed,
               row_number() OVER (ORDER BY {order_by}, label NULLS FIRST, year) AS position,
               label, year, value
        FROM (SELECT *, {label_col} AS label, {value_expr}::DOUBLE AS value FROM ({source_sql}))
    """


DASHBOARD_FEEDS = "UNION ALL".join(
    [
        _feed_sql(
            "lang_year_counts", VIEW_LANG_TRENDS, "language", "repo_count", "year"
        ),
        _feed_sql("topic_counts", VIEW_TOPIC_TRENDS, "topic", "count", "value DESC"),
        _feed_sql(
            "star_averages",
            VIEW_STAR_AVERAGES,
            "language",
            "avg_stars",
            "year, value DESC",
        ),
        _feed_sql(
            "top_languages",
            VIEW_TOP_LANGUAGES,
            "language",
            "repo_count",
            "year, value DESC",
        ),
        _feed_sql(
            "growth_rates",
            VIEW_GROWTH_RATES,
            "language",
            "growth_pct",
            "year, value DESC",
        ),
        _feed_sql("top_repos", VIEW_TOP_REPOS, "name", "stars", "value DESC"),
        _feed_sql(
            "market_share",
            VIEW_MARKET_SHARE,
            "language",
            _SHARE,
            "year, value DESC, share_pct DESC",
        ),
    ]
)

TOP_LANGUAGE = f"""
SELECT coalesce(max(language), 'N/A') AS top_language FROM ({trends.LANGUAGE_TOTALS})
WHERE position = 1
"""

DASHBOARD_SUMMARY = f"""
SELECT format('{{:,}}', count(*)) AS total_repos, count(DISTINCT language) AS languages,
       coalesce(min(created_year) || ' – ' || max(created_year), 'N/A') AS years_covered,
       ({TOP_LANGUAGE}) AS top_language
FROM repos WHERE language IS NOT NULL AND created_year IS NOT NULL
"""
