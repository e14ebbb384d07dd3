"""Independent DuckDB SQL reference implementations of the exact topic queries, used in tests."""

_TAGS_CTE = """tags AS (
    SELECT DISTINCT * FROM (
        SELECT id, language, created_year AS year, stars, unnest(topics) AS topic FROM repos
    ) WHERE topic <> ''
)"""

RISING_TOPICS = f"""
WITH {_TAGS_CTE},
counts AS (SELECT year, topic, count(*) AS n FROM tags GROUP BY year, topic),
sizes AS (SELECT created_year AS year, count(*) AS n FROM repos GROUP BY 1),
gains AS (
    SELECT c.year, c.topic, c.n AS repo_count, coalesce(p.n, 0) AS prev_count,
           c.n * before.n - coalesce(p.n, 0) * now.n AS lead, now.n * before.n AS scale
    FROM counts c JOIN sizes now ON now.year = c.year JOIN sizes before ON before.year = c.year - 1
    LEFT JOIN counts p ON p.year = c.year - 1 AND p.topic = c.topic
)
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY lead DESC, topic))::INT AS position,
       topic, repo_count, prev_count, 100 * lead / scale AS gain_points
FROM gains WHERE repo_count >= 5 AND lead > 0 QUALIFY position <= 20
"""

LANGUAGE_TOP_TOPICS = f"""
WITH {_TAGS_CTE}, named AS (SELECT * FROM tags WHERE language <> '')
SELECT language,
       (row_number() OVER (PARTITION BY language ORDER BY repo_count DESC, topic))::INT AS position,
       topic, repo_count, stars_sum,
       repo_count / language_size
           / (topic_size / (SELECT count(*) FROM repos WHERE language <> '')) AS lift
FROM (
    SELECT language, topic, count(*) AS repo_count, coalesce(sum(stars), 0)::BIGINT AS stars_sum
    FROM named GROUP BY language, topic
)
JOIN (SELECT language, count(*) AS language_size FROM repos GROUP BY language) USING (language)
JOIN (SELECT topic, count(*) AS topic_size FROM named GROUP BY topic) USING (topic)
WHERE repo_count >= 5 QUALIFY position <= 20
"""

TOPIC_PAIRS = f"""
WITH {_TAGS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY topic) AS n FROM tags)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS together, a.n AS count_a, b.n AS count_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT id) FROM tags) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.topic < b.topic
GROUP BY a.topic, b.topic, a.n, b.n HAVING count(*) >= 5
"""

FREQUENT_TOPIC_SETS = f"""
WITH RECURSIVE {_TAGS_CTE}, subsets AS (
    SELECT id, [topic] AS topics FROM tags
    UNION ALL
    SELECT s.id, list_append(s.topics, t.topic)
    FROM subsets s JOIN tags t ON t.id = s.id AND t.topic > s.topics[-1] WHERE len(s.topics) < 4
)
SELECT topics, len(topics)::INT AS set_size, count(*) AS repo_count
FROM subsets WHERE len(topics) > 1 GROUP BY topics
HAVING count(*) >= greatest(5, (SELECT count(DISTINCT id) FROM tags) / 5000)
"""

TOPIC_COMPONENTS = f"""
WITH RECURSIVE pairs AS ({TOPIC_PAIRS}), links AS (
    SELECT topic_a AS topic, topic_b AS other FROM pairs
    UNION ALL SELECT topic_b, topic_a FROM pairs
), reached AS (
    SELECT topic, topic AS origin FROM links GROUP BY topic HAVING topic < min(other)
    UNION
    SELECT l.other, r.origin FROM reached r JOIN links l USING (topic)
)
SELECT topic, degree, component, count(*) OVER (PARTITION BY component) AS component_size
FROM (SELECT topic, min(origin) AS component FROM reached GROUP BY topic)
JOIN (SELECT topic, count(*) AS degree FROM links GROUP BY topic) USING (topic)
"""
