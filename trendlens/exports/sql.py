"""Independent DuckDB SQL implementations of the export queries, used as test references."""


def json_of_type(expr: str, expected_type: str) -> str:
    """Build SQL that parses JSON of the expected type (``OBJECT`` or ``ARRAY``), else null."""
    return f"CASE WHEN json_type(try_cast({expr} AS JSON)) = '{expected_type}' THEN {expr}::JSON END"


def _integer_field(key: str, sql_type: str = "BIGINT") -> str:
    text_expr = f"(doc ->> '$.{key}')"
    return f"""CASE
        WHEN regexp_full_match({text_expr}, '-?[0-9]+([.][0-9]+)?')
            THEN try_cast(split_part({text_expr}, '.', 1) AS {sql_type})
        WHEN json_type(doc, '$.{key}') = 'DOUBLE'
            THEN try_cast(trunc(try_cast({text_expr} AS DOUBLE)) AS {sql_type})
    END AS {key}"""


_PARSED = f"""(
    SELECT line_id, line, doc, {_integer_field("id")}, doc ->> '$.name' AS name,
           doc ->> '$.language' AS language, {_integer_field("created_year", "INT")},
           CASE WHEN json_type(doc, '$.topics') = 'ARRAY' THEN doc ->> '$.topics[*]' END AS topics,
           {_integer_field("stars")}, {_integer_field("forks")}, doc ->> '$.description' AS description,
           {_integer_field("watchers")}, {_integer_field("open_issues")}, {_integer_field("size")}
    FROM (SELECT *, {json_of_type("line", "OBJECT")} AS doc FROM repo_lines)
)"""

RECORDS = f"(SELECT * FROM {_PARSED} WHERE doc IS NOT NULL)"

EXPORT_STORE = "SELECT *, 11 AS key_count FROM repos"

READ_EXPORT = f"""
SELECT * EXCLUDE (line_id, line, doc) REPLACE (coalesce(stars, 0) AS stars) FROM {RECORDS}
"""

READ_EXPORT_STRICT = f"""
SELECT id, name, language, created_year AS year, stars, forks FROM {RECORDS}
WHERE language IS NOT NULL AND created_year IS NOT NULL
"""

PROFILE_EXPORT = f"""
WITH records AS {RECORDS}
SELECT (SELECT count(*) FROM records) AS record_count,
       ARRAY(SELECT DISTINCT unnest(json_keys(doc)) AS key FROM records ORDER BY key)
           AS field_names,
       ARRAY(SELECT DISTINCT created_year FROM records WHERE created_year IS NOT NULL ORDER BY 1)
           AS years,
       (SELECT coalesce(list(language ORDER BY first_line), [])[:10] FROM (
           SELECT language, min(line_id) AS first_line FROM records
           WHERE language IS NOT NULL GROUP BY language
       )) AS languages
"""

EXPORT_SCHEMA_DRIFT = f"""
WITH records AS {RECORDS}
SELECT field,
       CASE coalesce(json_type(doc, '/' || field), 'ABSENT')
           WHEN 'ABSENT' THEN 'absent' WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
           ELSE 'number'
       END AS json_type,
       count(*) AS record_count, min(line_id) AS first_line_id
FROM records, (SELECT DISTINCT unnest(json_keys(doc)) AS field FROM records)
GROUP BY 1, 2
"""

EXPORT_QUARANTINE = f"""
SELECT * FROM (
    SELECT line_id, unnest(CASE
        WHEN regexp_full_match(line, '[ \\t]*') THEN ['blank']
        WHEN doc IS NULL THEN ['broken']
        ELSE [
            CASE WHEN id IS NULL THEN 'no_id' END,
            CASE WHEN language IS NULL THEN 'no_language' END,
            CASE WHEN created_year IS NULL THEN 'no_year' END,
            CASE WHEN stars IS NULL THEN 'no_stars' END,
            CASE WHEN json_type(doc, '$.topics') NOT IN ('ARRAY', 'NULL') THEN 'bad_topics' END,
            CASE WHEN id IS NOT NULL AND line_id > first_line THEN 'repeated_id' END
        ]
    END) AS reason, line
    FROM (SELECT *, min(line_id) OVER (PARTITION BY id) AS first_line FROM {_PARSED})
)
WHERE reason IS NOT NULL
"""

EXPORT_RECONCILIATION = f"""
WITH exported AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS lines FROM {RECORDS} WHERE id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
), compared AS (
    SELECT coalesce(e.id, r.id) AS id, r.id IS NOT NULL AS is_stored,
           coalesce(lines, 0) AS export_lines,
           CASE WHEN e.id = r.id THEN list_filter([
               CASE WHEN e.name IS DISTINCT FROM r.name THEN 'name' END,
               CASE WHEN e.language IS DISTINCT FROM r.language THEN 'language' END,
               CASE WHEN e.created_year IS DISTINCT FROM r.created_year THEN 'created_year' END,
               CASE WHEN e.stars IS DISTINCT FROM r.stars THEN 'stars' END,
               CASE WHEN e.forks IS DISTINCT FROM r.forks THEN 'forks' END
           ], lambda field: field IS NOT NULL) ELSE [] END AS changed_fields
    FROM exported e FULL JOIN repos r ON e.id = r.id
)
SELECT id, CASE WHEN export_lines = 0 THEN 'not_exported' WHEN NOT is_stored THEN 'not_stored'
                WHEN len(changed_fields) > 0 THEN 'different'
                WHEN export_lines > 1 THEN 'repeated' END AS status,
       export_lines, changed_fields
FROM compared WHERE status IS NOT NULL
"""
