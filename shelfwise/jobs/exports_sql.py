"""DuckDB SQL for the export jobs."""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|'

# Shared CTEs that parse the CSV exports and expose `headers`, `classified` and `loaded`.
LOADING_CTES = f"""
parsed AS (
    SELECT *, regexp_full_match(csv_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+') AS closed,
           [
               if(f LIKE '"%',
                  replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"')
                      || regexp_replace(f, '^"(?:[^"]|"")*"', ''),
                  f)
               FOR f IN regexp_extract_all(csv_text || ',', '({_CSV_FIELD_PATTERN}),', 1)
           ] AS fields,
           record_no = min(record_no) OVER (PARTITION BY file_name) AS is_header
    FROM export_records
),
named AS (
    SELECT file_name,
           [
               if(n IN ('Unnamed: 0', 'Unnamed: 1', 'index'), NULL, lower(n))
               FOR n IN [if(f = '', 'Unnamed: ' || (i - 1), f) FOR f, i IN fields]
               IF closed AND csv_text != ''
           ] AS names
    FROM parsed WHERE is_header
),
picked AS (
    SELECT *, list_contains(kept, 'title') AS has_title,
           CASE WHEN list_contains(kept, 'user_id') THEN 'user_id'
                WHEN list_contains(kept, 'email') THEN 'email' END AS user_column,
           if(list_contains(kept, 'article_id'), 'article_id',
              ([n FOR n IN kept IF contains(n, 'article')])[1]) AS article_column
    FROM (SELECT *, [n FOR n IN names IF n IS NOT NULL] AS kept FROM named)
),
headers AS (
    SELECT *, coalesce(array_to_string(kept, '|'), '') AS kept_columns,
           CASE WHEN list_unique(kept) < len(kept) THEN 'duplicate_column'
                WHEN user_column IS NULL THEN 'no_user_column'
                WHEN article_column IS NULL THEN 'no_article_column' ELSE 'ok' END AS status
    FROM picked
),
classified AS (
    SELECT file_name, record_no, user_column, cells,
           CASE WHEN status != 'ok' THEN 'rejected' WHEN csv_text = '' THEN 'skipped'
                WHEN NOT closed OR len(fields) > len(names) THEN 'quarantined'
                ELSE 'loaded' END AS outcome,
           cells[list_position(names, coalesce(user_column, ''))] AS user_id,
           cells[list_position(names, coalesce(article_column, ''))] AS article_id,
           cells[list_position(names, 'title')] AS title
    FROM (
        SELECT *, [if(f IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, f) FOR f IN fields] AS cells
        FROM parsed WHERE NOT is_header
    ) JOIN headers USING (file_name)
),
loaded AS (
    SELECT file_name, record_no, user_column, user_id, title,
           if(bool_and(regexp_full_match(article_id, '[0-9]+([.]0)?')) OVER file
                  AND bool_or(article_id IS NULL OR article_id LIKE '%.0') OVER file
                  AND article_id NOT LIKE '%.0',
              article_id || '.0', article_id) AS article_id
    FROM classified WHERE outcome = 'loaded'
    WINDOW file AS (PARTITION BY file_name)
)
"""

EXPORT_HEADER_CHECK = f"""
WITH {LOADING_CTES}
SELECT file_name, status, kept_columns, user_column, article_column, has_title FROM headers
"""

EXPORT_LOAD_AUDIT = f"""
WITH {LOADING_CTES}
SELECT file_name, count(outcome) AS records,
       count(*) FILTER (outcome = 'loaded') AS loaded,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'quarantined') AS quarantined,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'loaded' AND user_id IS NULL) AS null_users,
       count(*) FILTER (outcome = 'loaded' AND article_id IS NULL) AS null_articles,
       count(*) FILTER (outcome = 'loaded' AND title IS NULL) AS null_titles
FROM headers LEFT JOIN classified USING (file_name) GROUP BY file_name
"""

EXPORT_CATALOGS = f"""
WITH {LOADING_CTES}
(
    SELECT file_name, article_id, title, false AS synthesized FROM loaded
    WHERE article_id IS NOT NULL AND title IS NOT NULL GROUP BY file_name, article_id, title
    QUALIFY row_number() OVER (
        PARTITION BY file_name, article_id ORDER BY count(*) DESC, min(record_no)) = 1
)
UNION ALL
SELECT DISTINCT file_name, article_id, 'Article ' || article_id, true FROM loaded
WHERE article_id IS NOT NULL
  AND file_name NOT IN (SELECT file_name FROM loaded WHERE title IS NOT NULL)
"""

EMAIL_KEYED_EXPORTS = f"""
WITH {LOADING_CTES},
by_email AS (
    SELECT *, row_number() OVER (ORDER BY file_name, record_no) AS place
    FROM loaded WHERE user_column = 'email'
),
numbers AS (
    SELECT user_id, row_number() OVER (ORDER BY min(place)) AS user_key
    FROM by_email WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT file_name, record_no, user_key AS user_id, article_id, title
FROM by_email LEFT JOIN numbers USING (user_id)
"""
