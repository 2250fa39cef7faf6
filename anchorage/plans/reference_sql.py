"""Reference SQL (DuckDB dialect) stating what the reports return.

Each statement runs over the six raw tables registered as views under their
own names and computes its report by brute force: the full joins, no
counting shortcuts.  Tests compare every report that has one with it.
"""

from __future__ import annotations

# Knot codes and labels, as SQL expressions.
_GENDER_ID = "CASE {c} WHEN 'Male' THEN 1 WHEN 'Female' THEN 2 END"
_STATUS_ID = "CASE {c} WHEN 'active' THEN 1 WHEN 'inactive' THEN 2 END"
_LOAD_TS = "TIMESTAMP '2024-12-15 12:00:00'"

PHRASE_REQUEST_PAIRS_SQL = """
SELECT p.trend_id, r.request_id
FROM trend_phrases p JOIN search_requests r ON p.text = r.text
"""

# Each person's regions and codes; a person described by several rows counts as often.
_RESIDENTS_SQL = """
SELECT user_id, region_id, birthdate, gender
FROM user_regions INNER JOIN site_users USING (user_id)
"""

TREND_FACTS_SQL = f"""
WITH residents AS ({_RESIDENTS_SQL}),
     described AS (SELECT * FROM residents INNER JOIN (SELECT user_id FROM site_users) USING (user_id)),
     matches AS ({PHRASE_REQUEST_PAIRS_SQL})
SELECT trend_id, trend.name AS trend_name, request_id, user_id, birthdate, region_id, region.name AS region
FROM (SELECT request_id, user_id FROM search_requests)
INNER JOIN described USING (user_id)
INNER JOIN geo_regions AS region USING (region_id)
INNER JOIN matches USING (request_id)
INNER JOIN search_trends AS trend USING (trend_id)
"""

REQUEST_FACTS_SQL = f"""
WITH residents AS ({_RESIDENTS_SQL}),
     matches AS ({PHRASE_REQUEST_PAIRS_SQL}),
     asked AS (SELECT request_id, user_id FROM search_requests),
     worded AS (SELECT request_id, text FROM search_requests)
SELECT trend_id, request_id, text, user_id, {_GENDER_ID.format(c="gender")} AS gender_id, region_id
FROM asked
INNER JOIN residents USING (user_id)
INNER JOIN worded USING (request_id)
INNER JOIN matches USING (request_id)
"""

TRENDS_SUMMARY_SQL = f"""
SELECT trend_id, trend_name, count(request_id) AS request_count,
       min(2024 - year(birthdate))::INTEGER AS min_age,
       round(avg(2024 - year(birthdate)), 0)::DOUBLE AS avg_age,
       max(2024 - year(birthdate))::INTEGER AS max_age,
       region_id, region
FROM ({TREND_FACTS_SQL})
GROUP BY trend_id, trend_name, region_id, region
"""

REQUEST_COUNTS_SQL = f"""
SELECT text AS request_text, count(*) AS request_count, gender_id, region_id, trend_id
FROM ({REQUEST_FACTS_SQL})
GROUP BY text, gender_id, region_id, trend_id
"""

FIRST_SUMMARY_PER_PAIR_SQL = f"""
SELECT trend_id, trend_name, request_count, min_age, avg_age, max_age, region_id, region
FROM (SELECT *, row_number() OVER (PARTITION BY trend_id, region_id
                                   ORDER BY trend_name ASC NULLS LAST, region ASC NULLS LAST) AS pick
      FROM ({TRENDS_SUMMARY_SQL}))
WHERE pick = 1
"""

ONE_TREND_REGION_COUNTS_SQL = f"""
SELECT * FROM ({REQUEST_COUNTS_SQL}) WHERE trend_id = 10 AND region_id = 1
"""

GENDER_TOTALS_SQL = f"""
SELECT trend_id, region_id, CASE WHEN gender_id = 1 THEN 'male' ELSE 'female' END AS gender,
       sum(request_count)::BIGINT AS request_count
FROM ({REQUEST_COUNTS_SQL})
GROUP BY ALL
"""

KEYWORD_TOTALS_SQL = f"""
SELECT trend_id, region_id, CASE WHEN gender_id = 1 THEN 'male' ELSE 'female' END AS gender,
       request_text, sum(request_count)::BIGINT AS request_count
FROM ({REQUEST_COUNTS_SQL})
GROUP BY ALL
"""

TOP_KEYWORDS_SQL = f"""
SELECT trend_id, region_id, gender, rank::INTEGER AS rank, request_text, request_count
FROM (SELECT *, row_number() OVER (PARTITION BY trend_id, region_id, gender
                                   ORDER BY request_count DESC, request_text ASC) AS rank
      FROM ({KEYWORD_TOTALS_SQL}) WHERE request_text IS NOT NULL)
WHERE rank <= 5
"""

MART_GENDER_MISMATCH_SQL = f"""
WITH totals AS (SELECT trend_id, region_id, sum(request_count)::BIGINT AS gender_total
                FROM ({REQUEST_COUNTS_SQL}) GROUP BY ALL)
SELECT s.trend_id, s.region_id, s.request_count, coalesce(t.gender_total, 0)::BIGINT AS gender_total
FROM ({FIRST_SUMMARY_PER_PAIR_SQL}) s LEFT JOIN totals t USING (trend_id, region_id)
WHERE s.request_count <> coalesce(t.gender_total, 0)
"""

USER_AGES_SQL = """
SELECT user_id, birthdate, (2024 - year(birthdate))::INTEGER AS age FROM site_users
"""

TREND_MEAN_AGES_SQL = f"""
SELECT trend_id, avg(2024 - year(birthdate))::DOUBLE AS raw_avg,
       round(avg(2024 - year(birthdate)), 0)::DOUBLE AS avg_age
FROM ({TREND_FACTS_SQL}) GROUP BY trend_id
"""

GENDER_CODES_SQL = f"""
SELECT user_id, ({_GENDER_ID.format(c="gender")})::INTEGER AS gender_id FROM site_users
"""

GENDER_LABELS_SQL = f"""
SELECT user_id, gender_id, CASE WHEN gender_id = 1 THEN 'male' ELSE 'female' END AS gender
FROM ({GENDER_CODES_SQL})
"""

ANCHOR_REGION_TABLES_SQL = f"""
SELECT 'Region' AS table_name, region_id, NULL::VARCHAR AS name, {_LOAD_TS} AS load_date FROM geo_regions
UNION ALL
SELECT 'Region_Name', region_id, name, {_LOAD_TS} FROM geo_regions
"""

ANCHOR_USER_TABLES_SQL = f"""
SELECT 'User' AS table_name, user_id, NULL::VARCHAR AS username, NULL::DATE AS birthdate, NULL::DATE AS reg_date,
       NULL::INTEGER AS gender_id, {_LOAD_TS} AS load_date FROM site_users
UNION ALL SELECT 'User_Username', user_id, username, NULL, NULL, NULL, {_LOAD_TS} FROM site_users
UNION ALL SELECT 'User_Birthdate', user_id, NULL, birthdate, NULL, NULL, {_LOAD_TS} FROM site_users
UNION ALL SELECT 'User_Regdate', user_id, NULL, NULL, reg_date, NULL, {_LOAD_TS} FROM site_users
UNION ALL SELECT 'User_Gender', user_id, NULL, NULL, NULL, {_GENDER_ID.format(c="gender")}, {_LOAD_TS}
          FROM site_users
"""

ANCHOR_TREND_TABLES_SQL = f"""
SELECT 'Trend' AS table_name, trend_id, NULL::VARCHAR AS name, NULL::INTEGER AS status_id,
       {_LOAD_TS} AS load_date FROM search_trends
UNION ALL SELECT 'Trend_Name', trend_id, name, NULL, {_LOAD_TS} FROM search_trends
UNION ALL SELECT 'Trend_Status', trend_id, NULL, {_STATUS_ID.format(c="status")}, {_LOAD_TS} FROM search_trends
"""

ANCHOR_REQUEST_TABLES_SQL = f"""
SELECT 'Request' AS table_name, request_id, NULL::BIGINT AS user_id, NULL::VARCHAR AS text,
       NULL::TIMESTAMP AS date, {_LOAD_TS} AS load_date FROM search_requests
UNION ALL SELECT 'Request_Text', request_id, NULL, text, NULL, {_LOAD_TS} FROM search_requests
UNION ALL SELECT 'Request_Date', request_id, NULL, NULL, request_date, {_LOAD_TS} FROM search_requests
UNION ALL SELECT 'Requested', request_id, user_id, NULL, NULL, {_LOAD_TS} FROM search_requests
"""

LIVES_TIE_SQL = f"SELECT user_id, region_id, {_LOAD_TS} AS load_date FROM user_regions"

CONTAINS_TIE_SQL = f"SELECT trend_id, request_id, {_LOAD_TS} AS load_date FROM ({PHRASE_REQUEST_PAIRS_SQL})"

_TABLE_COUNTS = """
SELECT 'Region' AS table_name, count(*) * {m} AS row_count FROM geo_regions
UNION ALL SELECT 'Region_Name', count(*) * {m} FROM geo_regions
UNION ALL SELECT 'User', count(*) * {m} FROM site_users
UNION ALL SELECT 'User_Username', count(*) * {m} FROM site_users
UNION ALL SELECT 'User_Birthdate', count(*) * {m} FROM site_users
UNION ALL SELECT 'User_Regdate', count(*) * {m} FROM site_users
UNION ALL SELECT 'User_Gender', count(*) * {m} FROM site_users
UNION ALL SELECT 'Trend', count(*) * {m} FROM search_trends
UNION ALL SELECT 'Trend_Name', count(*) * {m} FROM search_trends
UNION ALL SELECT 'Trend_Status', count(*) * {m} FROM search_trends
UNION ALL SELECT 'Request', count(*) * {m} FROM search_requests
UNION ALL SELECT 'Request_Text', count(*) * {m} FROM search_requests
UNION ALL SELECT 'Request_Date', count(*) * {m} FROM search_requests
UNION ALL SELECT 'Requested', count(*) * {m} FROM search_requests
UNION ALL SELECT 'Lives', count(*) * {m} FROM user_regions
UNION ALL SELECT 'Contains', count(*) * {c} FROM ({pairs})
"""

ANCHOR_TABLE_COUNTS_SQL = _TABLE_COUNTS.format(m=1, c=1, pairs=PHRASE_REQUEST_PAIRS_SQL)
ANCHOR_TABLE_COUNTS_TWO_APPENDS_SQL = _TABLE_COUNTS.format(m=2, c=3, pairs=PHRASE_REQUEST_PAIRS_SQL)

LIVES_APPENDED_TWICE_SQL = """
SELECT user_id, region_id, TIMESTAMP '2024-12-15 12:00:00' AS load_date FROM user_regions
UNION ALL
SELECT user_id, region_id, TIMESTAMP '2024-12-16 12:00:00' FROM user_regions
"""

BOUND_TEXT_LOOKUP_SQL = """
SELECT request_id FROM search_requests WHERE text = 'o''vera, "tolmi"'
"""

INPUT_ROW_COUNTS_SQL = """
SELECT 'geo_regions' AS table_name, count(*) AS row_count FROM geo_regions
UNION ALL SELECT 'search_trends', count(*) FROM search_trends
UNION ALL SELECT 'trend_phrases', count(*) FROM trend_phrases
UNION ALL SELECT 'site_users', count(*) FROM site_users
UNION ALL SELECT 'user_regions', count(*) FROM user_regions
UNION ALL SELECT 'search_requests', count(*) FROM search_requests
"""

USER_NODE_COLUMNS_SQL = """
SELECT user_id AS userId, username, birthdate, reg_date AS regDate, gender FROM site_users
"""

LIVES_IN_EDGES_SQL = """
SELECT l.user_id AS userId, l.region_id AS regionId
FROM user_regions l JOIN site_users u ON l.user_id = u.user_id JOIN geo_regions g ON l.region_id = g.region_id
"""

CONTAINS_EDGES_SQL = """
SELECT p.trend_id AS trendId, p.text
FROM trend_phrases p JOIN search_trends t ON p.trend_id = t.trend_id
WHERE p.text IS NOT NULL
"""

REQUESTED_EDGES_SQL = """
SELECT r.user_id AS userId, r.request_id AS requestId, r.text, r.request_date AS requestDate
FROM search_requests r JOIN site_users u ON r.user_id = u.user_id
WHERE r.text IS NOT NULL
"""

REQUESTED_EDGES_UNTIL_DEC_1_SQL = """
SELECT r.user_id AS userId, r.request_id AS requestId, r.text, r.request_date AS requestDate
FROM search_requests r JOIN site_users u ON r.user_id = u.user_id
WHERE r.text IS NOT NULL AND r.snapshot_date <= DATE '2024-12-01'
"""

SNAPSHOT_DATASET_COUNTS_SQL = f"""
SELECT 'Region' AS dataset, count(*) AS row_count FROM geo_regions
UNION ALL SELECT 'User', count(*) FROM site_users
UNION ALL SELECT 'Trend', count(*) FROM search_trends
UNION ALL SELECT 'LIVES_IN', count(*) FROM ({LIVES_IN_EDGES_SQL})
UNION ALL SELECT 'CONTAINS', count(*) FROM ({CONTAINS_EDGES_SQL})
UNION ALL SELECT 'REQUESTED', count(*) FROM ({REQUESTED_EDGES_SQL})
"""

REQUEST_TEXT_ROUND_TRIP_SQL = """
SELECT user_id, request_id, text, request_date FROM search_requests
"""

REGIONS_OF_LATER_DATE_SQL = "SELECT region_id, name FROM geo_regions WHERE region_id <> 33"

ALL_REQUEST_ROWS_SQL = "SELECT * FROM search_requests"

SNAPSHOT_RULE_COUNTS_SQL = """
SELECT 'user_gender' AS rule, count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('Male', 'Female')) AS bad_rows
FROM site_users
UNION ALL SELECT 'trend_status', count(*) FILTER (WHERE status IS NULL OR status NOT IN ('active', 'inactive'))
FROM search_trends
UNION ALL SELECT 'phrase_text_null', count(*) FILTER (WHERE text IS NULL) FROM trend_phrases
UNION ALL SELECT 'request_text_null', count(*) FILTER (WHERE text IS NULL) FROM search_requests
UNION ALL SELECT 'request_date_null', count(*) FILTER (WHERE request_date IS NULL) FROM search_requests
"""

DANGLING_EDGE_COUNTS_SQL = """
SELECT 'user_regions.user_id' AS check_name, count(*) AS bad_rows FROM user_regions l
WHERE NOT EXISTS (SELECT 1 FROM site_users u WHERE u.user_id = l.user_id)
UNION ALL SELECT 'user_regions.region_id', count(*) FROM user_regions l
WHERE NOT EXISTS (SELECT 1 FROM geo_regions g WHERE g.region_id = l.region_id)
UNION ALL SELECT 'trend_phrases.trend_id', count(*) FROM trend_phrases p
WHERE NOT EXISTS (SELECT 1 FROM search_trends t WHERE t.trend_id = p.trend_id)
UNION ALL SELECT 'search_requests.user_id', count(*) FROM search_requests r
WHERE NOT EXISTS (SELECT 1 FROM site_users u WHERE u.user_id = r.user_id)
UNION ALL SELECT 'site_users.no_region', count(DISTINCT user_id) FROM site_users u
WHERE NOT EXISTS (SELECT 1 FROM user_regions l WHERE l.user_id = u.user_id)
"""

REPEATED_REQUEST_IDS_SQL = """
WITH r AS (
  SELECT *, first_value(user_id) OVER w AS fu, first_value(text) OVER w AS ft,
         first_value(request_date) OVER w AS fd
  FROM search_requests
  WINDOW w AS (PARTITION BY request_id ORDER BY snapshot_date, batch_no)
)
SELECT request_id, count(*) AS rows, count(DISTINCT snapshot_date) AS snapshots,
       min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
       bool_and(user_id IS NOT DISTINCT FROM fu AND text IS NOT DISTINCT FROM ft
                AND request_date IS NOT DISTINCT FROM fd) AS same_content
FROM r GROUP BY request_id HAVING count(*) > 1
"""

SNAPSHOT_LATENESS_SQL = """
SELECT snapshot_date, count(*) AS rows,
       count(*) FILTER (WHERE snapshot_date - CAST(request_date AS DATE) BETWEEN 0 AND 1) AS on_time,
       count(*) FILTER (WHERE snapshot_date - CAST(request_date AS DATE) > 1) AS late,
       count(*) FILTER (WHERE request_date IS NULL) AS undated,
       max(snapshot_date - CAST(request_date AS DATE))::INTEGER AS max_lag
FROM search_requests GROUP BY snapshot_date
"""

FIRST_EXTRACTIONS_SQL = """
SELECT user_id, request_id, text, request_date, snapshot_date, batch_no
FROM (SELECT *, row_number() OVER (PARTITION BY request_id
        ORDER BY snapshot_date, batch_no, request_date NULLS FIRST, text NULLS FIRST, user_id NULLS FIRST) AS pick
      FROM search_requests)
WHERE pick = 1
"""

FIRST_EXTRACTIONS_STREAMED_SQL = """
SELECT user_id, request_id, text, request_date, snapshot_date
FROM (SELECT *, row_number() OVER (PARTITION BY request_id
        ORDER BY snapshot_date, batch_no, request_date NULLS FIRST, text NULLS FIRST, user_id NULLS FIRST) AS pick
      FROM search_requests)
WHERE pick = 1
"""

MOST_REQUESTED_TEXT_IDS_SQL = """
WITH top AS (SELECT text FROM search_requests WHERE text IS NOT NULL GROUP BY text
             ORDER BY count(*) DESC, text LIMIT 1)
SELECT request_id FROM search_requests WHERE text = (SELECT text FROM top)
"""

STAMPED_REGIONS_SQL = f"SELECT region_id, name, {_LOAD_TS} AS load_date FROM geo_regions"

RENAMED_USER_COLUMNS_SQL = "SELECT user_id, reg_date, gender AS gender_code FROM site_users"

TYPED_USER_VALUES_SQL = "SELECT user_id, birthdate, reg_date FROM site_users"

SNAPSHOT_DATE_TEXT_SQL = """
SELECT DISTINCT snapshot_date, strftime(snapshot_date, '%Y-%m-%d') AS day_text,
       strftime(snapshot_date + INTERVAL 12 HOUR, '%Y-%m-%d %H:%M:%S') AS stamp_text
FROM search_requests
"""

DAILY_TREND_PAIRS_SQL = """
SELECT p.trend_id, CAST(r.request_date AS DATE) AS day, count(*) AS requests,
       count(DISTINCT r.request_id) AS distinct_request_ids
FROM trend_phrases p JOIN search_requests r ON p.text = r.text
WHERE r.request_date IS NOT NULL
GROUP BY ALL
"""

HOURLY_TREND_PAIRS_SQL = """
SELECT p.trend_id, date_trunc('hour', r.request_date) AS window_start,
       date_trunc('hour', r.request_date) + INTERVAL 1 HOUR AS window_end, count(*) AS requests
FROM trend_phrases p JOIN search_requests r ON p.text = r.text
WHERE r.request_date IS NOT NULL
GROUP BY ALL
"""

TREND_REGION_REACH_SQL = f"""
SELECT c.trend_id, l.region_id, count(DISTINCT r.user_id) AS users, count(DISTINCT c.request_id) AS requests
FROM ({PHRASE_REQUEST_PAIRS_SQL}) c
JOIN search_requests r ON c.request_id = r.request_id
JOIN user_regions l ON r.user_id = l.user_id
GROUP BY ALL
"""

TREND_NOVELTY_SQL = """
WITH reach AS (
  SELECT DISTINCT p.trend_id, CAST(r.request_date AS DATE) AS day, r.user_id
  FROM trend_phrases p JOIN search_requests r ON p.text = r.text
  WHERE r.request_date IS NOT NULL),
firsts AS (SELECT trend_id, user_id, min(day) AS first_day FROM reach GROUP BY ALL)
SELECT r.trend_id, r.day, count(*) AS requesters,
       count(*) FILTER (WHERE r.day = f.first_day) AS new_requesters,
       count(*) FILTER (WHERE r.day = f.first_day) / count(*) AS novelty
FROM reach r JOIN firsts f USING (trend_id, user_id)
GROUP BY ALL
"""

UNMATCHED_TEXTS_SQL = """
SELECT text, count(*) AS requests, count(DISTINCT user_id) AS users
FROM search_requests r
WHERE text IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trend_phrases p WHERE p.text = r.text)
GROUP BY text
"""

HEAVY_TEXTS_SQL = """
SELECT text, count(*) AS requests FROM search_requests WHERE text IS NOT NULL GROUP BY text
HAVING count(*) >= 0.01 * (SELECT count(text) FROM search_requests)
"""

RELATED_TRENDS_SQL = """
WITH reach AS (SELECT DISTINCT p.trend_id, r.user_id
               FROM trend_phrases p JOIN search_requests r ON p.text = r.text),
shared AS (SELECT a.trend_id, b.trend_id AS related_trend_id, count(*) AS shared_users
           FROM reach a JOIN reach b ON a.user_id = b.user_id AND a.trend_id <> b.trend_id
           GROUP BY ALL)
SELECT trend_id, rank::INTEGER AS rank, related_trend_id, shared_users
FROM (SELECT *, row_number() OVER (PARTITION BY trend_id ORDER BY shared_users DESC, related_trend_id) AS rank
      FROM shared)
WHERE rank <= 5
"""

# Report name -> reference SQL.
REQUEST_SESSIONS_SQL = """
WITH dated AS (
  SELECT user_id, request_id, text, request_date,
         lag(request_date) OVER (PARTITION BY user_id ORDER BY request_date) AS before
  FROM search_requests WHERE request_date IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR request_date - before >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY request_date RANGE UNBOUNDED PRECEDING) AS session
  FROM dated)
SELECT n.user_id, min(request_date) AS session_start, max(request_date) AS session_end,
       (epoch_us(max(request_date)) - epoch_us(min(request_date))) // 1000000 AS length_seconds,
       count(DISTINCT request_id) AS requests,
       list_sort(coalesce(list(DISTINCT p.trend_id) FILTER (p.trend_id IS NOT NULL), [])) AS trend_ids
FROM numbered n LEFT JOIN trend_phrases p ON p.text = n.text
GROUP BY n.user_id, session
"""

TREND_SURGES_SQL = """
WITH daily AS (
  SELECT p.trend_id, CAST(r.request_date AS DATE) AS day, count(DISTINCT r.request_id) AS requests
  FROM trend_phrases p JOIN search_requests r ON r.text = p.text
  WHERE r.request_date IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT d.trend_id, d.day, d.requests, coalesce(sum(w.requests), 0) AS s, coalesce(sum(w.requests * w.requests), 0) AS q
  FROM daily d LEFT JOIN daily w ON w.trend_id = d.trend_id AND w.day BETWEEN d.day - 7 AND d.day - 1
  WHERE d.day >= (SELECT min(day) FROM daily f WHERE f.trend_id = d.trend_id) + 7
  GROUP BY ALL)
SELECT trend_id, day, requests, s / 7 AS baseline, sqrt(7 * q - s * s) / 7 AS spread FROM compared
WHERE 7 * requests > s AND (7 * requests - s) * (7 * requests - s) > 9 * (7 * q - s * s)
"""

REGIONAL_INTEREST_SQL = """
WITH homes AS (
  SELECT DISTINCT r.request_id, l.region_id FROM search_requests r JOIN user_regions l USING (user_id)),
reached AS (
  SELECT DISTINCT p.trend_id, r.request_id FROM trend_phrases p JOIN search_requests r ON r.text = p.text),
by_region AS (SELECT region_id, count(*) AS region_requests FROM homes GROUP BY region_id),
overall AS (
  SELECT trend_id, count(DISTINCT request_id) / (SELECT count(DISTINCT request_id) FROM homes) AS share
  FROM reached WHERE request_id IN (SELECT request_id FROM homes) GROUP BY trend_id),
counted AS (
  SELECT trend_id, region_id, count(*) AS requests FROM reached JOIN homes USING (request_id) GROUP BY ALL)
SELECT c.trend_id, c.region_id, c.requests, b.region_requests, c.requests / b.region_requests AS share,
       c.requests / b.region_requests / o.share AS interest
FROM counted c JOIN by_region b USING (region_id) JOIN overall o USING (trend_id)
"""

RECOMMEND_TRENDS_SQL = """
WITH reached AS (
  SELECT DISTINCT r.user_id, p.trend_id FROM trend_phrases p JOIN search_requests r ON r.text = p.text),
users AS (SELECT trend_id, count(*) AS n FROM reached GROUP BY trend_id),
alike AS (
  SELECT a.trend_id AS x, b.trend_id AS y, count(*) / sqrt(any_value(m.n) * any_value(n.n)) AS similarity
  FROM reached a JOIN reached b ON a.user_id = b.user_id AND a.trend_id <> b.trend_id
  JOIN users m ON m.trend_id = a.trend_id JOIN users n ON n.trend_id = b.trend_id GROUP BY ALL),
scored AS (
  SELECT r.user_id, s.y AS trend_id, sum(s.similarity) AS score FROM reached r JOIN alike s ON s.x = r.trend_id
  WHERE (r.user_id, s.y) NOT IN (SELECT (user_id, trend_id) FROM reached) GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, trend_id) AS INT) AS rank,
       trend_id, score
FROM scored WHERE round(score, 6) > 0 QUALIFY rank <= 5
"""

SUGGEST_PHRASES_SQL = """
WITH phrases AS (
  SELECT DISTINCT text AS phrase, trim(lower(nfc_normalize(text)), ' ') AS form FROM trend_phrases WHERE text IS NOT NULL),
texts AS (
  SELECT text, count(*) AS requests, trim(lower(nfc_normalize(text)), ' ') AS form FROM search_requests
  WHERE text IS NOT NULL AND text NOT IN (SELECT phrase FROM phrases) GROUP BY text),
-- Forms as code points, so that one edit is one number inserted, deleted or replaced.
near AS (
  SELECT t.text, p.phrase, t.requests, CASE WHEN t.form = p.form THEN 0 ELSE 1 END AS distance
  FROM texts t JOIN phrases p ON abs(length(t.form) - length(p.form)) <= 1
  WHERE t.form = p.form OR EXISTS (
    SELECT 1 FROM range(0, greatest(length(t.form), length(p.form))) AS r(i)
    WHERE substring(t.form, 1, i) = substring(p.form, 1, i)
      AND substring(t.form, i + 1 + CAST(length(t.form) >= length(p.form) AS INT))
        = substring(p.form, i + 1 + CAST(length(p.form) >= length(t.form) AS INT))))
SELECT text, arg_min(phrase, (distance, encode(phrase))) AS phrase, min(distance) AS distance, any_value(requests) AS requests
FROM near GROUP BY text
"""

NEXT_SEARCHES_SQL = f"""
WITH steps AS (
  SELECT user_id, text, request_date, lead(text) OVER w AS next_text, lead(request_date) OVER w AS next_date
  FROM ({FIRST_EXTRACTIONS_SQL}) WHERE text IS NOT NULL AND request_date IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY request_date, request_id)),
counted AS (
  SELECT text, next_text, count(DISTINCT user_id) AS users FROM steps
  WHERE next_date - request_date < INTERVAL 30 MINUTE AND next_text <> text GROUP BY text, next_text)
SELECT text, row_number() OVER (PARTITION BY text ORDER BY users DESC, next_text) AS rank, next_text, users
FROM counted QUALIFY rank <= 5
"""

QUARANTINE_REASONS_SQL = """
WITH good_users AS (SELECT user_id FROM site_users WHERE gender IN ('Male', 'Female')),
good_trends AS (SELECT trend_id FROM search_trends WHERE status IN ('active', 'inactive')),
faults AS (
  SELECT 'site_users' AS source_table, user_id AS id, 'gender' AS reason FROM site_users
  WHERE gender IS NULL OR gender NOT IN ('Male', 'Female')
  UNION ALL SELECT 'search_trends', trend_id, 'status' FROM search_trends
  WHERE status IS NULL OR status NOT IN ('active', 'inactive')
  UNION ALL SELECT 'trend_phrases', trend_id, 'text' FROM trend_phrases WHERE text IS NULL
  UNION ALL SELECT 'trend_phrases', trend_id, 'trend_id' FROM trend_phrases p
  WHERE NOT EXISTS (SELECT 1 FROM good_trends g WHERE g.trend_id = p.trend_id)
  UNION ALL SELECT 'user_regions', user_id, 'user_id' FROM user_regions l
  WHERE NOT EXISTS (SELECT 1 FROM good_users g WHERE g.user_id = l.user_id)
  UNION ALL SELECT 'user_regions', user_id, 'region_id' FROM user_regions l
  WHERE NOT EXISTS (SELECT 1 FROM geo_regions g WHERE g.region_id = l.region_id)
  UNION ALL SELECT 'search_requests', request_id, 'text' FROM search_requests WHERE text IS NULL
  UNION ALL SELECT 'search_requests', request_id, 'request_date' FROM search_requests WHERE request_date IS NULL
  UNION ALL SELECT 'search_requests', request_id, 'user_id' FROM search_requests r
  WHERE NOT EXISTS (SELECT 1 FROM good_users g WHERE g.user_id = r.user_id))
SELECT source_table, id, reason, count(*) AS bad_rows FROM faults GROUP BY ALL
"""

PUBLISHABLE_MART_SQL = """
WITH facts AS (
  SELECT DISTINCT p.trend_id, l.region_id, r.user_id, r.request_id, r.text
  FROM search_requests r JOIN trend_phrases p ON p.text = r.text JOIN user_regions l ON l.user_id = r.user_id),
sizes AS (SELECT trend_id, region_id, count(DISTINCT user_id) AS users FROM facts GROUP BY ALL),
pooled AS (
  SELECT f.trend_id, count(DISTINCT f.user_id) AS users FROM facts f JOIN sizes s USING (trend_id, region_id)
  WHERE s.users < 10 GROUP BY f.trend_id),
joining AS (
  SELECT s.trend_id, s.region_id FROM sizes s JOIN pooled p ON p.trend_id = s.trend_id AND p.users < 10
  WHERE s.users >= 10
  QUALIFY row_number() OVER (PARTITION BY s.trend_id ORDER BY s.users, s.region_id DESC) = 1),
grouped AS (
  SELECT f.trend_id, CASE WHEN s.users >= 10 AND j.region_id IS NULL THEN f.region_id END AS region_id,
         f.user_id, f.request_id, f.text
  FROM facts f JOIN sizes s ON s.trend_id = f.trend_id AND s.region_id = f.region_id
  LEFT JOIN joining j ON j.trend_id = f.trend_id AND j.region_id = f.region_id),
texts AS (
  SELECT trend_id, region_id, text, count(DISTINCT request_id) AS requests FROM grouped
  GROUP BY trend_id, region_id, text
  HAVING count(DISTINCT user_id) >= 10
  QUALIFY row_number() OVER (PARTITION BY trend_id, region_id ORDER BY count(DISTINCT request_id) DESC, text) <= 5),
lists AS (SELECT trend_id, region_id, list(text ORDER BY requests DESC, text) AS top_texts FROM texts GROUP BY ALL),
totals AS (
  SELECT trend_id, region_id, count(DISTINCT user_id) AS users, count(DISTINCT request_id) AS requests
  FROM grouped GROUP BY ALL HAVING count(DISTINCT user_id) >= 10)
SELECT t.trend_id, t.region_id, t.users, t.requests, coalesce(l.top_texts, []) AS top_texts
FROM totals t LEFT JOIN lists l ON l.trend_id = t.trend_id AND l.region_id IS NOT DISTINCT FROM t.region_id
"""

REFERENCE_SQL: dict[str, str] = {
    "resolve_contains": PHRASE_REQUEST_PAIRS_SQL,
    "join_trend_facts": TREND_FACTS_SQL,
    "join_request_facts": REQUEST_FACTS_SQL,
    "trends_aggregate": TRENDS_SUMMARY_SQL,
    "requests_aggregate": REQUEST_COUNTS_SQL,
    "first_per_group": FIRST_SUMMARY_PER_PAIR_SQL,
    "filter_trend_region": ONE_TREND_REGION_COUNTS_SQL,
    "gender_totals": GENDER_TOTALS_SQL,
    "keyword_totals": KEYWORD_TOTALS_SQL,
    "top_keywords": TOP_KEYWORDS_SQL,
    "mart_gender_consistency": MART_GENDER_MISMATCH_SQL,
    "age_years": USER_AGES_SQL,
    "round_average": TREND_MEAN_AGES_SQL,
    "encode_knot": GENDER_CODES_SQL,
    "gender_label": GENDER_LABELS_SQL,
    "load_regions": ANCHOR_REGION_TABLES_SQL,
    "load_users": ANCHOR_USER_TABLES_SQL,
    "load_trends": ANCHOR_TREND_TABLES_SQL,
    "load_requests": ANCHOR_REQUEST_TABLES_SQL,
    "load_lives": LIVES_TIE_SQL,
    "load_contains": CONTAINS_TIE_SQL,
    "load_warehouse": ANCHOR_TABLE_COUNTS_SQL,
    "load_snapshot_days": ANCHOR_TABLE_COUNTS_SQL,
    "load_warehouse_append": ANCHOR_TABLE_COUNTS_TWO_APPENDS_SQL,
    "append_table": LIVES_APPENDED_TWICE_SQL,
    "run_sql": BOUND_TEXT_LOOKUP_SQL,
    "row_count": INPUT_ROW_COUNTS_SQL,
    "validate_snapshot": SNAPSHOT_RULE_COUNTS_SQL,
    "dangling_references": DANGLING_EDGE_COUNTS_SQL,
    "repeated_requests": REPEATED_REQUEST_IDS_SQL,
    "late_arrivals": SNAPSHOT_LATENESS_SQL,
    "dedupe_requests": FIRST_EXTRACTIONS_SQL,
    "lookup_by_text": MOST_REQUESTED_TEXT_IDS_SQL,
    "stamp_load_date": STAMPED_REGIONS_SQL,
    "project_rename": RENAMED_USER_COLUMNS_SQL,
    "typed_values": TYPED_USER_VALUES_SQL,
    "format_dates": SNAPSHOT_DATE_TEXT_SQL,
    "daily_trend_requests": DAILY_TREND_PAIRS_SQL,
    "streaming_hourly_trend_requests": HOURLY_TREND_PAIRS_SQL,
    "trend_region_reach": TREND_REGION_REACH_SQL,
    "trend_novelty": TREND_NOVELTY_SQL,
    "request_sessions": REQUEST_SESSIONS_SQL,
    "trend_surges": TREND_SURGES_SQL,
    "regional_interest": REGIONAL_INTEREST_SQL,
    "recommend_trends": RECOMMEND_TRENDS_SQL,
    "suggest_phrases": SUGGEST_PHRASES_SQL,
    "next_searches": NEXT_SEARCHES_SQL,
    "load_with_quarantine": QUARANTINE_REASONS_SQL,
    "publish_mart": PUBLISHABLE_MART_SQL,
    "unmatched_search_texts": UNMATCHED_TEXTS_SQL,
    "approx_top_texts": HEAVY_TEXTS_SQL,
    "related_trends": RELATED_TRENDS_SQL,
}
