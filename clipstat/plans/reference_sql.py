"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is an independent formulation of one job over the raw tables
registered as views under their table names; the tests compare the Spark job
with it.  Jobs with writes are stated by the rows they return.
"""

# Tokens of the tagger output: JSON list or Python-literal list of tuples.
_ENTRY = (r"[\(\[]\s*''([^''\\]*)''\s*,\s*''([^''\\]*)''\s*,\s*"
          r"(-?[0-9]+(?:\.[0-9]*)?(?:[eE][-+]?[0-9]+)?)\s*,?\s*[\)\]]")
_LITERAL = r"\s*\[\s*(?:" + _ENTRY + r"(?:\s*,\s*" + _ENTRY + r")*\s*,?)?\s*\]\s*"


def _tokens(col: str) -> str:
    return (f"(CASE WHEN json_valid({col}) AND {col} LIKE '[%' "
            f"THEN CAST(json_extract_string({col}, '$[*][0]') AS VARCHAR[]) "
            f"WHEN regexp_full_match({col}, '{_LITERAL}') THEN regexp_extract_all({col}, '{_ENTRY}', 1) "
            f"ELSE []::VARCHAR[] END)")


def _slice_date(prefix: str = "") -> str:
    return (f"try_strptime(printf('%04d-%02d-%02d', {prefix}year, {prefix}month, {prefix}day), '%Y-%m-%d')::DATE")


SLICE_DATE_COERCE = f"""
SELECT year, month, day, {_slice_date()} AS slice_date, count(*) AS rows
FROM view_snapshots GROUP BY year, month, day
"""

DATE_SPINE = f"""
WITH spine AS (SELECT (DATE '2026-11-05' - i::INT)::DATE AS day FROM range(1, 41) t(i)),
     present AS (SELECT {_slice_date()} AS sd, count(*) AS n FROM view_snapshots GROUP BY 1)
SELECT s.day, strftime(s.day, '%Y%m') AS yyyymm, p.n IS NOT NULL AS has_rows, coalesce(p.n, 0) AS rows
FROM spine s LEFT JOIN present p ON p.sd = s.day
"""

PREV_WEEK_BOUNDS = """
SELECT DISTINCT CAST(crawled_date AS DATE) AS day,
       (date_trunc('week', CAST(crawled_date AS DATE)) - INTERVAL 7 DAY)::DATE AS week_start,
       (date_trunc('week', CAST(crawled_date AS DATE)) - INTERVAL 1 DAY)::DATE AS week_end
FROM video_meta
"""

EXCLUDE_CLUSTERS = """
SELECT video_id, crawled_date, video_cluster FROM video_meta
WHERE video_cluster IS NOT NULL AND video_cluster NOT IN (1, 13)
"""

CHANNEL_REQUEST_URLS = """
SELECT DISTINCT channel_id,
       CASE WHEN starts_with(channel_id, '@') THEN 'https://video.example/' || channel_id
            ELSE 'https://video.example/channel/' || channel_id END AS url
FROM channel_info
"""

LATEST_N_VIDEOS = """
WITH d AS (SELECT DISTINCT channel_id, video_id, video_published FROM video_meta),
r AS (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY video_published DESC NULLS LAST,
                                   video_id DESC) AS rn FROM d)
SELECT channel_id, list(video_id ORDER BY rn) AS videos FROM r WHERE rn <= 5 GROUP BY channel_id
"""

_LATEST_CLUSTER = """
SELECT video_id, channel_id, video_cluster FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY crawled_date DESC, video_cluster ASC NULLS LAST) rn
  FROM video_meta) WHERE rn = 1
"""

CHANNEL_CLUSTER_COUNTS = f"""
SELECT channel_id, video_cluster AS cluster, count(*) AS videos FROM ({_LATEST_CLUSTER}) GROUP BY 1, 2
"""

CHANNEL_CLUSTER_UPDATE = f"""
WITH c AS (SELECT channel_id, video_cluster AS channel_cluster, count(*) AS video_count
           FROM ({_LATEST_CLUSTER}) WHERE video_cluster IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY video_count DESC, channel_cluster) AS prime_seq
      FROM c)
SELECT channel_id, channel_cluster, prime_seq, video_count FROM r WHERE prime_seq <= 10
"""

TOKEN_COUNTS_TOPK = """
WITH t AS (SELECT video_cluster AS cluster, unnest(string_split_regex(upper(video_title), '[\\s\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+')) AS token
           FROM video_meta WHERE (video_cluster BETWEEN 0 AND 100) OR video_cluster = 9999),
c AS (SELECT cluster, token, count(*) AS uses FROM t WHERE token <> '' GROUP BY 1, 2 HAVING count(*) >= 3),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY uses DESC, token) AS position FROM c)
SELECT * FROM r WHERE position <= 20
"""

LATEST_OLDEST_SNAPSHOT = """
SELECT video_id,
       min(crawled_at) AS oldest_at,
       arg_min(video_views, (crawled_at, video_views)) AS oldest_views,
       max(crawled_at) AS latest_at,
       arg_max(video_views, (crawled_at, video_views)) AS latest_views
FROM view_snapshots GROUP BY video_id
"""

WEEKLY_VIEW_GAIN = """
WITH s AS (SELECT * FROM view_snapshots
           WHERE CAST(crawled_at AS DATE) BETWEEN DATE '2026-10-26' AND DATE '2026-11-01'),
b AS (SELECT video_id, arg_min(video_views, (crawled_at, video_views)) AS o,
             arg_max(video_views, (crawled_at, video_views)) AS l, count(*) AS snapshots FROM s GROUP BY 1)
SELECT video_id, o AS oldest_views, l AS latest_views,
       CASE WHEN l - o = 0 THEN l ELSE l - o END AS gain, snapshots FROM b
"""

KEYWORD_GLOBAL_RANK = """
SELECT keyword, weekly_views, row_number() OVER (ORDER BY weekly_views DESC, keyword) AS position
FROM keyword_weeks WHERE year = 2026 AND month = 10 AND day = 25
"""

KEYWORD_RANK_DELTA = f"""
WITH d AS (SELECT DISTINCT {_slice_date()} AS sd FROM keyword_weeks),
prev AS (SELECT coalesce(max(CASE WHEN sd = DATE '2026-10-18' THEN sd END), max(sd)) AS sd
         FROM d WHERE sd < DATE '2026-10-25'),
p AS (SELECT keyword, min(ranking) AS r FROM keyword_weeks k, prev
      WHERE {_slice_date('k.')} = prev.sd GROUP BY keyword),
cur AS (SELECT keyword, ranking FROM keyword_weeks WHERE year = 2026 AND month = 10 AND day = 25)
SELECT c.keyword, c.ranking, coalesce(p.r, 0) AS prev_ranking,
       CASE WHEN coalesce(p.r, 0) > 0 THEN p.r - c.ranking END AS change
FROM cur c LEFT JOIN p ON c.keyword = p.keyword
"""

LATEST_RANKING_SLICE = f"""
WITH d AS (SELECT {_slice_date()} AS sd, count(*) AS n FROM keyword_weeks GROUP BY 1),
e AS (SELECT * FROM (VALUES (DATE '2026-11-01'), (DATE '2026-10-28')) t(week_end)),
c AS (SELECT e.week_end, coalesce(max(CASE WHEN d.sd = e.week_end - 7 THEN d.sd END), max(d.sd)) AS slice_date
      FROM e LEFT JOIN d ON d.sd < e.week_end GROUP BY e.week_end)
SELECT c.week_end, c.slice_date, coalesce(d.n, 0) AS rows FROM c LEFT JOIN d ON d.sd = c.slice_date
"""

SNAPSHOT_INSERT_IGNORE = """
SELECT video_id, video_views, video_likes, video_comments, video_performance, year, month, day,
       video_cluster, crawled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id, year, month, day
                               ORDER BY crawled_at, video_views, video_likes NULLS LAST) AS rn
  FROM view_snapshots) WHERE rn = 1
"""

CRAWL_EXTRACT = """
WITH recent AS (SELECT DISTINCT video_id FROM video_meta WHERE video_published >= DATE '2026-11-05' - 365),
latest AS (SELECT video_id, channel_id, video_cluster FROM (
   SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY crawled_date DESC, channel_id) rn
   FROM video_meta WHERE video_id IN (SELECT video_id FROM recent)) WHERE rn = 1)
SELECT l.* FROM latest l
WHERE l.video_id NOT IN (SELECT video_id FROM invalid_videos)
  AND NOT EXISTS (SELECT 1 FROM crawl_requests r WHERE r.video_id = l.video_id
                  AND NOT (coalesce(r.is_keep_crawling, 0) = 1 AND coalesce(r.is_bad_video, 0) <> 1))
"""

CHANNEL_AVERAGE_VIEWS = """
WITH s AS (SELECT video_id, arg_max(video_views, (crawled_at, video_views)) AS views FROM view_snapshots
           WHERE year = 2026 AND month = 11 AND day = 4 GROUP BY 1),
ch AS (SELECT video_id, channel_id FROM (SELECT *, row_number() OVER (PARTITION BY video_id
         ORDER BY crawled_date DESC, channel_id) rn FROM video_meta) WHERE rn = 1),
a AS (SELECT ch.channel_id, round_even(avg(s.views)::DECIMAL(38,6), 3)::DOUBLE AS v
      FROM s JOIN ch USING (video_id) GROUP BY 1),
k AS (SELECT channel_id FROM channel_info UNION
      SELECT channel_id FROM channel_stats WHERE year = 2026 AND month = 11 AND day = 3
      UNION SELECT channel_id FROM a)
SELECT k.channel_id, coalesce(a.v, 0.0) AS channel_average_views, 2026 AS year, 11 AS month, 4 AS day
FROM k LEFT JOIN a USING (channel_id)
"""

KEYED_UPSERT = """
WITH t AS (SELECT channel_id, channel_name, crawled_date FROM (SELECT *, row_number() OVER (
             PARTITION BY channel_id ORDER BY crawled_date, channel_name) rn FROM channel_info) WHERE rn = 1),
n AS (SELECT channel_id, channel_name, crawled_date FROM (SELECT *, row_number() OVER (
             PARTITION BY channel_id ORDER BY crawled_date DESC, channel_name DESC) rn FROM channel_info
             WHERE crawled_date >= TIMESTAMP '2026-10-20 00:00:00') WHERE rn = 1)
SELECT * FROM n UNION ALL SELECT * FROM t WHERE channel_id NOT IN (SELECT channel_id FROM n)
"""

RECENT_DAYS = f"""
WITH present AS (SELECT DISTINCT {_slice_date()} AS sd FROM video_meta),
spine AS (SELECT (DATE '2026-11-05' - i::INT)::DATE AS sd FROM range(1, 39) t(i)),
w AS (SELECT s.sd, CASE WHEN p.sd IS NULL THEN 0 ELSE 1 END AS hit FROM spine s LEFT JOIN present p ON p.sd = s.sd),
w2 AS (SELECT sd, hit, sum(hit) OVER (ORDER BY sd DESC ROWS UNBOUNDED PRECEDING) AS found,
              sum(1 - hit) OVER (ORDER BY sd DESC ROWS UNBOUNDED PRECEDING) AS missed FROM w)
SELECT sd AS slice_date, found AS position FROM w2 WHERE hit = 1 AND found <= 7 AND missed <= 30
"""

CANDIDATE_KEYWORDS = f"""
WITH days AS ({RECENT_DAYS}),
s AS (SELECT v.* FROM video_meta v JOIN days d ON {_slice_date('v.')} = d.slice_date
      WHERE v.video_cluster IS NOT NULL AND v.video_cluster NOT IN (1, 13)),
t AS (SELECT video_cluster, upper(trim(x)) AS token FROM s, unnest({_tokens('use_text')}) u(x)),
stop AS (SELECT DISTINCT upper(trim(term)) AS term FROM word_lists WHERE list_name = 'keyword_stop'),
c AS (SELECT video_cluster, token, count(*) AS n FROM t
      WHERE length(token) >= 2 AND NOT (length(token) = 2 AND regexp_matches(token, '[A-Za-z]'))
        AND token NOT IN (SELECT term FROM stop)
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT token, sum(n) AS uses, count(*) AS clusters FROM c GROUP BY token
"""

COLD_TIERING = f"""
SELECT video_id, video_views, year, month, day, crawled_at,
       CASE WHEN {_slice_date()} < DATE '2026-10-06' THEN 'cold' ELSE 'hot' END AS tier
FROM view_snapshots
"""

RETENTION_PURGE = f"""
SELECT {_slice_date()} AS slice_date, count(*) AS rows FROM video_meta
WHERE NOT coalesce({_slice_date()} < DATE '2026-10-16', false) GROUP BY 1
"""

END_MARKER_COMPLETENESS = """
WITH m AS (SELECT *, CAST(received_at AS DATE) AS run_day,
                  CASE WHEN json_valid(value) THEN json_extract_string(value, '$.msg') END AS msg FROM crawl_responses),
days AS (SELECT DISTINCT run_day FROM m),
g AS (SELECT run_day, p AS partition FROM days, range(0, 9) t(p)),
done AS (SELECT DISTINCT CAST(json_extract_string(value, '$.date') AS DATE) AS run_day,
                CAST(json_extract(value, '$.partition_no') AS INT) AS partition
         FROM m WHERE msg = 'done'),
cnt AS (SELECT run_day, partition, count(*) AS n FROM m WHERE msg IS NULL GROUP BY 1, 2),
x AS (SELECT g.run_day, g.partition::INT AS partition, d.run_day IS NOT NULL AS done, coalesce(c.n, 0) AS messages
      FROM g LEFT JOIN done d ON d.run_day = g.run_day AND d.partition = g.partition
             LEFT JOIN cnt c ON c.run_day = g.run_day AND c.partition = g.partition)
SELECT *, bool_and(done) OVER (PARTITION BY run_day) AS complete FROM x
"""

INDEX_MEMBER_FORMAT = """
SELECT video_id, m AS member, split_part(m, ':', 3) AS decoded_video_id FROM (
  SELECT DISTINCT video_id, video_published, channel_id, video_cluster,
         concat_ws(':', coalesce(strftime(video_published, '%Y%m%d'), 'None'), coalesce(channel_id, 'None'),
                   video_id, coalesce(printf('%02d', video_cluster), 'None')) AS m
  FROM video_meta)
"""

TAXONOMY_LOAD = """
SELECT DISTINCT rule_no, 'rule' AS kind, trim(k) AS keyword, major, coalesce(new_cluster, cluster) AS cluster
FROM category_rules, unnest(string_split(coalesce(keywords, ''), '/')) u(k)
WHERE status = 1 AND trim(k) <> ''
UNION ALL
SELECT rule_no, 'label', minor, major, coalesce(new_cluster, cluster) FROM category_rules WHERE status = 2
"""

TOKEN_INDEX_BUILD = f"""
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY crawled_date DESC,
             use_text ASC NULLS LAST) rn FROM video_meta) WHERE rn = 1 AND coalesce(video_cluster, 0) <> 9999),
t AS (SELECT DISTINCT upper(trim(x)) AS token, video_published, channel_id, video_id,
             coalesce(CAST(video_cluster AS VARCHAR), 'None') AS video_cluster
      FROM l, unnest({_tokens('use_text')}) u(x)),
stop AS (SELECT DISTINCT upper(trim(term)) AS term FROM word_lists WHERE list_name = 'index_stop')
SELECT * FROM t WHERE token <> '' AND token NOT IN (SELECT term FROM stop)
"""

STRIP_CONTROL = """
SELECT video_id, crawled_date,
       regexp_replace(coalesce(video_description, ''), '[\\x00-\\x08\\x0E-\\x1F\\x7F]', '', 'g') AS description
FROM video_meta
"""

STRIP_EMOJI = """
SELECT video_id, crawled_date,
       regexp_replace(video_title, '[\\x{1F600}-\\x{1F64F}\\x{1F300}-\\x{1F5FF}\\x{1F680}-\\x{1F6FF}\\x{1F900}-\\x{1F9FF}\\x{2600}-\\x{27BF}\\x{1F1E0}-\\x{1F1FF}]+', ' ', 'g') AS title
FROM video_meta
"""

PARSE_TAG_LIST = """
SELECT video_id, crawled_date,
       coalesce(list_filter(list_transform(string_split(regexp_replace(video_tags, '[\\[\\]''"]', '', 'g'), ','),
                                           lambda x: trim(x)), lambda x: x <> ''), []) AS tags
FROM video_meta
"""

REQUEUE_RETRIES = """
WITH m AS (SELECT json_extract_string(value, '$.data.video_id') AS video_id, CAST(received_at AS DATE) AS run_day,
                  json_extract(value, '$.code') AS code, json_extract(value, '$.attempt') AS attempt
           FROM crawl_responses WHERE json_valid(value) AND json_extract(value, '$.msg') IS NULL),
t AS (SELECT video_id, run_day, CAST(code AS INT) AS code, TRY_CAST(CAST(attempt AS VARCHAR) AS INT) AS attempt FROM m
      WHERE json_type(code) IN ('UBIGINT', 'BIGINT'))
SELECT video_id, run_day, max(attempt) + 1 AS next_attempt FROM t
WHERE video_id IS NOT NULL AND (code = 429 OR (code IN (500, 502) AND attempt < 2))
GROUP BY 1, 2
"""

DAILY_VIEW_SERIES = f"""
WITH s AS (SELECT video_id, {_slice_date()} AS seen, video_views, crawled_at FROM view_snapshots),
d AS (SELECT video_id, seen, (list(video_views ORDER BY crawled_at DESC, video_views DESC))[1] AS n
      FROM s WHERE seen BETWEEN DATE '2026-10-01' AND DATE '2026-11-04' GROUP BY video_id, seen),
b AS (SELECT video_id, min(seen) AS lo FROM d GROUP BY video_id),
spine AS (SELECT video_id, (lo + i::INT)::DATE AS seen FROM b, range(0, 35) t(i) WHERE lo + i::INT <= DATE '2026-11-04'),
f AS (SELECT spine.video_id, spine.seen AS day, d.n IS NULL AS carried,
             last_value(d.n IGNORE NULLS) OVER (PARTITION BY spine.video_id ORDER BY spine.seen
                                                ROWS UNBOUNDED PRECEDING) AS views
      FROM spine LEFT JOIN d ON d.video_id = spine.video_id AND d.seen = spine.seen)
SELECT video_id, day, views, views - lag(views) OVER (PARTITION BY video_id ORDER BY day) AS gain, carried FROM f
"""

CHANNEL_WEEKLY_GROWTH = f"""
WITH s AS (SELECT channel_id, {_slice_date()} AS seen, channel_subscribers AS n FROM channel_stats),
w AS (SELECT channel_id, (date_trunc('week', seen) + INTERVAL 6 DAY)::DATE AS week_end,
             (list(n ORDER BY seen DESC, n DESC) FILTER (WHERE n IS NOT NULL))[1] AS subscribers
      FROM s WHERE seen IS NOT NULL GROUP BY 1, 2),
v AS (SELECT channel_id, (date_trunc('week', video_published) + INTERVAL 6 DAY)::DATE AS week_end,
             count(DISTINCT video_id) AS n
      FROM video_meta GROUP BY 1, 2)
SELECT w.channel_id, w.week_end, w.subscribers, w.subscribers - p.subscribers AS subscriber_gain,
       coalesce(v.n, 0) AS new_videos
FROM w LEFT JOIN w p ON p.channel_id = w.channel_id AND p.week_end = w.week_end - 7
LEFT JOIN v ON v.channel_id = w.channel_id AND v.week_end = w.week_end
WHERE w.week_end BETWEEN DATE '2026-10-11' AND DATE '2026-11-01'
"""
