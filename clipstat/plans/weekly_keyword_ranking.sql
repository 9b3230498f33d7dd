-- Weekly keyword ranking for run day 2026-11-05 (without the table write), DuckDB dialect.
-- Week = 2026-10-26 .. 2026-11-01; slices = 7 latest slice days before the run day.
WITH vm AS (
  SELECT *, try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d')::DATE AS sd
  FROM video_meta
), present AS (
  SELECT DISTINCT sd FROM vm WHERE sd < DATE '2026-11-05' AND sd >= DATE '2026-11-05' - 38
), spine AS (
  SELECT (DATE '2026-11-05' - i::INT)::DATE AS sd FROM range(1, 39) t(i)
), walk AS (
  SELECT s.sd, CASE WHEN p.sd IS NULL THEN 0 ELSE 1 END AS hit FROM spine s LEFT JOIN present p ON s.sd = p.sd
), walk2 AS (
  SELECT sd, hit,
         sum(hit) OVER (ORDER BY sd DESC ROWS UNBOUNDED PRECEDING) AS found,
         sum(1 - hit) OVER (ORDER BY sd DESC ROWS UNBOUNDED PRECEDING) AS missed
  FROM walk
), days AS (
  SELECT sd FROM walk2 WHERE hit = 1 AND found <= 7 AND missed <= 30
), slices AS (
  SELECT vm.* FROM vm JOIN days ON vm.sd = days.sd
), decoded AS (
  SELECT video_id, video_cluster, video_published,
         CASE WHEN json_valid(use_text) AND use_text LIKE '[%'
                   THEN CAST(json_extract_string(use_text, '$[*][0]') AS VARCHAR[])
              WHEN regexp_full_match(use_text, '\s*\[\s*(?:[\(\[]\s*''([^''\\]*)''\s*,\s*''([^''\\]*)''\s*,\s*(-?[0-9]+(?:\.[0-9]*)?(?:[eE][-+]?[0-9]+)?)\s*,?\s*[\)\]](?:\s*,\s*[\(\[]\s*''([^''\\]*)''\s*,\s*''([^''\\]*)''\s*,\s*(-?[0-9]+(?:\.[0-9]*)?(?:[eE][-+]?[0-9]+)?)\s*,?\s*[\)\]])*\s*,?)?\s*\]\s*')
                   THEN regexp_extract_all(use_text, '[\(\[]\s*''([^''\\]*)''\s*,\s*''([^''\\]*)''\s*,\s*(-?[0-9]+(?:\.[0-9]*)?(?:[eE][-+]?[0-9]+)?)\s*,?\s*[\)\]]', 1)
              ELSE []::VARCHAR[] END AS toks
  FROM slices
), tok AS (
  SELECT video_id, video_cluster, video_published, upper(trim(t)) AS token
  FROM decoded, unnest(toks) u(t)
), stop AS (
  SELECT DISTINCT upper(trim(term)) AS term FROM word_lists WHERE list_name = 'keyword_stop'
), cand_rows AS (
  SELECT video_cluster, token FROM tok
  WHERE video_cluster IS NOT NULL AND video_cluster NOT IN (1, 13)
    AND length(token) >= 2
    AND NOT (length(token) = 2 AND regexp_matches(token, '[A-Za-z]'))
    AND token NOT IN (SELECT term FROM stop)
), cands AS (
  SELECT token FROM (
    SELECT video_cluster, token, count(*) AS n FROM cand_rows GROUP BY 1, 2 HAVING count(*) >= 5
  ) GROUP BY token
), pairs AS (
  SELECT DISTINCT t.token AS keyword, t.video_id FROM tok t JOIN cands c ON t.token = c.token
  WHERE t.video_published BETWEEN DATE '2026-10-26' AND DATE '2026-11-01'
), bounds AS (
  SELECT video_id,
         arg_min(video_views, (epoch_us(crawled_at), video_views)) AS oldest,
         arg_max(video_views, (epoch_us(crawled_at), video_views)) AS latest
  FROM view_snapshots GROUP BY video_id
), gains AS (
  SELECT video_id, CASE WHEN latest - oldest = 0 THEN latest ELSE latest - oldest END AS gain FROM bounds
), chan AS (
  SELECT video_id, channel_id FROM (
    SELECT video_id, channel_id,
           row_number() OVER (PARTITION BY video_id ORDER BY crawled_date DESC, channel_id ASC) AS rn
    FROM video_meta) WHERE rn = 1
), megas AS (
  SELECT DISTINCT channel_id FROM channel_stats
  WHERE year = 2026 AND month = 11 AND channel_subscribers >= 1000000
), cat AS (
  SELECT keyword, video_category FROM (
    SELECT p.keyword, v.video_category, count(*) AS n,
           row_number() OVER (PARTITION BY p.keyword ORDER BY count(*) DESC, v.video_category ASC) AS rn
    FROM pairs p JOIN video_meta v ON p.video_id = v.video_id
    WHERE v.video_category IS NOT NULL GROUP BY 1, 2) WHERE rn = 1
), metrics AS (
  SELECT p.keyword, sum(coalesce(g.gain, 0)) AS weekly_views, count(*) AS video_count,
         count(DISTINCT CASE WHEN m.channel_id IS NOT NULL THEN c.channel_id END) AS mega_channel
  FROM pairs p LEFT JOIN gains g ON p.video_id = g.video_id
  LEFT JOIN chan c ON p.video_id = c.video_id
  LEFT JOIN megas m ON c.channel_id = m.channel_id
  GROUP BY p.keyword
), prev AS (
  SELECT keyword, min(ranking) AS ranking FROM keyword_weeks WHERE year = 2026 AND month = 10 AND day = 25
  GROUP BY keyword
)
SELECT m.keyword, cat.video_category AS category, m.weekly_views, m.video_count,
       round(m.weekly_views / m.video_count / 1000.0, 5) AS competitive, m.mega_channel,
       row_number() OVER (ORDER BY m.weekly_views DESC, m.keyword ASC) AS ranking,
       coalesce(prev.ranking, 0) AS last_ranking, 2026 AS year, 11 AS month, 1 AS day
FROM metrics m LEFT JOIN cat ON m.keyword = cat.keyword LEFT JOIN prev ON m.keyword = prev.keyword
WHERE m.weekly_views > 0
