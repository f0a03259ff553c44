"""DuckDB SQL that states what several jobs return, written independently of the
Spark plans and used by the tests to cross-check them.  Tables are views named
after the landed tables."""

_BIDS = """
WITH exploded AS (
  SELECT dt, hour, rid, ts, event_id, pid, p_type, country, os, bundle_id, ver_n, devicetype,
         unnest(bid_info) AS txt, unnest(range(len(bid_info))) AS position
  FROM ad_requests
), parsed AS (
  SELECT *, TRY_CAST(json_extract_string(txt, '$.index') AS INTEGER) AS idx
  FROM exploded WHERE coalesce(json_valid(txt) AND starts_with(ltrim(txt), '{'), false)
), bids AS (
  SELECT dt, hour, rid, pid, p_type, country, os, bundle_id, ver_n, devicetype,
         json_extract_string(txt, '$.dsp_id') AS dsp_id, json_extract_string(txt, '$.dsp_name') AS dsp_name,
         json_extract_string(txt, '$.dsp_g_name') AS dsp_g_name, json_extract_string(txt, '$.tagid') AS tagid,
         json_extract_string(txt, '$.ad_type') AS ad_type, json_extract_string(txt, '$.adomain') AS adomain,
         json_extract_string(txt, '$.crid') AS crid,
         TRY_CAST(json_extract_string(txt, '$.fill') AS INTEGER) AS fill,
         TRY_CAST(json_extract_string(txt, '$.ret_code') AS INTEGER) AS ret_code
  FROM parsed
  QUALIFY row_number() OVER (PARTITION BY dt, hour, rid, idx ORDER BY ts, event_id, position) = 1
)"""

_DIMS = "pid, p_type, dsp_id, dsp_name, dsp_g_name, tagid, country, os, bundle_id, ver_n, ad_type, adomain, devicetype, crid"
_GDIMS = _DIMS.replace("dsp_g_name", "dsp_group_id")

BID_COUNTS_SQL = _BIDS + f"""
SELECT dt, hour, {_DIMS}, count(rid) AS requests, count(*) FILTER (WHERE fill = 1) AS fills,
       count(*) FILTER (WHERE ret_code = 10000) AS wins
FROM bids GROUP BY ALL"""

DEDUP_IMPRESSIONS_SQL = """
SELECT event_id, ts, rid, dsp_id, crid, ecpm, dt, hour FROM ad_impressions
QUALIFY row_number() OVER (PARTITION BY rid, dt, hour ORDER BY ts, event_id) = 1"""

IMPRESSION_REVENUE_SQL = f"""
WITH imps AS (SELECT * FROM ad_impressions
              QUALIFY row_number() OVER (PARTITION BY rid, dt, hour ORDER BY ts, event_id) = 1)
SELECT dt, hour, {_GDIMS}, count(*) AS impressions,
       CAST(sum(coalesce(TRY_CAST(ecpm AS DECIMAL(18,9)), 0)) * 0.001 AS DECIMAL(18,9)) AS revenue
FROM imps GROUP BY ALL"""

CLICK_COUNTS_SQL = f"""
WITH clks AS (SELECT * FROM ad_clicks
              QUALIFY row_number() OVER (PARTITION BY rid, dt, hour ORDER BY ts, event_id) = 1)
SELECT dt, hour, {_GDIMS}, count(*) AS clicks FROM clks GROUP BY ALL"""

_KEYS = ["dt", "hour"] + [d.strip() for d in _DIMS.split(",")]

HOURLY_AD_FUNNEL_SQL = _BIDS + f""",
b AS (SELECT dt, hour, {_DIMS}, count(*) AS requests, count(*) FILTER (WHERE fill = 1) AS fills,
             count(*) FILTER (WHERE ret_code = 10000) AS wins FROM bids GROUP BY ALL),
i AS ({IMPRESSION_REVENUE_SQL.replace('dsp_group_id,', 'dsp_group_id AS dsp_g_name,', 1)}),
c AS ({CLICK_COUNTS_SQL.replace('dsp_group_id,', 'dsp_group_id AS dsp_g_name,', 1)})
SELECT b.*, coalesce(i.impressions, 0) AS impressions, coalesce(c.clicks, 0) AS clicks,
       coalesce(i.revenue, CAST(0 AS DECIMAL(18,9))) AS revenue
FROM b
LEFT JOIN i ON {' AND '.join(f'b.{k} IS NOT DISTINCT FROM i.{k}' for k in _KEYS)}
LEFT JOIN c ON {' AND '.join(f'b.{k} IS NOT DISTINCT FROM c.{k}' for k in _KEYS)}"""

ALERTS_TO_DATE_SQL = """
WITH s AS (SELECT DISTINCT dt, hour, project_id FROM creative_submissions)
SELECT s.dt, s.hour, s.project_id,
       (SELECT count(*) FROM creative_alerts a WHERE a.project_id = s.project_id
          AND a.timestamp < epoch_ms(strptime(s.dt || ' ' || s.hour, '%Y-%m-%d %H')) + 3600000) AS alerts_to_date
FROM s"""

EXPOSURE_TO_DATE_SQL = """
WITH i AS (SELECT * FROM ad_impressions QUALIFY row_number() OVER (PARTITION BY rid, dt, hour ORDER BY ts, event_id) = 1),
c AS (SELECT * FROM ad_clicks QUALIFY row_number() OVER (PARTITION BY rid, dt, hour ORDER BY ts, event_id) = 1),
k AS (SELECT DISTINCT dt, hour, country, os, crid, dsp_group_id FROM (SELECT dt, hour, country, os, crid, dsp_group_id FROM i
      UNION ALL SELECT dt, hour, country, os, crid, dsp_group_id FROM c))
SELECT k.dt, k.hour, k.country, k.os, k.crid, k.dsp_group_id,
  (SELECT count(*) FROM i WHERE i.country IS NOT DISTINCT FROM k.country AND i.os IS NOT DISTINCT FROM k.os
     AND i.crid IS NOT DISTINCT FROM k.crid AND i.dsp_group_id IS NOT DISTINCT FROM k.dsp_group_id
     AND (i.dt, i.hour) <= (k.dt, k.hour)) AS impressions_to_date,
  (SELECT count(*) FROM c WHERE c.country IS NOT DISTINCT FROM k.country AND c.os IS NOT DISTINCT FROM k.os
     AND c.crid IS NOT DISTINCT FROM k.crid AND c.dsp_group_id IS NOT DISTINCT FROM k.dsp_group_id
     AND (c.dt, c.hour) <= (k.dt, k.hour)) AS clicks_to_date
FROM k"""

HOUR_BAND_COUNTS_SQL = """
SELECT dt, CAST(floor(CAST(hour AS INTEGER) / 8) + 1 AS INTEGER) AS band, event_name, count(DISTINCT uuid) AS events
FROM game_events GROUP BY ALL"""

PLAYER_DAY_SNAPSHOT_SQL = """
WITH f AS (SELECT DISTINCT distinct_id, dt, is_sdk_sample FROM player_flags WHERE hour = '23'),
a AS (SELECT DISTINCT distinct_id, dt, game_way_type,
             CASE WHEN len(nowwayarr) > 0 THEN nowwayarr[len(nowwayarr)] END AS latest_arm
      FROM player_arms WHERE hour = '23')
SELECT coalesce(f.distinct_id, a.distinct_id) AS distinct_id, coalesce(f.dt, a.dt) AS dt,
       f.is_sdk_sample, a.game_way_type, a.latest_arm
FROM f FULL OUTER JOIN a ON f.distinct_id = a.distinct_id AND f.dt = a.dt"""

PARTITION_COVERAGE_SQL = """
WITH grid AS (
  SELECT strftime(h, '%Y-%m-%d') AS dt, strftime(h, '%H') AS hour
  FROM range(TIMESTAMP '2025-06-02 00:00:00', TIMESTAMP '2025-06-09 00:00:00', INTERVAL 1 HOUR) t(h)),
names AS (SELECT unnest(['ad_requests', 'ad_impressions', 'ad_clicks', 'creative_submissions',
                         'creative_scans', 'creative_alerts']) AS table_name),
landed AS (
  SELECT 'ad_requests' AS table_name, dt, hour FROM ad_requests
  UNION ALL SELECT 'ad_impressions', dt, hour FROM ad_impressions
  UNION ALL SELECT 'ad_clicks', dt, hour FROM ad_clicks
  UNION ALL SELECT 'creative_submissions', dt, hour FROM creative_submissions
  UNION ALL SELECT 'creative_scans', dt, hour FROM creative_scans
  UNION ALL SELECT 'creative_alerts', dt, hour FROM creative_alerts),
counts AS (SELECT table_name, dt, hour, count(*) AS rows FROM landed GROUP BY ALL)
SELECT n.table_name, g.dt, g.hour, coalesce(c.rows, 0) AS rows, coalesce(c.rows, 0) = 0 AS missing
FROM names n CROSS JOIN grid g
LEFT JOIN counts c ON c.table_name = n.table_name AND c.dt = g.dt AND c.hour = g.hour"""

LATE_ARRIVAL_SQL = """
WITH first AS (SELECT * FROM game_events QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY dt, hour, event_timestamp, properties NULLS LAST, event_name NULLS LAST, distinct_id NULLS LAST) = 1),
d AS (SELECT CAST(make_timestamp(event_timestamp * 1000) AS DATE) AS event_day, CAST(dt AS DATE) AS arrival FROM first),
c AS (SELECT event_day, CAST(arrival - event_day AS INTEGER) AS late_days, count(*) AS events FROM d GROUP BY ALL)
SELECT event_day, late_days, events,
       round(sum(events) OVER (PARTITION BY event_day ORDER BY late_days) / sum(events) OVER (PARTITION BY event_day), 6) AS cum_share
FROM c"""

TOP_CREATIVES_SQL = """
WITH i AS (SELECT * FROM ad_impressions QUALIFY row_number() OVER (PARTITION BY rid, dt, hour ORDER BY ts, event_id) = 1),
c AS (SELECT * FROM ad_clicks QUALIFY row_number() OVER (PARTITION BY rid, dt, hour ORDER BY ts, event_id) = 1),
ci AS (SELECT dt, crid, count(*) AS impressions,
              CAST(sum(coalesce(TRY_CAST(ecpm AS DECIMAL(18,9)), 0)) * 0.001 AS DECIMAL(18,9)) AS revenue
       FROM i WHERE crid IS NOT NULL GROUP BY ALL),
cc AS (SELECT dt, crid, count(*) AS clicks FROM c WHERE crid IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dt ORDER BY impressions DESC, crid) AS rank FROM ci)
SELECT r.dt, CAST(r.rank AS INTEGER) AS rank, r.crid, r.impressions, coalesce(cc.clicks, 0) AS clicks, r.revenue
FROM r LEFT JOIN cc ON cc.dt = r.dt AND cc.crid = r.crid WHERE r.rank <= 10"""

# Client events with the payload checked and the game keys normalised: first of
# promoted column, snake-case key, camel-case key; round text '<null>' is -1.
_EVENTS = """
WITH ev AS (
  SELECT *, coalesce(json_valid(properties) AND starts_with(ltrim(properties), '{'), false) AS parsed
  FROM game_events QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY dt, hour, event_timestamp, properties NULLS LAST, event_name NULLS LAST, distinct_id NULLS LAST) = 1
), keyed AS (
  SELECT *,
    TRY_CAST(coalesce(game_id, CASE WHEN parsed THEN json_extract_string(properties, '$.game_id') END,
                      CASE WHEN parsed THEN json_extract_string(properties, '$.gameId') END) AS BIGINT) AS g,
    TRY_CAST(coalesce(game_type, CASE WHEN parsed THEN json_extract_string(properties, '$.game_type') END,
                      CASE WHEN parsed THEN json_extract_string(properties, '$.GameType') END) AS INTEGER) AS m,
    coalesce(round_id, CASE WHEN parsed THEN json_extract_string(properties, '$.round_id') END,
             CASE WHEN parsed THEN json_extract_string(properties, '$.roundId') END) AS rtext
  FROM ev
), k AS (
  SELECT *, CASE WHEN trim(rtext) = '<null>' THEN -1 ELSE TRY_CAST(rtext AS INTEGER) END AS r FROM keyed
)"""

MOVE_NUMBERS_SQL = _EVENTS + """
SELECT uuid, distinct_id AS player_id, g AS game_id, m AS game_mode, r AS round_id,
       CAST(row_number() OVER (PARTITION BY distinct_id, g, m, r ORDER BY event_timestamp, uuid) AS INTEGER) AS move_no
FROM k WHERE event_name = 'game_touchend_block_done' AND g IS NOT NULL AND r IS NOT NULL"""

MOVE_TIMING_SQL = _EVENTS + """, s AS (
  SELECT uuid, event_name, event_timestamp,
         TRY_CAST(CASE WHEN parsed THEN json_extract_string(properties, '$.last_click_time') END AS BIGINT) AS click,
         lag(event_timestamp) OVER (PARTITION BY distinct_id, g, m ORDER BY event_timestamp, uuid) AS prev
  FROM k WHERE event_name IN ('game_touchend_block_done', 'usr_data_game_start'))
SELECT uuid, (event_timestamp - prev) / 1000.0 AS gap_s, (event_timestamp - click) / 1000.0 AS action_s,
       (event_timestamp - prev) / 1000.0 - (event_timestamp - click) / 1000.0 AS think_s,
       coalesce(event_timestamp > prev, false) AS valid
FROM s WHERE event_name = 'game_touchend_block_done'"""

DEAL_ROUNDS_SQL = _EVENTS + """
SELECT distinct_id AS player_id, g AS game_id, m AS game_mode, r AS round_id,
       make_timestamp(event_timestamp * 1000) AS deal_ts,
       TRY_CAST(CASE WHEN parsed THEN json_extract_string(properties, '$.cost_time') END AS BIGINT) AS cost_time,
       TRY_CAST(CASE WHEN parsed THEN json_extract_string(properties, '$.downReason') END AS INTEGER) AS down_reason
FROM k WHERE event_name = 'game_get_block_end' AND g IS NOT NULL AND distinct_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY distinct_id, g, m, r ORDER BY event_timestamp DESC, uuid DESC) = 1"""

GAME_DETAIL_SQL = _EVENTS + """
SELECT distinct_id AS player_id, g AS game_id, m AS game_mode,
       make_timestamp(event_timestamp * 1000
                      - CAST(round(TRY_CAST(json_extract_string(properties, '$.game_time') AS DOUBLE) * 1000000) AS BIGINT)) AS start_ts,
       make_timestamp(event_timestamp * 1000) AS end_ts,
       TRY_CAST(json_extract_string(properties, '$.game_time') AS BIGINT) AS game_seconds,
       r AS final_round,
       TRY_CAST(json_extract_string(properties, '$.score') AS BIGINT) AS score,
       TRY_CAST(json_extract_string(properties, '$.max_combo') AS INTEGER) AS max_combo,
       TRY_CAST(json_extract_string(properties, '$.revice_success_cnt') AS INTEGER) AS revives,
       TRY_CAST(json_extract_string(properties, '$.is_solvable') AS INTEGER) AS is_solvable,
       json_extract_string(properties, '$.ABStatus') AS ab_status, os, country
FROM k WHERE event_name = 'game_end' AND parsed
QUALIFY row_number() OVER (PARTITION BY distinct_id, g, m ORDER BY event_timestamp DESC, uuid DESC) = 1"""

DAILY_ACTIVE_PLAYERS_SQL = """
WITH a AS (SELECT *, CAST(make_timestamp(event_timestamp * 1000) AS DATE) AS day FROM game_events),
b AS (SELECT * FROM a WHERE CAST(dt AS DATE) - day BETWEEN -2 AND 15)
SELECT day, os, country, count(DISTINCT distinct_id) AS players, count(DISTINCT uuid) AS events
FROM b GROUP BY ALL"""

CREATIVE_SCAN_JOIN_SQL = """
SELECT s.event_id AS submission_id, c.event_id AS scan_id, s.project_id, s.dt, s.hour, s.crid,
       c.scan_timestamp AS scan_ts, c.creative_url,
       CASE WHEN json_valid(c.resp) THEN json_extract_string(c.resp, '$.status') END AS scan_status
FROM creative_submissions s
LEFT JOIN creative_scans c ON c.project_id = s.project_id AND c.dt = s.dt AND c.hour = s.hour"""

BIDDER_DAILY_REPORT_SQL = f"""
WITH f AS ({HOURLY_AD_FUNNEL_SQL}),
d AS (SELECT dt, dsp_id, sum(requests) AS requests, sum(fills) AS fills, sum(wins) AS wins,
             sum(impressions) AS impressions, sum(clicks) AS clicks, CAST(sum(revenue) AS DECIMAL(18,9)) AS revenue
      FROM f GROUP BY ALL)
SELECT *, round(fills / nullif(requests, 0), 6) AS fill_rate, round(wins / nullif(fills, 0), 6) AS win_rate,
       round(clicks / nullif(impressions, 0), 6) AS ctr
FROM d"""

PLAYER_GAME_HISTORY_SQL = f"""
WITH g AS ({GAME_DETAIL_SQL})
SELECT player_id, count(*) AS games, CAST(sum(coalesce(game_seconds, 0)) AS BIGINT) AS play_seconds,
       max(score) AS best_score, min(CAST(end_ts AS DATE)) AS first_day, max(CAST(end_ts AS DATE)) AS last_day,
       count(*) FILTER (WHERE os = 'ios') AS ios_games
FROM g GROUP BY ALL"""

REVIVE_ROUNDS_SQL = _EVENTS + """, colors AS (
  SELECT *, CASE WHEN parsed THEN TRY_CAST(json_extract(properties, '$.color_list') AS VARCHAR[]) END AS cl FROM k
), rv AS (
  SELECT *, CASE WHEN m = 0 AND r <> -1 THEN r - 1 ELSE r END AS ar FROM colors
  WHERE event_name IN ('game_revive_ui_show', 'game_popup_revive_click', 'game_revive')
), ends AS (
  SELECT distinct_id, g, m, cl AS end_colors FROM colors WHERE event_name = 'usr_data_game_end'
  QUALIFY row_number() OVER (PARTITION BY distinct_id, g, m ORDER BY event_timestamp DESC, uuid DESC) = 1
), c AS (
  SELECT distinct_id, g, m, ar,
         count(*) FILTER (WHERE event_name = 'game_revive_ui_show') AS offers,
         count(*) FILTER (WHERE event_name = 'game_popup_revive_click') AS clicks,
         count(*) FILTER (WHERE event_name = 'game_revive') AS revives,
         arg_max_null(cl, (event_timestamp, uuid)) FILTER (WHERE event_name = 'game_revive_ui_show') AS offer_colors
  FROM rv GROUP BY ALL)
SELECT c.distinct_id AS player_id, c.g AS game_id, c.m AS game_mode, c.ar AS round_id, offers, clicks, revives,
       offer_colors, e.end_colors
FROM c LEFT JOIN ends e ON e.distinct_id = c.distinct_id AND e.g IS NOT DISTINCT FROM c.g AND e.m IS NOT DISTINCT FROM c.m"""

MOVE_CLEAR_SCORE_SQL = _EVENTS + """, mv AS (
  SELECT uuid, json_extract(properties, '$.clean') AS clean, json_extract(properties, '$.matrix')::VARCHAR AS board,
         coalesce(TRY_CAST(json_extract_string(properties, '$.combo_cnt') AS INTEGER), -1) AS kk,
         TRY_CAST(json_extract_string(properties, '$.block_id') AS INTEGER) AS piece
  FROM k WHERE event_name = 'game_touchend_block_done' AND parsed
), f AS (
  SELECT mv.*, coalesce(CASE WHEN json_type(clean) = 'ARRAY' THEN json_array_length(clean) END, 0) AS n,
         coalesce(regexp_full_match(board, '\\s*\\[(\\s*\\[\\s*-?\\d+(\\.\\d+)?([eE][+-]?\\d+)?\\s*(,\\s*-?\\d+(\\.\\d+)?([eE][+-]?\\d+)?\\s*){7}\\]\\s*,){7}\\s*\\[\\s*-?\\d+(\\.\\d+)?([eE][+-]?\\d+)?\\s*(,\\s*-?\\d+(\\.\\d+)?([eE][+-]?\\d+)?\\s*){7}\\]\\s*\\]\\s*')
                  AND list_max(flatten(TRY_CAST(board AS DOUBLE[][]))) < 0, false) AS board_empty,
         length(p.shape) - length(replace(p.shape, '#', '')) AS s
  FROM mv LEFT JOIN pieces p ON p.piece_id = mv.piece
)
SELECT uuid, CAST(n AS INTEGER) AS lines, n > 0 AS is_clear, board_empty,
       CAST(CASE WHEN board_empty THEN 300 WHEN n = 0 THEN s WHEN kk <> -1 AND n = 1 THEN 10 * (kk + 2) + s
                 WHEN kk <> -1 AND n > 1 THEN 10 * (kk + 2) * n * (n - 1) + s ELSE 10 * n + s END AS INTEGER) AS rule_score
FROM f"""

DOMINANT_STRATEGY_SQL = _EVENTS + """, mv AS (
  SELECT uuid, CASE WHEN parsed AND json_type(json_extract(properties, '$.rec_strategy_fact')) = 'ARRAY'
                    THEN json_extract_string(properties, '$.rec_strategy_fact[*]') END AS a
  FROM k WHERE event_name = 'game_touchend_block_done'
), pos AS (
  SELECT uuid, a, generate_subscripts(a, 1) AS i FROM mv WHERE len(a) > 0
), counted AS (
  SELECT uuid, i, a[i] AS v, count(*) OVER (PARTITION BY uuid, a[i]) AS c FROM pos
), best AS (
  SELECT uuid, v FROM counted QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY c DESC, i) = 1
)
SELECT mv.uuid, best.v AS dominant_strategy FROM mv LEFT JOIN best USING (uuid)"""

_SEQUENCE = _EVENTS + """, seq AS (
  SELECT uuid, event_name, distinct_id, g, m, r, event_timestamp,
         event_name = 'game_touchend_block_done' AS is_move,
         CASE WHEN event_name = 'game_touchend_block_done' AND parsed THEN json_extract(properties, '$.clean') END AS clean,
         CASE WHEN event_name = 'game_touchend_block_done' AND parsed
              THEN coalesce(TRY_CAST(json_extract_string(properties, '$.combo_cnt') AS INTEGER), -1) ELSE -1 END AS kk,
         CASE WHEN parsed THEN json_extract(properties, '$.matrix')::VARCHAR END AS board,
         CASE WHEN parsed THEN TRY_CAST(json_extract_string(properties, '$.block_id') AS INTEGER) END AS piece
  FROM k WHERE event_name IN ('game_touchend_block_done', 'usr_data_game_start')
), lined AS (
  SELECT *, coalesce(CASE WHEN json_type(clean) = 'ARRAY' THEN json_array_length(clean) END, 0) AS n FROM seq
), ctx AS (
  SELECT *, is_move AND n > 0 AS c0,
    lag(event_timestamp) OVER w AS prev,
    coalesce(lag(is_move AND n > 0, 1) OVER w, false) AS c_1, coalesce(lag(is_move AND n > 0, 2) OVER w, false) AS c_2,
    coalesce(lag(is_move AND n > 0, 3) OVER w, false) AS c_3, coalesce(lag(is_move AND n > 0, 4) OVER w, false) AS c_4,
    coalesce(lag(is_move AND n > 0, 5) OVER w, false) AS c_5,
    coalesce(lead(is_move AND n > 0, 1) OVER w, false) AS c1, coalesce(lead(is_move AND n > 0, 2) OVER w, false) AS c2,
    coalesce(lead(is_move AND n > 0, 3) OVER w, false) AS c3,
    coalesce(lag(kk, 1) OVER w, -1) AS k_1, coalesce(lag(kk, 2) OVER w, -1) AS k_2
  FROM lined WINDOW w AS (PARTITION BY distinct_id, g, m ORDER BY event_timestamp, uuid)
)"""

MOVE_COMBO_STATE_SQL = _SEQUENCE + """
SELECT uuid, CASE WHEN c0 THEN c_3 OR c_2 OR c_1 OR (kk = -1 AND (c1 OR c2 OR c3))
  ELSE (c_1 AND c_2) OR (c_1 AND k_1 = -1 AND (c1 OR c2)) OR (c_1 AND k_1 > -1 AND (c_3 OR c_4))
       OR (c_2 AND k_2 = -1 AND c1) OR (c_2 AND k_2 > -1 AND (c_5 OR c_4 OR c_3)) END AS combo_state
FROM ctx WHERE is_move"""

_VALID_MOVES = _SEQUENCE + """, valid AS (
  SELECT ctx.*, coalesce(regexp_full_match(board, '\\s*\\[(\\s*\\[\\s*-?\\d+(\\.\\d+)?([eE][+-]?\\d+)?\\s*(,\\s*-?\\d+(\\.\\d+)?([eE][+-]?\\d+)?\\s*){7}\\]\\s*,){7}\\s*\\[\\s*-?\\d+(\\.\\d+)?([eE][+-]?\\d+)?\\s*(,\\s*-?\\d+(\\.\\d+)?([eE][+-]?\\d+)?\\s*){7}\\]\\s*\\]\\s*')
                  AND list_max(flatten(TRY_CAST(board AS DOUBLE[][]))) < 0, false) AS board_empty,
         length(p.shape) - length(replace(p.shape, '#', '')) AS s,
         CASE WHEN u.parsed THEN TRY_CAST(json_extract_string(u.properties, '$.last_click_time') AS BIGINT) END AS click
  FROM ctx LEFT JOIN pieces p ON p.piece_id = ctx.piece JOIN k u USING (uuid)
  WHERE ctx.is_move AND ctx.event_timestamp > ctx.prev
), scored AS (
  SELECT *, CASE WHEN board_empty THEN 300 WHEN n = 0 THEN s WHEN kk <> -1 AND n = 1 THEN 10 * (kk + 2) + s
                 WHEN kk <> -1 AND n > 1 THEN 10 * (kk + 2) * n * (n - 1) + s ELSE 10 * n + s END AS rule_score,
         (event_timestamp - prev) / 1000.0 - (event_timestamp - click) / 1000.0 AS think_s
  FROM valid
)
"""

ROUND_TOTALS_SQL = _VALID_MOVES + """
SELECT distinct_id AS player_id, g AS game_id, m AS game_mode, r AS round_id, count(*) AS moves,
       count(*) FILTER (WHERE n > 0) AS clears, sum(n) AS lines, sum(rule_score) AS rule_score, sum(think_s) AS think_s,
       count(*) FILTER (WHERE board_empty) AS empty_boards, avg(n) AS mean_lines,
       make_timestamp(min(prev) * 1000) AS round_start, make_timestamp(max(event_timestamp) * 1000) AS round_end,
       make_timestamp(min(event_timestamp) * 1000) AS first_move_ts, CAST(max(n) AS INTEGER) AS max_lines_in_move
FROM scored GROUP BY ALL"""

GAME_AD_REVENUE_SQL = _EVENTS + """, ads AS (
  SELECT *, lower(trim(CASE WHEN parsed THEN json_extract_string(properties, '$.adFormat') END)) AS fmt,
         coalesce(TRY_CAST(CASE WHEN parsed THEN json_extract_string(properties, '$.revenue') END AS DOUBLE), 0) AS rev,
         TRY_CAST(CASE WHEN parsed THEN json_extract_string(properties, '$.adType') END AS INTEGER) AS ad_type,
         event_name IN ('med_revenue_a', 'med_revenue_b', 'med_revenue_c', 'med_revenue_d') AS med
  FROM k WHERE g IS NOT NULL AND event_name IN ('med_revenue_a', 'med_revenue_b', 'med_revenue_c', 'med_revenue_d',
                                               'banner_revenue', 'usr_data_ad_show')
)
SELECT distinct_id AS player_id, g AS game_id, m AS game_mode,
       count(*) FILTER (WHERE med AND fmt = 'inter') AS inter_views,
       count(*) FILTER (WHERE med AND fmt = 'rewarded') AS rewarded_views,
       count(*) FILTER (WHERE event_name = 'banner_revenue') AS banner_views,
       sum(CASE WHEN med AND fmt = 'inter' THEN rev ELSE 0 END) AS inter_revenue,
       sum(CASE WHEN med AND fmt = 'rewarded' THEN rev ELSE 0 END) AS rewarded_revenue,
       sum(CASE WHEN event_name = 'banner_revenue' THEN rev ELSE 0 END) AS banner_revenue,
       count(*) FILTER (WHERE event_name = 'usr_data_ad_show' AND ad_type >= 400 AND ad_type < 500) AS inter_requests,
       count(*) FILTER (WHERE event_name = 'usr_data_ad_show' AND ad_type >= 500) AS rewarded_requests
FROM ads GROUP BY ALL"""

GAME_LIFECYCLE_SQL = _EVENTS + """, life AS (
  SELECT * FROM k WHERE event_name IN ('usr_data_game_end', 'game_revive', 'game_popup_revive_click', 'usr_data_game_start')
)
SELECT distinct_id AS player_id, g AS game_id, m AS game_mode,
       arg_max_null(CASE WHEN parsed THEN TRY_CAST(json_extract_string(properties, '$.RealTime') AS BIGINT) END,
               (event_timestamp, uuid)) FILTER (WHERE event_name = 'usr_data_game_end') AS real_time,
       arg_max_null(CASE WHEN parsed THEN TRY_CAST(json_extract_string(properties, '$.weight') AS DOUBLE) END,
               (event_timestamp, uuid)) FILTER (WHERE event_name = 'usr_data_game_end') AS end_weight,
       coalesce(list_sort(list_distinct(list(r) FILTER (WHERE event_name = 'game_revive' AND r IS NOT NULL))), []) AS revive_rounds,
       count(*) FILTER (WHERE event_name = 'game_popup_revive_click') AS revive_clicks,
       arg_max_null(CASE WHEN parsed THEN json_extract(properties, '$.matrix')::VARCHAR END,
               (event_timestamp, uuid)) FILTER (WHERE event_name = 'usr_data_game_start') AS opening_board
FROM life GROUP BY ALL"""

_FIRST_COPY = "ORDER BY dt, hour, event_timestamp, properties NULLS LAST, event_name NULLS LAST, distinct_id NULLS LAST"

DEDUP_GAME_EVENTS_SQL = f"""
SELECT uuid, distinct_id, event_name, properties, event_timestamp, dt, hour FROM game_events
QUALIFY row_number() OVER (PARTITION BY uuid {_FIRST_COPY}) = 1"""

UNIFY_PLATFORMS_SQL = _EVENTS + """
SELECT uuid, lower(os) AS platform, distinct_id AS player_id, event_name, g AS game_id, m AS game_mode, r AS round_id,
       make_timestamp(event_timestamp * 1000) AS event_ts, dt, hour
FROM k"""

ACCEPT_EVENT_DATES_SQL = """
SELECT uuid, dt, hour, CAST(CAST(dt AS DATE) - CAST(make_timestamp(event_timestamp * 1000) AS DATE) AS INTEGER) AS lag_days,
       coalesce(CAST(dt AS DATE) - CAST(make_timestamp(event_timestamp * 1000) AS DATE) BETWEEN -2 AND 15, false) AS accepted
FROM game_events"""

PIECE_ATTRIBUTES_SQL = _EVENTS + """, mv AS (
  SELECT uuid, CASE WHEN parsed THEN TRY_CAST(json_extract_string(properties, '$.block_id') AS INTEGER) END AS piece_id
  FROM k WHERE event_name = 'game_touchend_block_done'
), cells AS (
  SELECT piece_id, r AS dr, c AS dc
  FROM (SELECT piece_id, unnest(string_split(shape, '/')) AS line, generate_subscripts(string_split(shape, '/'), 1) AS r
        FROM pieces) t, LATERAL (SELECT unnest(range(length(t.line))) AS c) u
  WHERE substr(t.line, u.c + 1, 1) = '#'
), adj AS (
  SELECT a.piece_id, count(*) AS pairs FROM cells a JOIN cells b ON b.piece_id = a.piece_id
    AND ((b.dr = a.dr AND b.dc = a.dc + 1) OR (b.dr = a.dr + 1 AND b.dc = a.dc))
  GROUP BY a.piece_id
), dims AS (
  SELECT c.piece_id, count(*) AS cells, 4 * count(*) - 2 * coalesce(any_value(adj.pairs), 0) AS perimeter
  FROM cells c LEFT JOIN adj USING (piece_id) GROUP BY c.piece_id
)
SELECT mv.uuid, mv.piece_id, CAST(d.cells AS INTEGER) AS cells, CAST(d.perimeter AS INTEGER) AS perimeter
FROM mv LEFT JOIN dims d ON d.piece_id = mv.piece_id"""

ROUND_SLOT_ORDER_SQL = _EVENTS + """, mv AS (
  SELECT distinct_id, g, m, r, uuid, event_timestamp,
         CASE WHEN parsed THEN TRY_CAST(json_extract_string(properties, '$.index_id') AS INTEGER) END AS slot,
         row_number() OVER (PARTITION BY distinct_id, g, m, r ORDER BY event_timestamp, uuid) AS move_no
  FROM k WHERE event_name = 'game_touchend_block_done'
), seq AS (
  SELECT uuid, lag(event_timestamp) OVER (PARTITION BY distinct_id, g, m ORDER BY event_timestamp, uuid) AS prev, event_name
  FROM k WHERE event_name IN ('game_touchend_block_done', 'usr_data_game_start')
)
SELECT distinct_id AS player_id, g AS game_id, m AS game_mode, r AS round_id,
       coalesce(string_agg(CAST(slot AS VARCHAR), '' ORDER BY move_no), '') AS slot_order
FROM mv JOIN seq USING (uuid) WHERE mv.event_timestamp > seq.prev GROUP BY ALL"""

GAME_ACCUMULATORS_SQL = _VALID_MOVES + """, acc AS (
  SELECT *, CASE WHEN board_empty THEN 300 WHEN n = 0 THEN s WHEN kk <> -1 AND n = 1 THEN 10 * (kk + 2) + s
                 WHEN kk <> -1 AND n > 1 THEN 10 * (kk + 2) * n * (n - 1) + s ELSE 10 * n + s END AS rule_score,
         (event_timestamp - prev) / 1000.0 AS secs
  FROM valid
)
SELECT uuid,
  count(*) FILTER (WHERE n > 0) OVER g AS game_clears, sum(n) OVER g AS game_lines,
  sum(secs) OVER g AS game_seconds, sum(coalesce(rule_score, 0)) OVER g AS game_score,
  count(*) FILTER (WHERE n > 0) OVER run AS run_clears, sum(n) OVER run AS run_lines,
  sum(secs) OVER run AS run_seconds, sum(coalesce(rule_score, 0)) OVER run AS run_score,
  sum(coalesce(rule_score, 0)) OVER run - coalesce(rule_score, 0) AS score_before
FROM acc
WINDOW g AS (PARTITION BY distinct_id, g, m),
       run AS (PARTITION BY distinct_id, g, m ORDER BY event_timestamp, uuid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

_COMBO = """CASE WHEN c0 THEN c_3 OR c_2 OR c_1 OR (kk = -1 AND (c1 OR c2 OR c3))
  ELSE (c_1 AND c_2) OR (c_1 AND k_1 = -1 AND (c1 OR c2)) OR (c_1 AND k_1 > -1 AND (c_3 OR c_4))
       OR (c_2 AND k_2 = -1 AND c1) OR (c_2 AND k_2 > -1 AND (c_5 OR c_4 OR c_3)) END"""

_ROUND_COUNTS = _VALID_MOVES + f""", cm AS (
  SELECT *, {_COMBO} AS combo_state FROM valid
), rc AS (
  SELECT distinct_id, g, m, r, count(*) AS moves, count(*) FILTER (WHERE n > 0) AS clears, sum(n) AS lines,
         count(*) FILTER (WHERE combo_state) AS combo_moves,
         count(*) FILTER (WHERE combo_state AND n > 0) AS clear_combo_moves,
         count(*) FILTER (WHERE n > 0 AND kk = 1) AS streaks, count(*) FILTER (WHERE n > 1) AS multi,
         count(*) FILTER (WHERE kk = 5) AS m5, count(*) FILTER (WHERE kk = 10) AS m10, count(*) FILTER (WHERE kk = 15) AS m15
  FROM cm GROUP BY ALL
)"""


def _ratios(prefix: str = "") -> str:
    def r(a, b):
        return f"round(CAST({prefix}{a} AS DOUBLE) / nullif({prefix}{b}, 0), 4)"
    return (f"{r('clear_combo_moves', 'combo_moves')} AS r_clear_combo, {r('combo_moves', 'moves')} AS r_density, "
            f"{r('combo_moves', 'streaks')} AS r_streak_len, {r('clears', 'moves')} AS r_clear, "
            f"{r('multi', 'moves')} AS r_multi")


ROUND_COMBO_METRICS_SQL = _ROUND_COUNTS + f"""
SELECT distinct_id AS player_id, g AS game_id, m AS game_mode, r AS round_id, combo_moves, clear_combo_moves, streaks,
       {_ratios()}, m5, m10, m15
FROM rc"""

GAME_TOTALS_SQL = _ROUND_COUNTS + f""", gt AS (
  SELECT distinct_id, g, m, count(*) AS rounds, sum(moves) AS moves, sum(lines) AS lines, sum(clears) AS clears,
         sum(combo_moves) AS combo_moves, sum(clear_combo_moves) AS clear_combo_moves, sum(streaks) AS streaks,
         sum(multi) AS multi
  FROM rc GROUP BY ALL
)
SELECT distinct_id AS player_id, g AS game_id, m AS game_mode, rounds, moves, lines, clears, combo_moves, streaks,
       {_ratios()}
FROM gt"""

GAME_SLOT_ORDERS_SQL = f"""
WITH so AS ({ROUND_SLOT_ORDER_SQL})
SELECT player_id, game_id, game_mode,
       count(*) FILTER (WHERE slot_order = '012') AS o012, count(*) FILTER (WHERE slot_order = '021') AS o021,
       count(*) FILTER (WHERE slot_order = '102') AS o102, count(*) FILTER (WHERE slot_order = '120') AS o120,
       count(*) FILTER (WHERE slot_order = '201') AS o201, count(*) FILTER (WHERE slot_order = '210') AS o210
FROM so GROUP BY ALL"""

_OPENING = _EVENTS + """, sq AS (
  SELECT uuid, distinct_id, g, m, r, event_name, event_timestamp, parsed, properties,
         lag(event_timestamp) OVER w AS prev,
         lag(CASE WHEN parsed THEN json_extract(properties, '$.matrix')::VARCHAR END) OVER w AS board_before
  FROM k WHERE event_name IN ('game_touchend_block_done', 'usr_data_game_start')
  WINDOW w AS (PARTITION BY distinct_id, g, m ORDER BY event_timestamp, uuid)
), mv AS (
  SELECT *, row_number() OVER (PARTITION BY distinct_id, g, m, r ORDER BY event_timestamp, uuid) AS move_no,
         coalesce(event_timestamp > prev, false) AS valid,
         CASE WHEN parsed THEN json_extract(properties, '$.block_list')::VARCHAR END AS tray_text,
         CASE WHEN parsed THEN TRY_CAST(json_extract_string(properties, '$.block_id') AS INTEGER) END AS piece,
         CASE WHEN parsed AND json_type(json_extract(properties, '$.rec_strategy')) = 'ARRAY'
              THEN json_extract_string(properties, '$.rec_strategy[*]') END AS planned,
         CASE WHEN parsed AND json_type(json_extract(properties, '$.rec_strategy_fact')) = 'ARRAY'
              THEN json_extract_string(properties, '$.rec_strategy_fact[*]') END AS actual
  FROM sq WHERE event_name = 'game_touchend_block_done'
), tr AS (
  SELECT *, CASE WHEN regexp_full_match(tray_text, '\\s*\\[\\s*(-?\\d+\\s*(,\\s*-?\\d+\\s*)*)?\\]\\s*')
                 THEN CAST(tray_text AS INTEGER[]) END AS tray FROM mv
), rounds AS (
  SELECT distinct_id, g, m, r FROM mv WHERE valid GROUP BY ALL
), opening AS (
  SELECT rounds.distinct_id, rounds.g, rounds.m, rounds.r, t.board_before, t.planned, t.actual,
         CASE WHEN t.tray IS NULL THEN NULL WHEN list_position(t.tray, -1) IS NULL THEN t.tray
              ELSE list_transform(t.tray, lambda x, i: CASE WHEN i = list_position(t.tray, -1) THEN t.piece ELSE x END) END
           AS opening_tray
  FROM rounds LEFT JOIN tr t ON t.distinct_id = rounds.distinct_id AND t.g IS NOT DISTINCT FROM rounds.g
    AND t.m IS NOT DISTINCT FROM rounds.m AND t.r IS NOT DISTINCT FROM rounds.r AND t.move_no = 1 AND t.valid
)"""

ROUND_OPENING_SQL = _OPENING + """
SELECT distinct_id AS player_id, g AS game_id, m AS game_mode, r AS round_id, board_before, planned, actual, opening_tray
FROM opening"""

GAME_FINAL_STATE_SQL = _OPENING + """
SELECT distinct_id AS player_id, g AS game_id, m AS game_mode, max(r) AS last_round,
       arg_max_null(opening_tray, r) AS final_tray, arg_max_null(actual, r) AS final_actual,
       coalesce(list_sort(list_distinct(list(r) FILTER (WHERE actual = ['hard_puzzle', 'hard_puzzle', 'hard_puzzle']
                                                      AND r IS NOT NULL))), []) AS hard_rounds
FROM opening GROUP BY ALL"""

GAME_DEATH_REASON_SQL = f"""
WITH d AS ({GAME_DETAIL_SQL}), f AS ({GAME_FINAL_STATE_SQL})
SELECT d.player_id, d.game_id, d.game_mode,
       CASE WHEN coalesce(f.final_actual = ['hard_puzzle', 'hard_puzzle', 'hard_puzzle'], false) THEN 1
            WHEN coalesce(d.is_solvable = 1, false) THEN 2 ELSE -1 END AS death_reason
FROM d LEFT JOIN f ON f.player_id = d.player_id AND f.game_id IS NOT DISTINCT FROM d.game_id
                  AND f.game_mode IS NOT DISTINCT FROM d.game_mode"""

ROUND_PLAYER_LABELS_SQL = _VALID_MOVES + """, rd AS (
  SELECT distinct_id, g, m, r, strftime(CAST(make_timestamp(min(event_timestamp) * 1000) AS DATE), '%Y-%m-%d') AS day
  FROM valid GROUP BY ALL
), a AS (SELECT DISTINCT distinct_id, dt, game_way_type, nowwayarr FROM player_arms WHERE hour = '23'),
f AS (SELECT DISTINCT distinct_id, dt, is_sdk_sample FROM player_flags WHERE hour = '23')
SELECT rd.distinct_id AS player_id, rd.g AS game_id, rd.m AS game_mode, rd.r AS round_id, a.game_way_type,
       a.nowwayarr AS arms, CASE WHEN len(a.nowwayarr) > 0 THEN a.nowwayarr[len(a.nowwayarr)] END AS latest_arm,
       f.is_sdk_sample
FROM rd LEFT JOIN a ON a.distinct_id = rd.distinct_id AND a.dt = rd.day
        LEFT JOIN f ON f.distinct_id = rd.distinct_id AND f.dt = rd.day"""

ROUND_MOVE_LISTS_SQL = _VALID_MOVES + """, numbered AS (
  SELECT uuid, row_number() OVER (PARTITION BY distinct_id, g, m, r ORDER BY event_timestamp, uuid) AS move_no
  FROM k WHERE event_name = 'game_touchend_block_done'
), lv AS (
  SELECT v.*, nb.move_no,
         CASE WHEN v.parsed THEN TRY_CAST(json_extract_string(v.properties, '$.index_id') AS INTEGER) END AS slot,
         CASE WHEN v.parsed THEN TRY_CAST(json_extract_string(v.properties, '$.block_down_color') AS INTEGER) END AS color,
         CASE WHEN v.parsed THEN TRY_CAST(json_extract_string(v.properties, '$.weight') AS DOUBLE) END AS weight,
         CASE WHEN v.parsed AND json_type(json_extract(v.properties, '$.position')) = 'ARRAY'
              THEN array_to_string(json_extract_string(v.properties, '$.position[*]'), ',') END AS position
  FROM (SELECT valid.*, u.parsed, u.properties FROM valid JOIN (SELECT uuid, parsed, properties FROM k) u USING (uuid)) v
  JOIN numbered nb USING (uuid)
)
SELECT distinct_id AS player_id, g AS game_id, m AS game_mode, r AS round_id,
       list(color ORDER BY slot NULLS FIRST, move_no) AS colors, list(weight ORDER BY slot NULLS FIRST, move_no) AS weights,
       list(s ORDER BY slot NULLS FIRST, move_no) AS cells, list(move_no ORDER BY slot NULLS FIRST, move_no) AS move_nos,
       list(position ORDER BY slot NULLS FIRST, move_no) AS positions, arg_max_null(weight, move_no) AS last_weight
FROM lv GROUP BY ALL"""

GAME_TIMELINE_SQL = _VALID_MOVES + """, numbered AS (
  SELECT uuid, row_number() OVER (PARTITION BY distinct_id, g, m, r ORDER BY event_timestamp, uuid) AS move_no
  FROM k WHERE event_name = 'game_touchend_block_done'
), rr AS (
  SELECT distinct_id, g, m, r, make_timestamp(min(prev) * 1000) AS round_start,
         make_timestamp(max(event_timestamp) * 1000) AS round_end, count(*) AS moves, sum(n) AS lines,
         sum(rule_score) AS rule_score,
         coalesce(string_agg(CAST(CASE WHEN u.parsed THEN TRY_CAST(json_extract_string(u.properties, '$.index_id') AS INTEGER) END
                                  AS VARCHAR), '' ORDER BY nb.move_no), '') AS slot_order
  FROM scored JOIN (SELECT uuid, parsed, properties FROM k) u USING (uuid) JOIN numbered nb USING (uuid) GROUP BY ALL
)
SELECT distinct_id AS player_id, g AS game_id, m AS game_mode,
       list({'round_id': coalesce(r, -1), 'round_start': round_start, 'round_end': round_end,
             'moves': coalesce(moves, -1), 'lines': coalesce(lines, -1), 'rule_score': coalesce(rule_score, -1),
             'slot_order': coalesce(slot_order, '')} ORDER BY round_start, r) AS timeline
FROM rr GROUP BY ALL"""


def _same_game(a: str, b: str) -> str:
    return (f"{a}.player_id = {b}.player_id AND {a}.game_id IS NOT DISTINCT FROM {b}.game_id "
            f"AND {a}.game_mode IS NOT DISTINCT FROM {b}.game_mode")


GAME_FACT_SQL = f"""
WITH d AS ({GAME_DETAIL_SQL}),
rt AS (SELECT player_id, game_id, game_mode, count(*) AS rounds, sum(lines) AS lines FROM ({ROUND_TOTALS_SQL}) GROUP BY ALL),
so AS (SELECT player_id, game_id, game_mode, count(*) FILTER (WHERE slot_order = '012') AS o
       FROM ({ROUND_SLOT_ORDER_SQL}) GROUP BY ALL),
fs AS ({GAME_FINAL_STATE_SQL}),
ad AS ({GAME_AD_REVENUE_SQL}),
lc AS ({GAME_LIFECYCLE_SQL}),
arms AS (SELECT DISTINCT distinct_id, dt, nowwayarr FROM player_arms WHERE hour = '23')
SELECT d.player_id, d.game_id, d.game_mode, coalesce(rt.rounds, 0) AS rounds, coalesce(rt.lines, 0) AS lines,
       coalesce(so.o, 0) AS order_012, fs.final_tray,
       coalesce(ad.inter_views, 0) AS inter_views, coalesce(ad.rewarded_views, 0) AS rewarded_views,
       coalesce(ad.inter_revenue, 0) AS inter_revenue, coalesce(ad.rewarded_revenue, 0) AS rewarded_revenue,
       coalesce(ad.banner_revenue, 0) AS banner_revenue, lc.real_time,
       CASE WHEN len(arms.nowwayarr) > 0 THEN arms.nowwayarr[len(arms.nowwayarr)] END AS latest_arm,
       CASE WHEN coalesce(fs.final_actual = ['hard_puzzle', 'hard_puzzle', 'hard_puzzle'], false) THEN 1
            WHEN coalesce(d.is_solvable = 1, false) THEN 2 ELSE -1 END AS death_reason
FROM d
LEFT JOIN rt ON {_same_game('rt', 'd')}
LEFT JOIN so ON {_same_game('so', 'd')}
LEFT JOIN fs ON {_same_game('fs', 'd')}
LEFT JOIN ad ON {_same_game('ad', 'd')}
LEFT JOIN lc ON {_same_game('lc', 'd')}
LEFT JOIN arms ON arms.distinct_id = d.player_id AND arms.dt = strftime(CAST(d.end_ts AS DATE), '%Y-%m-%d')"""

GAME_REVENUE_BY_MODE_SQL = f"""
WITH d AS ({GAME_DETAIL_SQL}), ad AS ({GAME_AD_REVENUE_SQL})
SELECT CAST(d.end_ts AS DATE) AS day, d.game_mode, count(*) AS games,
       sum(coalesce(ad.inter_views, 0) + coalesce(ad.rewarded_views, 0) + coalesce(ad.banner_views, 0)) AS views,
       sum(coalesce(ad.inter_revenue, 0) + coalesce(ad.rewarded_revenue, 0) + coalesce(ad.banner_revenue, 0)) AS revenue,
       sum(coalesce(ad.inter_revenue, 0) + coalesce(ad.rewarded_revenue, 0) + coalesce(ad.banner_revenue, 0)) / count(*)
         AS revenue_per_game
FROM d LEFT JOIN ad ON {_same_game('ad', 'd')} GROUP BY ALL"""

EXPERIMENT_ARM_OUTCOMES_SQL = f"""
WITH f AS ({GAME_FACT_SQL}), d AS ({GAME_DETAIL_SQL})
SELECT CAST(d.end_ts AS DATE) AS day, f.latest_arm AS arm, f.game_mode, count(*) AS games,
       count(DISTINCT f.player_id) AS players, avg(d.score) AS mean_score, avg(f.rounds) AS mean_rounds,
       round(avg(CASE WHEN coalesce(d.revives, 0) > 0 THEN 1.0 ELSE 0.0 END), 6) AS revive_share
FROM f JOIN d ON {_same_game('d', 'f')} GROUP BY ALL"""

LEVEL_PROGRESS_REPORT_SQL = _EVENTS + f""", ends AS (
  SELECT distinct_id AS player_id, g AS game_id, m AS game_mode,
         TRY_CAST(json_extract_string(properties, '$.travel_id') AS INTEGER) AS season,
         TRY_CAST(json_extract_string(properties, '$.travel_lv') AS INTEGER) AS level
  FROM k WHERE event_name = 'game_end' AND parsed
  QUALIFY row_number() OVER (PARTITION BY distinct_id, g, m ORDER BY event_timestamp DESC, uuid DESC) = 1
), f AS ({GAME_FACT_SQL}),
offered AS (SELECT DISTINCT player_id, game_id, game_mode FROM ({REVIVE_ROUNDS_SQL}) WHERE offers > 0)
SELECT e.season, e.level, count(*) AS games, count(DISTINCT f.player_id) AS players, avg(f.rounds) AS mean_rounds,
       round(avg(CASE WHEN o.player_id IS NOT NULL THEN 1.0 ELSE 0.0 END), 6) AS offer_share
FROM f JOIN ends e ON {_same_game('e', 'f')}
LEFT JOIN offered o ON {_same_game('o', 'f')}
WHERE f.game_mode = 2 GROUP BY ALL"""

PARSED_MOVES_SQL = _EVENTS + """, pm AS (
  SELECT *, event_name = 'game_touchend_block_done' AS mv,
         json_extract(properties, '$.block_list')::VARCHAR AS tray_text, json_extract(properties, '$.clean') AS clean
  FROM k WHERE parsed AND event_name IN ('game_touchend_block_done', 'usr_data_game_start')
)
SELECT uuid, distinct_id AS player_id, event_name, g AS game_id, m AS game_mode, r AS round_id, event_timestamp AS event_ms,
       CASE WHEN mv THEN TRY_CAST(json_extract_string(properties, '$.block_id') AS INTEGER) END AS piece_id,
       CASE WHEN mv THEN TRY_CAST(json_extract_string(properties, '$.index_id') AS INTEGER) END AS slot,
       CASE WHEN mv THEN TRY_CAST(json_extract_string(properties, '$.combo_cnt') AS INTEGER) END AS combo_cnt,
       CASE WHEN mv AND json_type(clean) = 'ARRAY' THEN json_extract_string(properties, '$.clean[*]') END AS cleared,
       CASE WHEN mv AND regexp_full_match(tray_text, '\\s*\\[\\s*(-?\\d+\\s*(,\\s*-?\\d+\\s*)*)?\\]\\s*')
            THEN CAST(tray_text AS INTEGER[]) END AS tray,
       json_extract(properties, '$.matrix')::VARCHAR AS board,
       CASE WHEN mv THEN TRY_CAST(json_extract_string(properties, '$.last_click_time') AS BIGINT) END AS last_click_ms
FROM pm"""

TRAY_PROFILE_SQL = _OPENING + """, shapes AS (
  SELECT piece_id, piece_class, difficulty_weight, length(shape) - length(replace(shape, '#', '')) AS cells,
         len(string_split(shape, '/')) AS height, list_max(list_transform(string_split(shape, '/'), lambda x: length(x))) AS width
  FROM pieces
), slots AS (
  SELECT distinct_id, g, m, r, unnest(opening_tray) AS piece_id, generate_subscripts(opening_tray, 1) - 1 AS slot
  FROM opening WHERE opening_tray IS NOT NULL
)
SELECT s.distinct_id AS player_id, s.g AS game_id, s.m AS game_mode, s.r AS round_id, CAST(s.slot AS INTEGER) AS slot,
       s.piece_id, CAST(p.cells AS INTEGER) AS cells, CAST(p.height AS INTEGER) AS height, CAST(p.width AS INTEGER) AS width,
       p.piece_class, p.difficulty_weight
FROM slots s LEFT JOIN shapes p ON p.piece_id = s.piece_id"""

BOARD_MASKS_SQL = _EVENTS + """, b AS (
  SELECT DISTINCT json_extract(properties, '$.matrix')::VARCHAR AS board FROM k
  WHERE parsed AND event_name IN ('game_touchend_block_done', 'usr_data_game_start')
    AND json_extract(properties, '$.matrix') IS NOT NULL AND json_type(json_extract(properties, '$.matrix')) <> 'NULL'
), cells AS (
  SELECT board, CASE WHEN regexp_full_match(board, '\\s*\\[(\\s*\\[\\s*-?\\d+\\s*(,\\s*-?\\d+\\s*){7}\\]\\s*,){7}\\s*\\[\\s*-?\\d+\\s*(,\\s*-?\\d+\\s*){7}\\]\\s*\\]\\s*')
                      THEN flatten(CAST(board AS BIGINT[][])) END AS v
  FROM b
), m AS (
  SELECT board, v,
         list_sum(list_transform(v, lambda x, i: CASE WHEN x >= 0 THEN CAST(1 AS UBIGINT) << (i - 1) ELSE CAST(0 AS UBIGINT) END)) AS u
  FROM cells
)
SELECT board,
       CAST(CASE WHEN v IS NULL THEN NULL WHEN u >= CAST(9223372036854775808 AS UBIGINT)
                 THEN CAST(u AS HUGEINT) - CAST(18446744073709551616 AS HUGEINT) ELSE CAST(u AS HUGEINT) END AS BIGINT) AS mask,
       CASE WHEN v IS NOT NULL THEN CAST(64 - len(list_filter(v, lambda x: x >= 0)) AS INTEGER) END AS empty_cells
FROM m"""

# Board features restated cell by cell: f[i] says cell i (row-major, 1-based)
# is filled; every count below walks rows, columns or windows of the grid.
_BOARD_CELLS = BOARD_MASKS_SQL[:BOARD_MASKS_SQL.index("\nSELECT board,\n       CAST(CASE")] + """, fl AS (
  SELECT board, CASE WHEN v IS NOT NULL THEN list_transform(v, lambda x: x >= 0) END AS f FROM m
)"""


def _cell(r: str, c: str) -> str:
    return f"f[8 * ({r}) + ({c}) + 1]"


def _empty_all(cells) -> str:
    return " AND ".join(f"NOT {_cell(r, c)}" for r, c in cells)


_LINES = f"""
  list_sum(list_transform(range(8), lambda r: list_sum(list_transform(range(8), lambda c: CAST({_cell('r', 'c')} AS INTEGER)))
    * list_sum(list_transform(range(7), lambda c: CAST({_cell('r', 'c')} <> {_cell('r', 'c + 1')} AS INTEGER)))))
  + list_sum(list_transform(range(8), lambda c: list_sum(list_transform(range(8), lambda r: CAST({_cell('r', 'c')} AS INTEGER)))
    * list_sum(list_transform(range(7), lambda r: CAST({_cell('r', 'c')} <> {_cell('r + 1', 'c')} AS INTEGER)))))"""

BOARD_COMPLEXITY_SQL = _BOARD_CELLS + f""", parts AS (
  SELECT board, f,
    CAST(({_LINES}) AS DOUBLE) AS b,
    len(list_filter(range(36), lambda k: {_empty_all([(f'k // 6 + {i}', f'k % 6 + {j}') for i in range(3) for j in range(3)])})) AS g,
    len(list_filter(range(32), lambda k: {_empty_all([('k // 4', f'k % 4 + {j}') for j in range(5)])})) AS h,
    len(list_filter(range(32), lambda k: {_empty_all([(f'k // 8 + {i}', 'k % 8') for i in range(5)])})) AS v,
    64 - len(list_filter(f, lambda x: x)) AS e
  FROM fl
)
SELECT board,
  CASE WHEN f IS NOT NULL THEN CAST(floor(b - CASE WHEN g >= 3 THEN g + 20.0 ELSE 2.0 * g + h / 3.0 + v / 3.0 + 16.0 END
    + CASE WHEN e >= 32 THEN -((e - 32) * (e - 32)) / 5.0 WHEN g > 0 THEN ((e - 32) * (e - 32)) / 5.0
           ELSE ((e - 32) * (e - 32)) / 2.0 END + 246.0) AS INTEGER) END AS complexity
FROM parts"""


def _window_count(expr: str) -> str:
    return f"CAST(len(list_filter(range(49), lambda k: {expr})) AS INTEGER)"


_TL, _TR = _cell("k // 7", "k % 7"), _cell("k // 7", "k % 7 + 1")
_BL, _BR = _cell("k // 7 + 1", "k % 7"), _cell("k // 7 + 1", "k % 7 + 1")
_N = f"(CAST({_TL} AS INTEGER) + CAST({_TR} AS INTEGER) + CAST({_BL} AS INTEGER) + CAST({_BR} AS INTEGER))"

BOARD_CORNERS_SQL = _BOARD_CELLS + f"""
SELECT board,
  CASE WHEN f IS NOT NULL THEN {_window_count(f"({_N} = 1 AND {_TL}) OR ({_N} = 2 AND {_TL} AND {_BR})")} END AS convex_1,
  CASE WHEN f IS NOT NULL THEN {_window_count(f"({_N} = 1 AND {_TR}) OR ({_N} = 2 AND {_TR} AND {_BL})")} END AS convex_2,
  CASE WHEN f IS NOT NULL THEN {_window_count(f"({_N} = 1 AND {_BR}) OR ({_N} = 2 AND {_TL} AND {_BR})")} END AS convex_3,
  CASE WHEN f IS NOT NULL THEN {_window_count(f"({_N} = 1 AND {_BL}) OR ({_N} = 2 AND {_TR} AND {_BL})")} END AS convex_4,
  CASE WHEN f IS NOT NULL THEN {_window_count(f"{_N} = 3")} END AS concave
FROM fl"""


def _units(side: str) -> str:
    """Boundary units of one side of each cell as a 64-entry list (row-major)."""
    r, c = "(i // 8)", "(i % 8)"
    here = _cell(r, c)
    other = {"top": (f"{r} = 0", _cell(f"{r} - 1", c)), "bottom": (f"{r} = 7", _cell(f"{r} + 1", c)),
             "left": (f"{c} = 0", _cell(r, f"{c} - 1")), "right": (f"{c} = 7", _cell(r, f"{c} + 1"))}[side]
    return f"list_transform(range(64), lambda i: {here} AND ({other[0]} OR NOT {other[1]}))"


def _run_terms(units: str, along_rows: bool):
    # A unit is in a run of length >= 2 when a neighbour along the line is a unit too.
    if along_rows:
        prev_ok, next_ok, prev_i, next_i = "i % 8 > 0", "i % 8 < 7", "i - 1", "i + 1"
    else:
        prev_ok, next_ok, prev_i, next_i = "i >= 8", "i < 56", "i - 8", "i + 8"
    u = lambda j: f"u[({j}) + 1]"
    starts = f"len(list_filter(range(64), lambda i: {u('i')} AND NOT ({prev_ok} AND {u(prev_i)}) AND {next_ok} AND {u(next_i)}))"
    length = f"len(list_filter(range(64), lambda i: {u('i')} AND (({prev_ok} AND {u(prev_i)}) OR ({next_ok} AND {u(next_i)}))))"
    return starts, length


BOARD_EDGES_SQL = _BOARD_CELLS + """, un AS (
  SELECT board, f, """ + _units("top") + " AS ut, " + _units("bottom") + " AS ub, " + _units("left") + " AS ul, " + \
    _units("right") + """ AS ur FROM fl WHERE f IS NOT NULL
), parts AS (
  SELECT board, f,
    len(list_filter(range(64), lambda i: i % 8 < 7 AND """ + _cell("i // 8", "i % 8") + " <> " + _cell("i // 8", "i % 8 + 1") + """))
    + len(list_filter(range(64), lambda i: i < 56 AND """ + _cell("i // 8", "i % 8") + " <> " + _cell("i // 8 + 1", "i % 8") + """)) AS exposed,
    """ + ", ".join(
        f"{t.replace('u[', src + '[')} AS {name}"
        for src, rows, prefix in (("ut", True, "t"), ("ub", True, "b"), ("ul", False, "l"), ("ur", False, "r"))
        for t, name in zip(_run_terms("u", rows), (f"{prefix}_runs", f"{prefix}_len"))) + """
  FROM un
)
SELECT fl.board,
  CAST(p.exposed AS INTEGER) AS exposed, CAST(p.t_runs + p.b_runs + p.l_runs + p.r_runs AS INTEGER) AS runs,
  CAST(p.t_len + p.b_len AS INTEGER) AS h_length, CAST(p.l_len + p.r_len AS INTEGER) AS v_length
FROM fl LEFT JOIN parts p USING (board)"""

ROUND_VALIDITY_SQL = _OPENING + r""", fm AS (
  SELECT rounds.distinct_id, rounds.g, rounds.m, rounds.r, t.board_before AS bb,
         CASE WHEN t.tray_text IS NULL OR t.tray_text = 'null' THEN NULL
              ELSE regexp_replace(t.tray_text, '([\[,]\s*)-1(\s*[,\]])',
                                  '\1' || coalesce(CAST(t.piece AS VARCHAR), '-1') || '\2') END AS tt
  FROM rounds LEFT JOIN tr t ON t.distinct_id = rounds.distinct_id AND t.g IS NOT DISTINCT FROM rounds.g
    AND t.m IS NOT DISTINCT FROM rounds.m AND t.r IS NOT DISTINCT FROM rounds.r AND t.move_no = 1 AND t.valid
), coded AS (
  SELECT *,
    CASE WHEN bb IS NULL OR bb = 'null' OR NOT coalesce(json_valid(bb), false) OR json_type(bb) <> 'ARRAY'
              OR NOT coalesce(list_bool_and(list_transform(json_extract(bb, '$[*]'), lambda x: json_type(x) = 'ARRAY')), true)
           THEN -103
         WHEN NOT coalesce(list_bool_and(list_transform(json_extract(bb, '$[*][*]'),
                                                        lambda x: json_type(x) IN ('UBIGINT', 'BIGINT'))), true)
           THEN -100
         WHEN len(json_extract(bb, '$[*]')) <> 8
              OR NOT coalesce(list_bool_and(list_transform(json_extract(bb, '$[*]'), lambda x: json_array_length(x) = 8)), true)
           THEN -101
         WHEN tt IS NULL OR trim(tt) = '' THEN -200
         WHEN NOT coalesce(json_valid(tt), false) OR json_type(tt) <> 'ARRAY' THEN -203
         WHEN json_array_length(tt) = 0 THEN -200
         WHEN contains(tt, '"') OR NOT coalesce(list_bool_and(list_transform(json_extract_string(tt, '$[*]'),
                                                              lambda x: coalesce(regexp_full_match(x, '\s*\d+\s*'), false))), true)
           THEN -202
         WHEN coalesce(list_bool_or(list_transform(json_extract_string(tt, '$[*]'),
                                                   lambda x: coalesce(TRY_CAST(x AS BIGINT) NOT BETWEEN 1 AND 42, true))), false)
           THEN -201
         ELSE 1 END AS code
  FROM fm
)
SELECT distinct_id AS player_id, g AS game_id, m AS game_mode, r AS round_id, code FROM coded"""

_PLACEMENTS = f"""
WITH v AS ({ROUND_VALIDITY_SQL}), o AS ({ROUND_OPENING_SQL}),
rounds AS (
  SELECT o.*, flatten(CAST(o.board_before AS BIGINT[][])) AS cells
  FROM o JOIN v ON v.player_id = o.player_id AND v.game_id IS NOT DISTINCT FROM o.game_id
    AND v.game_mode IS NOT DISTINCT FROM o.game_mode AND v.round_id IS NOT DISTINCT FROM o.round_id
  WHERE v.code = 1
), masks AS (
  SELECT *, list_sum(list_transform(cells, lambda x, i: CASE WHEN x >= 0 THEN CAST(1 AS UBIGINT) << (i - 1)
                                                            ELSE CAST(0 AS UBIGINT) END)) AS bm
  FROM rounds
), slots AS (
  SELECT player_id, game_id, game_mode, round_id, bm, unnest(opening_tray) AS piece_id,
         generate_subscripts(opening_tray, 1) - 1 AS slot
  FROM masks
), shape_cells AS (
  SELECT piece_id, t.r AS dr, u.c AS dc
  FROM (SELECT piece_id, unnest(string_split(shape, '/')) AS line, generate_subscripts(string_split(shape, '/'), 1) - 1 AS r
        FROM pieces) t, LATERAL (SELECT unnest(range(length(t.line))) AS c) u
  WHERE substr(t.line, u.c + 1, 1) = '#'
), bounds AS (
  SELECT piece_id, len(string_split(shape, '/')) AS h, list_max(list_transform(string_split(shape, '/'), lambda x: length(x))) AS w
  FROM pieces
), anchors AS (
  SELECT b.piece_id, a.row, a.col FROM bounds b,
    LATERAL (SELECT x // 8 AS row, x % 8 AS col FROM range(64) t(x)) a
  WHERE a.row <= 8 - b.h AND a.col <= 8 - b.w
), pl AS (
  SELECT a.piece_id, a.row, a.col, sum(CAST(1 AS UBIGINT) << (8 * (a.row + s.dr) + a.col + s.dc)) AS pm
  FROM anchors a JOIN shape_cells s USING (piece_id) GROUP BY ALL
), fits AS (
  SELECT s.player_id, s.game_id, s.game_mode, s.round_id, CAST(s.slot AS INTEGER) AS slot, s.piece_id,
         CAST(p.row AS INTEGER) AS row, CAST(p.col AS INTEGER) AS col, s.bm | CAST(p.pm AS UBIGINT) AS placed
  FROM slots s JOIN pl p USING (piece_id) WHERE s.bm & CAST(p.pm AS UBIGINT) = 0
), lines AS (
  SELECT *,
    list_filter(range(8), lambda r: (placed >> (8 * r)) & CAST(255 AS UBIGINT) = 255) AS full_rows,
    list_filter(range(8), lambda c: list_bool_and(list_transform(range(8), lambda r: (placed >> (8 * r + c)) & CAST(1 AS UBIGINT) = 1))) AS full_cols
  FROM fits
), cleared AS (
  SELECT *, placed & ~(
      coalesce(list_sum(list_transform(full_rows, lambda r: CAST(255 AS UBIGINT) << (8 * r))), CAST(0 AS UBIGINT))
    | coalesce(list_sum(list_transform(full_cols, lambda c: CAST(72340172838076673 AS UBIGINT) << c)), CAST(0 AS UBIGINT))) AS nx
  FROM lines
)"""

LEGAL_PLACEMENTS_SQL = _PLACEMENTS + """
SELECT player_id, game_id, game_mode, round_id, slot, piece_id, row, col FROM cleared"""

PLACEMENT_OUTCOMES_SQL = _PLACEMENTS + """
SELECT player_id, game_id, game_mode, round_id, slot, row, col,
       CAST(CASE WHEN nx >= CAST(9223372036854775808 AS UBIGINT) THEN CAST(nx AS HUGEINT) - CAST(18446744073709551616 AS HUGEINT)
                 ELSE CAST(nx AS HUGEINT) END AS BIGINT) AS next_mask,
       CAST(len(full_rows) AS INTEGER) AS rows_cleared, CAST(len(full_cols) AS INTEGER) AS cols_cleared
FROM cleared"""

TRAY_BEST_CLEARS_SQL = _PLACEMENTS + """, best AS (
  SELECT player_id, game_id, game_mode, round_id, slot, max(len(full_rows) + len(full_cols)) AS b FROM cleared GROUP BY ALL
)
SELECT s.player_id, s.game_id, s.game_mode, s.round_id, CAST(s.slot AS INTEGER) AS slot, CAST(coalesce(b.b, 0) AS INTEGER) AS best_lines
FROM slots s LEFT JOIN best b ON b.player_id = s.player_id AND b.game_id IS NOT DISTINCT FROM s.game_id
  AND b.game_mode IS NOT DISTINCT FROM s.game_mode AND b.round_id IS NOT DISTINCT FROM s.round_id AND b.slot = s.slot"""

MOVE_FACT_SQL = _VALID_MOVES + f""", numbered AS (
  SELECT uuid, row_number() OVER (PARTITION BY distinct_id, g, m, r ORDER BY event_timestamp, uuid) AS move_no
  FROM k WHERE event_name = 'game_touchend_block_done'
), cx AS ({BOARD_COMPLEXITY_SQL}),
mf AS (
  SELECT sc.*, nb.move_no, {_COMBO} AS combo_state,
         CASE WHEN u.parsed THEN TRY_CAST(json_extract_string(u.properties, '$.index_id') AS INTEGER) END AS slot,
         cx.complexity
  FROM scored sc JOIN numbered nb USING (uuid) JOIN (SELECT uuid, parsed, properties FROM k) u USING (uuid)
  LEFT JOIN cx ON cx.board = sc.board
)
SELECT distinct_id AS player_id, g AS game_id, m AS game_mode, r AS round_id, uuid AS move_uuid,
       make_timestamp(event_timestamp * 1000) AS move_ts, slot, piece AS piece_id, CAST(move_no AS INTEGER) AS move_no,
       CAST(n AS INTEGER) AS lines, board_empty, CAST(rule_score AS INTEGER) AS rule_score,
       (event_timestamp - prev) / 1000.0 AS gap_s, (event_timestamp - click) / 1000.0 AS action_s, think_s,
       combo_state, CAST(s AS INTEGER) AS piece_cells, complexity AS complexity_after,
       coalesce(r = max(r) OVER (PARTITION BY distinct_id, g, m), false) AS is_final_round,
       coalesce(move_no = max(move_no) OVER (PARTITION BY distinct_id, g, m, r), false) AS is_last_move,
       sum(n) OVER (PARTITION BY distinct_id, g, m) AS game_lines
FROM mf"""

AD_STREAM_LANDING_SQL = """
SELECT 'ad_requests' AS table_name, dt, hour, count(*) AS rows FROM ad_requests GROUP BY ALL
UNION ALL SELECT 'ad_impressions', dt, hour, count(*) FROM ad_impressions GROUP BY ALL
UNION ALL SELECT 'ad_clicks', dt, hour, count(*) FROM ad_clicks GROUP BY ALL"""

AD_STREAM_DEDUP_SQL = """
SELECT event_id, ts, rid, crid, ecpm, dt, hour FROM ad_impressions
QUALIFY row_number() OVER (PARTITION BY rid, dt, hour ORDER BY ts, event_id) = 1"""

GAME_EVENT_STREAM_LANDING_SQL = DEDUP_GAME_EVENTS_SQL.replace(
    "SELECT uuid, distinct_id, event_name, properties, event_timestamp, dt, hour FROM game_events",
    "SELECT dt, hour, count(*) AS events FROM (SELECT uuid, dt, hour FROM game_events", 1) + ") GROUP BY ALL"

STREAM_GAME_END_COUNTS_SQL = f"""
WITH e AS (
  SELECT * FROM game_events
  WHERE event_name = 'game_end' AND coalesce(json_valid(properties) AND starts_with(ltrim(properties), '{{'), false)
    AND CAST(dt AS DATE) - CAST(make_timestamp(event_timestamp * 1000) AS DATE) BETWEEN -2 AND 15
  QUALIFY row_number() OVER (PARTITION BY uuid {_FIRST_COPY}) = 1
)
SELECT time_bucket(INTERVAL 1 HOUR, make_timestamp(event_timestamp * 1000)) AS window_start,
       TRY_CAST(coalesce(game_type, json_extract_string(properties, '$.game_type'),
                         json_extract_string(properties, '$.GameType')) AS INTEGER) AS game_mode,
       count(*) AS games, sum(coalesce(TRY_CAST(json_extract_string(properties, '$.score') AS BIGINT), 0)) AS score
FROM e GROUP BY ALL"""

CLIENT_EVENT_INGEST_SQL = """
SELECT dt, hour,
       CASE WHEN NOT coalesce(json_valid(properties) AND starts_with(ltrim(properties), '{'), false) THEN 'bad_payload'
            WHEN NOT coalesce(CAST(dt AS DATE) - CAST(make_timestamp(event_timestamp * 1000) AS DATE) BETWEEN -2 AND 15, false)
              THEN 'bad_date'
            ELSE 'accepted' END AS status,
       count(*) AS rows
FROM game_events GROUP BY ALL"""

ALERT_SERVING_EXPORT_SQL = """
WITH h AS (SELECT min((dt, hour)) AS first FROM creative_alerts)
SELECT dt, hour, event_id, coalesce(event_name, '-') AS event_name, coalesce(project_id, '-') AS project_id,
       coalesce(project_name, '-') AS project_name, coalesce(alert_name, '-') AS alert_name,
       coalesce(trigger_type_id, '-') AS trigger_type_id, coalesce(trigger_type_name, '-') AS trigger_type_name,
       coalesce(trigger_metadata, '-') AS trigger_metadata, coalesce(resp_json, '-') AS resp_json,
       coalesce(timestamp, 0) AS timestamp, coalesce(crid, '-') AS crid, coalesce(country, '-') AS country
FROM creative_alerts, h WHERE (dt, hour) = h.first"""

FUNNEL_SERVING_EXPORT_SQL = f"""
WITH f AS ({HOURLY_AD_FUNNEL_SQL}), h AS (SELECT min((dt, hour)) AS first FROM ad_requests)
SELECT dt, hour, {", ".join(f"coalesce({d}, '-') AS {d}" for d in _DIMS.replace(" ", "").split(","))},
       requests, fills, wins, impressions, clicks, CAST(revenue AS DECIMAL(18,6)) AS revenue
FROM f, h WHERE (f.dt, f.hour) = h.first"""

CREATIVE_SAFETY_REPORT_SQL = f"""
WITH j AS ({CREATIVE_SCAN_JOIN_SQL}),
s AS (SELECT event_id AS submission_id, country, os, dsp_group_id FROM creative_submissions),
a AS ({ALERTS_TO_DATE_SQL}),
i AS (SELECT * FROM ad_impressions QUALIFY row_number() OVER (PARTITION BY rid, dt, hour ORDER BY ts, event_id) = 1),
c AS (SELECT * FROM ad_clicks QUALIFY row_number() OVER (PARTITION BY rid, dt, hour ORDER BY ts, event_id) = 1)
SELECT j.dt, j.hour, j.submission_id, j.project_id, j.crid, s.country, s.os, s.dsp_group_id, j.scan_id, j.scan_ts,
       j.scan_status, coalesce(a.alerts_to_date, 0) AS alerts_to_date,
       (SELECT count(*) FROM i WHERE i.country IS NOT DISTINCT FROM s.country AND i.os IS NOT DISTINCT FROM s.os
          AND i.crid IS NOT DISTINCT FROM j.crid AND i.dsp_group_id IS NOT DISTINCT FROM s.dsp_group_id
          AND (i.dt, i.hour) <= (j.dt, j.hour)) AS impressions_to_date,
       (SELECT count(*) FROM c WHERE c.country IS NOT DISTINCT FROM s.country AND c.os IS NOT DISTINCT FROM s.os
          AND c.crid IS NOT DISTINCT FROM j.crid AND c.dsp_group_id IS NOT DISTINCT FROM s.dsp_group_id
          AND (c.dt, c.hour) <= (j.dt, j.hour)) AS clicks_to_date
FROM j JOIN s USING (submission_id)
LEFT JOIN a ON a.dt = j.dt AND a.hour = j.hour AND a.project_id = j.project_id"""

CREATIVE_SERVING_EXPORT_SQL = f"""
WITH r AS ({CREATIVE_SAFETY_REPORT_SQL}), h AS (SELECT min((dt, hour)) AS first FROM creative_submissions)
SELECT dt, hour, submission_id, coalesce(project_id, '-') AS project_id, coalesce(crid, '-') AS crid,
       coalesce(country, '-') AS country, coalesce(os, '-') AS os, coalesce(dsp_group_id, '-') AS dsp_group_id,
       coalesce(scan_id, 0) AS scan_id, coalesce(scan_ts, 0) AS scan_ts, coalesce(scan_status, '-') AS scan_status,
       alerts_to_date, impressions_to_date, clicks_to_date
FROM r, h WHERE (r.dt, r.hour) = h.first"""

SAMPLE_GAMES_SQL = f"""
SELECT player_id, game_id, game_mode FROM ({GAME_DETAIL_SQL})
ORDER BY encode(player_id), game_id NULLS FIRST, game_mode NULLS FIRST LIMIT 10000"""

SCHEMA_EVOLUTION_READ_SQL = f"""
WITH t AS ({ROUND_TOTALS_SQL}), d AS ({DEAL_ROUNDS_SQL})
SELECT t.player_id, t.game_id, t.game_mode, t.round_id, CAST(t.moves AS INTEGER) AS moves,
       CASE WHEN CAST(t.round_start AS DATE) >= DATE '2025-06-05' THEN d.cost_time END AS deal_cost_time
FROM t LEFT JOIN d ON d.player_id = t.player_id AND d.game_id IS NOT DISTINCT FROM t.game_id
  AND d.game_mode IS NOT DISTINCT FROM t.game_mode AND d.round_id IS NOT DISTINCT FROM t.round_id"""

AD_STREAM_FUNNEL_SQL = _BIDS.replace("PARTITION BY dt, hour, rid, idx ORDER BY ts, event_id, position",
                                     "PARTITION BY time_bucket(INTERVAL 1 HOUR, ts), rid, idx ORDER BY ts, event_id, position"
                                     ).replace("SELECT dt, hour, rid, pid,", "SELECT time_bucket(INTERVAL 1 HOUR, ts) AS w, rid, pid,", 1) + f""",
i AS (SELECT * FROM ad_impressions QUALIFY row_number() OVER (PARTITION BY time_bucket(INTERVAL 1 HOUR, ts), rid ORDER BY ts, event_id) = 1),
c AS (SELECT * FROM ad_clicks QUALIFY row_number() OVER (PARTITION BY time_bucket(INTERVAL 1 HOUR, ts), rid ORDER BY ts, event_id) = 1),
u AS (
  SELECT w, {_DIMS}, 1 AS requests, CAST(fill = 1 AS INTEGER) AS fills, CAST(ret_code = 10000 AS INTEGER) AS wins,
         0 AS impressions, 0 AS clicks, CAST(0 AS DECIMAL(18,9)) AS revenue FROM bids
  UNION ALL
  SELECT time_bucket(INTERVAL 1 HOUR, ts), {_GDIMS}, 0, 0, 0, 1, 0, coalesce(TRY_CAST(ecpm AS DECIMAL(18,9)), 0) FROM i
  UNION ALL
  SELECT time_bucket(INTERVAL 1 HOUR, ts), {_GDIMS}, 0, 0, 0, 0, 1, 0 FROM c
)
SELECT w AS window_start, {_DIMS}, sum(requests) AS requests, sum(fills) AS fills, sum(wins) AS wins,
       sum(impressions) AS impressions, sum(clicks) AS clicks, CAST(sum(revenue) * 0.001 AS DECIMAL(18,9)) AS revenue
FROM u GROUP BY ALL"""

HOURLY_AD_RUN_SQL = f"""
WITH h AS (SELECT min((dt, hour)) AS first FROM (
  SELECT dt, hour FROM ad_requests INTERSECT SELECT dt, hour FROM ad_impressions INTERSECT SELECT dt, hour FROM ad_clicks)),
f AS (SELECT count(*) AS n FROM ({HOURLY_AD_FUNNEL_SQL}) x, h WHERE (x.dt, x.hour) = h.first),
r AS (SELECT count(*) AS n FROM ({CREATIVE_SAFETY_REPORT_SQL}) x, h WHERE (x.dt, x.hour) = h.first),
a AS (SELECT count(*) AS n FROM creative_alerts x, h WHERE (x.dt, x.hour) = h.first)
SELECT 'hourly_ad_funnel' AS table_name, n AS rows FROM f
UNION ALL SELECT 'funnel_serving_export', n FROM f
UNION ALL SELECT 'creative_safety_report', n FROM r
UNION ALL SELECT 'creative_serving_export', n FROM r
UNION ALL SELECT 'alert_serving_export', n FROM a"""


def _in(lst: str, r: str, c: str) -> str:
    """Cell (r, c) is in the 64-entry boolean list (false outside the grid)."""
    return f"(({r}) BETWEEN 0 AND 7 AND ({c}) BETWEEN 0 AND 7 AND {lst}[8 * ({r}) + ({c}) + 1])"


def _touch(r: str, c: str) -> str:
    """The cell (r, c) is a wall (outside the grid) or filled on the board."""
    return f"(NOT (({r}) BETWEEN 0 AND 7 AND ({c}) BETWEEN 0 AND 7) OR f[8 * ({r}) + ({c}) + 1])"


_R, _C = "(i // 8)", "(i % 8)"
_DIRS = {"up": ("-1", "0"), "down": ("1", "0"), "left": ("0", "-1"), "right": ("0", "1")}


def _outer(d: str) -> str:
    dr, dc = _DIRS[d]
    return f"(p[i + 1] AND NOT {_in('p', f'{_R} + {dr}', f'{_C} + {dc}')})"


def _outer_touch(d: str) -> str:
    dr, dc = _DIRS[d]
    return f"({_outer(d)} AND {_touch(f'{_R} + {dr}', f'{_C} + {dc}')})"


def _count(expr: str) -> str:
    return f"len(list_filter(range(64), lambda i: {expr}))"


_CORNERS = [("up", "left"), ("up", "right"), ("down", "left"), ("down", "right")]

MOVE_CONTACT_SQL = _OPENING + f""", shape_cells AS (
  SELECT piece_id, t.r AS dr, u.c AS dc
  FROM (SELECT piece_id, unnest(string_split(shape, '/')) AS line, generate_subscripts(string_split(shape, '/'), 1) - 1 AS r
        FROM pieces) t, LATERAL (SELECT unnest(range(length(t.line))) AS c) u
  WHERE substr(t.line, u.c + 1, 1) = '#'
), bounds AS (
  SELECT piece_id, len(string_split(shape, '/')) AS h, list_max(list_transform(string_split(shape, '/'), lambda x: length(x))) AS w
  FROM pieces
), placed AS (
  SELECT mv.uuid, mv.board_before,
         TRY_CAST((CASE WHEN mv.parsed AND json_type(json_extract(mv.properties, '$.position')) = 'ARRAY'
                        THEN json_extract_string(mv.properties, '$.position[*]') END)[1] AS INTEGER) AS prow,
         TRY_CAST((CASE WHEN mv.parsed AND json_type(json_extract(mv.properties, '$.position')) = 'ARRAY'
                        THEN json_extract_string(mv.properties, '$.position[*]') END)[2] AS INTEGER) AS pcol,
         mv.piece
  FROM mv WHERE mv.valid
), pbits AS (
  SELECT pl.uuid, list(8 * (pl.prow + s.dr) + pl.pcol + s.dc) AS bits
  FROM placed pl JOIN shape_cells s ON s.piece_id = pl.piece GROUP BY pl.uuid
), geo AS (
  SELECT pl.uuid,
    CASE WHEN regexp_full_match(pl.board_before, '\\s*\\[(\\s*\\[\\s*-?\\d+\\s*(,\\s*-?\\d+\\s*){{7}}\\]\\s*,){{7}}\\s*\\[\\s*-?\\d+\\s*(,\\s*-?\\d+\\s*){{7}}\\]\\s*\\]\\s*')
         THEN list_transform(flatten(CAST(pl.board_before AS BIGINT[][])), lambda x: x >= 0) END AS f,
    list_transform(range(64), lambda i: coalesce(list_contains(pb.bits, i), false)) AS p,
    b.h IS NOT NULL AND pl.prow BETWEEN 0 AND 8 - b.h AND pl.pcol BETWEEN 0 AND 8 - b.w AS in_bounds
  FROM placed pl LEFT JOIN bounds b ON b.piece_id = pl.piece LEFT JOIN pbits pb ON pb.uuid = pl.uuid
), ok AS (
  SELECT uuid, f, p, f IS NOT NULL AND in_bounds
         AND NOT coalesce(list_bool_or(list_transform(range(64), lambda i: p[i + 1] AND f[i + 1])), false) AS fits
  FROM geo
), counts AS (
  SELECT uuid, fits,
    {" + ".join(_count(_outer(d)) for d in _DIRS)} AS outer_sides,
    {" + ".join(_count(_outer_touch(d)) for d in _DIRS)} AS touching_sides,
    {" + ".join(_count(f"{_outer(a)} AND {_outer(b)}") for a, b in _CORNERS)} AS corners,
    {" + ".join(_count(f"{_outer(a)} AND {_outer(b)} AND ({_outer_touch(a)} OR {_outer_touch(b)})") for a, b in _CORNERS)} AS touching_corners,
    {_count(f"{_C} < 7 AND {_R} < 7 AND p[i + 1] AND p[i + 10] AND NOT p[i + 2]")}
      + {_count(f"{_C} < 7 AND {_R} < 7 AND p[i + 1] AND p[i + 10] AND NOT p[i + 9]")}
      + {_count(f"{_C} < 7 AND {_R} < 7 AND p[i + 2] AND p[i + 9] AND NOT p[i + 1]")}
      + {_count(f"{_C} < 7 AND {_R} < 7 AND p[i + 2] AND p[i + 9] AND NOT p[i + 10]")} AS notches,
    {_count(f"{_C} < 7 AND {_R} < 7 AND p[i + 1] AND p[i + 10] AND NOT p[i + 2] AND f[i + 2]")}
      + {_count(f"{_C} < 7 AND {_R} < 7 AND p[i + 1] AND p[i + 10] AND NOT p[i + 9] AND f[i + 9]")}
      + {_count(f"{_C} < 7 AND {_R} < 7 AND p[i + 2] AND p[i + 9] AND NOT p[i + 1] AND f[i + 1]")}
      + {_count(f"{_C} < 7 AND {_R} < 7 AND p[i + 2] AND p[i + 9] AND NOT p[i + 10] AND f[i + 10]")} AS filled_notches
  FROM ok
)
SELECT uuid,
  CASE WHEN fits THEN touching_sides / outer_sides END AS edge,
  CASE WHEN fits THEN touching_corners / corners END AS convex,
  CASE WHEN fits AND notches > 0 THEN filled_notches / notches END AS concave
FROM counts"""

_U = "CAST({} AS UBIGINT)"


def _clear(x: str) -> str:
    """x with its full rows and columns emptied (x is an unsigned 64-bit mask)."""
    rows = " | ".join(f"CASE WHEN ({x} >> {8 * r}) & {_U.format(255)} = {_U.format(255)} "
                      f"THEN {_U.format(255)} << {8 * r} ELSE {_U.format(0)} END" for r in range(8))
    col = _U.format(72340172838076673)
    cols = " | ".join(f"CASE WHEN ({x} >> {c}) & {col} = {col} THEN {col} << {c} ELSE {_U.format(0)} END" for c in range(8))
    return f"({x} & ~(({rows}) | ({cols})))"


def _signed(x: str) -> str:
    return (f"CAST(CASE WHEN {x} >= CAST(9223372036854775808 AS UBIGINT) THEN CAST({x} AS HUGEINT) - "
            f"CAST(18446744073709551616 AS HUGEINT) ELSE CAST({x} AS HUGEINT) END AS BIGINT)")


_SEARCH = _PLACEMENTS + f""", states AS (
  SELECT DISTINCT bm, list_sort(opening_tray) AS tk FROM masks WHERE len(opening_tray) = 3
), firsts AS (
  SELECT s.bm, s.tk, o.i, o.a, o.b, p.pm AS q1, {_clear('(s.bm | CAST(p.pm AS UBIGINT))')} AS m1
  FROM states s,
    LATERAL (SELECT 1 AS i, s.tk[1] AS piece, s.tk[2] AS a, s.tk[3] AS b
             UNION ALL SELECT 2, s.tk[2], s.tk[1], s.tk[3]
             UNION ALL SELECT 3, s.tk[3], s.tk[1], s.tk[2]) o
  JOIN pl p ON p.piece_id = o.piece AND s.bm & CAST(p.pm AS UBIGINT) = 0
), seconds AS (
  SELECT f.bm, f.tk, f.i, f.q1, o.y, {_clear('(f.m1 | CAST(p.pm AS UBIGINT))')} AS m2
  FROM firsts f,
    LATERAL (SELECT f.a AS x, f.b AS y UNION ALL SELECT f.b, f.a) o
  JOIN pl p ON p.piece_id = o.x AND f.m1 & CAST(p.pm AS UBIGINT) = 0
), judged AS (
  SELECT s.*, EXISTS (SELECT 1 FROM pl z WHERE z.piece_id = s.y AND s.m2 & CAST(z.pm AS UBIGINT) = 0) AS alive
  FROM seconds s
), per_first AS (
  SELECT f.bm, f.tk, f.i, f.q1, count(j.alive) FILTER (WHERE j.alive) AS al, count(j.alive) FILTER (WHERE NOT j.alive) AS de
  FROM firsts f LEFT JOIN judged j ON j.bm = f.bm AND j.tk = f.tk AND j.i = f.i AND j.q1 = f.q1 GROUP BY ALL
), per_state AS (
  SELECT bm, tk, sum(CASE WHEN al = 0 THEN 1 ELSE de END) AS dead, sum(al) AS alive, max(CAST(al > 0 AS INTEGER)) AS ok
  FROM per_first GROUP BY ALL
), all_rounds AS (
  SELECT o.player_id, o.game_id, o.game_mode, o.round_id, v.code,
         CASE WHEN v.code = 1 THEN list_sum(list_transform(flatten(CAST(o.board_before AS BIGINT[][])),
              lambda x, i: CASE WHEN x >= 0 THEN CAST(1 AS UBIGINT) << (i - 1) ELSE CAST(0 AS UBIGINT) END)) END AS bm,
         list_sort(o.opening_tray) AS tk
  FROM o JOIN v ON v.player_id = o.player_id AND v.game_id IS NOT DISTINCT FROM o.game_id
    AND v.game_mode IS NOT DISTINCT FROM o.game_mode AND v.round_id IS NOT DISTINCT FROM o.round_id
), judged_rounds AS (
  SELECT r.*, ps.dead, ps.alive, ps.ok FROM all_rounds r LEFT JOIN per_state ps ON ps.bm = r.bm AND ps.tk = r.tk
)"""

ROUND_SOLVABILITY_SQL = _SEARCH + """
SELECT player_id, game_id, game_mode, round_id,
       CAST(CASE WHEN code <> 1 THEN -1 ELSE coalesce(ok, 0) END AS INTEGER) AS solvable
FROM judged_rounds"""

ROUND_DEATH_RATE_SQL = _SEARCH + """
SELECT player_id, game_id, game_mode, round_id,
       CASE WHEN code <> 1 THEN NULL WHEN coalesce(dead, 0) + coalesce(alive, 0) = 0 THEN 100.0
            ELSE round(100.0 * dead / (dead + alive), 4) END AS rate,
       CASE WHEN code = 1 THEN CAST(coalesce(dead, 0) AS BIGINT) END AS dead,
       CASE WHEN code = 1 THEN CAST(coalesce(alive, 0) AS BIGINT) END AS alive
FROM judged_rounds"""

ROUND_FACT_SQL = f"""
WITH t AS ({ROUND_TOTALS_SQL}),
o AS ({ROUND_OPENING_SQL}),
so AS ({ROUND_SLOT_ORDER_SQL}),
rv AS ({REVIVE_ROUNDS_SQL}),
dl AS ({DEAL_ROUNDS_SQL}),
va AS ({ROUND_VALIDITY_SQL}),
sv AS ({ROUND_SOLVABILITY_SQL}),
fl AS (SELECT DISTINCT distinct_id, dt, is_sdk_sample FROM player_flags WHERE hour = '23'),
fin AS (SELECT player_id, game_id, game_mode, max(round_id) AS top FROM t GROUP BY ALL)
SELECT t.player_id, t.game_id, t.game_mode, t.round_id, CAST(t.moves AS INTEGER) AS moves, t.lines, t.round_start,
       t.round_end, o.opening_tray, so.slot_order, coalesce(rv.revives, 0) AS revives,
       coalesce(rv.offers, 0) AS revive_offers, dl.cost_time AS deal_cost_time, fl.is_sdk_sample, va.code AS validity,
       CASE WHEN t.game_mode = 0 AND (t.round_id = fin.top OR coalesce(rv.revives, 0) > 0) THEN sv.solvable END AS solvable
FROM t
LEFT JOIN o ON {_same_game('o', 't')} AND o.round_id IS NOT DISTINCT FROM t.round_id
LEFT JOIN so ON {_same_game('so', 't')} AND so.round_id IS NOT DISTINCT FROM t.round_id
LEFT JOIN rv ON {_same_game('rv', 't')} AND rv.round_id IS NOT DISTINCT FROM t.round_id
LEFT JOIN dl ON {_same_game('dl', 't')} AND dl.round_id IS NOT DISTINCT FROM t.round_id
LEFT JOIN va ON {_same_game('va', 't')} AND va.round_id IS NOT DISTINCT FROM t.round_id
LEFT JOIN sv ON {_same_game('sv', 't')} AND sv.round_id IS NOT DISTINCT FROM t.round_id
LEFT JOIN fin ON {_same_game('fin', 't')}
LEFT JOIN fl ON fl.distinct_id = t.player_id AND fl.dt = strftime(CAST(t.round_start AS DATE), '%Y-%m-%d')"""

STRATEGY_DEATH_REPORT_SQL = f"""
WITH o AS ({ROUND_OPENING_SQL}), d AS ({ROUND_DEATH_RATE_SQL}), t AS ({ROUND_TOTALS_SQL}),
fin AS (SELECT player_id, game_id, game_mode, max(round_id) AS top FROM t GROUP BY ALL),
pos AS (SELECT player_id, game_id, game_mode, round_id, actual, generate_subscripts(actual, 1) AS i FROM o WHERE len(actual) > 0),
cnt AS (SELECT *, count(*) OVER (PARTITION BY player_id, game_id, game_mode, round_id, actual[i]) AS c FROM pos),
dom AS (SELECT player_id, game_id, game_mode, round_id, actual[i] AS strategy FROM cnt
        QUALIFY row_number() OVER (PARTITION BY player_id, game_id, game_mode, round_id ORDER BY c DESC, i) = 1)
SELECT o.game_mode, dom.strategy, count(*) AS rounds,
       count(*) FILTER (WHERE o.round_id = fin.top) AS final_rounds,
       round(count(*) FILTER (WHERE o.round_id = fin.top) / count(*), 6) AS final_share,
       avg(d.rate) AS mean_death_rate
FROM o
LEFT JOIN dom ON {_same_game('dom', 'o')} AND dom.round_id IS NOT DISTINCT FROM o.round_id
LEFT JOIN d ON {_same_game('d', 'o')} AND d.round_id IS NOT DISTINCT FROM o.round_id
LEFT JOIN fin ON {_same_game('fin', 'o')}
GROUP BY ALL"""

BOARD_DIFFICULTY_DAILY_SQL = f"""
WITH v AS ({ROUND_VALIDITY_SQL}), o AS ({ROUND_OPENING_SQL}), t AS ({ROUND_TOTALS_SQL}),
d AS ({ROUND_DEATH_RATE_SQL}), s AS ({ROUND_SOLVABILITY_SQL}), c AS ({BOARD_COMPLEXITY_SQL}),
r AS (
  SELECT CAST(t.round_start AS DATE) AS day, t.game_mode, c.complexity, d.rate, s.solvable
  FROM t
  JOIN v ON {_same_game('v', 't')} AND v.round_id IS NOT DISTINCT FROM t.round_id AND v.code = 1
  JOIN o ON {_same_game('o', 't')} AND o.round_id IS NOT DISTINCT FROM t.round_id
  LEFT JOIN c ON c.board = o.board_before
  LEFT JOIN d ON {_same_game('d', 't')} AND d.round_id IS NOT DISTINCT FROM t.round_id
  LEFT JOIN s ON {_same_game('s', 't')} AND s.round_id IS NOT DISTINCT FROM t.round_id
)
SELECT day, game_mode, count(*) AS rounds, avg(complexity) AS mean_complexity,
       avg(rate) AS mean_death_rate, round(avg(CASE WHEN coalesce(solvable, 0) = 0 THEN 1.0 ELSE 0.0 END), 6) AS unsolvable_share
FROM r GROUP BY ALL"""


def _has_full(x: str) -> str:
    rows = " OR ".join(f"({x} >> {8 * r}) & {_U.format(255)} = {_U.format(255)}" for r in range(8))
    col = _U.format(72340172838076673)
    cols = " OR ".join(f"({x} >> {c}) & {col} = {col}" for c in range(8))
    return f"({rows} OR {cols})"


_DISTINCT_FIRSTS = _PLACEMENTS + f""", states AS (
  SELECT DISTINCT bm, list_sort(opening_tray) AS tk FROM masks WHERE len(opening_tray) = 3
), firsts AS (
  SELECT s.bm, s.tk, o.i, o.a, o.b, CAST(p.pm AS UBIGINT) AS q1, s.bm | CAST(p.pm AS UBIGINT) AS raw1,
         {_clear('(s.bm | CAST(p.pm AS UBIGINT))')} AS m1
  FROM states s,
    LATERAL (SELECT 1 AS i, s.tk[1] AS piece, s.tk[2] AS a, s.tk[3] AS b
             UNION ALL SELECT 2, s.tk[2], s.tk[1], s.tk[3] WHERE s.tk[2] <> s.tk[1]
             UNION ALL SELECT 3, s.tk[3], s.tk[1], s.tk[2] WHERE s.tk[3] <> s.tk[2]) o
  JOIN pl p ON p.piece_id = o.piece AND s.bm & CAST(p.pm AS UBIGINT) = 0
), rounds_all AS (
  SELECT o.player_id, o.game_id, o.game_mode, o.round_id, v.code,
         CASE WHEN v.code = 1 THEN list_sum(list_transform(flatten(CAST(o.board_before AS BIGINT[][])),
              lambda x, i: CASE WHEN x >= 0 THEN CAST(1 AS UBIGINT) << (i - 1) ELSE CAST(0 AS UBIGINT) END)) END AS bm,
         list_sort(o.opening_tray) AS tk
  FROM o JOIN v ON v.player_id = o.player_id AND v.game_id IS NOT DISTINCT FROM o.game_id
    AND v.game_mode IS NOT DISTINCT FROM o.game_mode AND v.round_id IS NOT DISTINCT FROM o.round_id
)"""

ROUND_SOLUTION_COUNT_SQL = _DISTINCT_FIRSTS + f""", seconds AS (
  SELECT f.bm, f.tk, o.y, {_clear('(f.m1 | CAST(p.pm AS UBIGINT))')} AS m2
  FROM firsts f,
    LATERAL (SELECT f.a AS x, f.b AS y UNION ALL SELECT f.b, f.a WHERE f.b <> f.a) o
  JOIN pl p ON p.piece_id = o.x AND f.m1 & CAST(p.pm AS UBIGINT) = 0
), counted AS (
  SELECT s.bm, s.tk, (SELECT count(*) FROM pl z WHERE z.piece_id = s.y AND s.m2 & CAST(z.pm AS UBIGINT) = 0) AS n
  FROM seconds s
), per_state AS (SELECT bm, tk, sum(n) AS n FROM counted GROUP BY ALL)
SELECT r.player_id, r.game_id, r.game_mode, r.round_id,
       CASE WHEN r.code = 1 THEN CAST(least(coalesce(ps.n, 0), 10) AS INTEGER) END AS solutions
FROM rounds_all r LEFT JOIN per_state ps ON ps.bm = r.bm AND ps.tk = r.tk"""

ROUND_CLEAR_REACHABLE_SQL = _DISTINCT_FIRSTS + f""", quiet AS (
  SELECT * FROM firsts WHERE NOT {_has_full('raw1')}
), seconds AS (
  SELECT q.bm, q.tk, o.y, q.raw1 | CAST(p.pm AS UBIGINT) AS raw2
  FROM quiet q,
    LATERAL (SELECT q.a AS x, q.b AS y UNION ALL SELECT q.b, q.a WHERE q.b <> q.a) o
  JOIN pl p ON p.piece_id = o.x AND q.raw1 & CAST(p.pm AS UBIGINT) = 0
), hits AS (
  SELECT bm, tk FROM firsts WHERE {_has_full('raw1')}
  UNION ALL SELECT bm, tk FROM seconds WHERE {_has_full('raw2')}
  UNION ALL SELECT s.bm, s.tk FROM seconds s JOIN pl z ON z.piece_id = s.y AND s.raw2 & CAST(z.pm AS UBIGINT) = 0
    WHERE {_has_full('(s.raw2 | CAST(z.pm AS UBIGINT))')}
), reach AS (SELECT DISTINCT bm, tk FROM hits)
SELECT r.player_id, r.game_id, r.game_mode, r.round_id, rc.bm IS NOT NULL AS reachable
FROM rounds_all r LEFT JOIN reach rc ON rc.bm = r.bm AND rc.tk = r.tk
WHERE r.code = 1"""

BID_ROWS_SQL = """
WITH ex AS (
  SELECT event_id, rid, dt, hour, pid, p_type, country, os, bundle_id, ver_n, devicetype,
         unnest(bid_info) AS txt, unnest(range(len(bid_info))) AS position
  FROM ad_requests
), p AS (SELECT *, coalesce(json_valid(txt) AND starts_with(ltrim(txt), '{'), false) AS ok FROM ex)
SELECT event_id, CAST(position AS INTEGER) AS position, rid, dt, hour, pid, p_type, country, os, bundle_id, ver_n, devicetype,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(txt, '$.index') AS INTEGER) END AS idx,
       CASE WHEN ok THEN json_extract_string(txt, '$.dsp_id') END AS dsp_id,
       CASE WHEN ok THEN json_extract_string(txt, '$.dsp_name') END AS dsp_name,
       CASE WHEN ok THEN json_extract_string(txt, '$.dsp_g_name') END AS dsp_g_name,
       CASE WHEN ok THEN json_extract_string(txt, '$.tagid') END AS tagid,
       CASE WHEN ok THEN json_extract_string(txt, '$.ad_type') END AS ad_type,
       CASE WHEN ok THEN json_extract_string(txt, '$.adomain') END AS adomain,
       CASE WHEN ok THEN json_extract_string(txt, '$.crid') END AS crid,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(txt, '$.fill') AS INTEGER) END AS fill,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(txt, '$.ret_code') AS INTEGER) END AS ret_code
FROM p"""


def _same_kind_neighbour(dr: int, dc: int) -> str:
    r, c = f"(i // 8 + {dr})", f"(i % 8 + {dc})"
    j = f"8 * {r} + {c} + 1"
    return f"CASE WHEN {r} BETWEEN 0 AND 7 AND {c} BETWEEN 0 AND 7 AND f[{j}] = f[i + 1] THEN lab[{j}] ELSE 99 END"


BOARD_REGIONS_SQL = "WITH RECURSIVE " + _BOARD_CELLS[len("\nWITH "):] + f""", it(board, f, lab, n) AS (
  SELECT board, f, list_transform(range(64), lambda i: i), 0 FROM fl WHERE f IS NOT NULL
  UNION ALL
  SELECT board, f, list_transform(range(64), lambda i: least(lab[i + 1], {_same_kind_neighbour(-1, 0)},
         {_same_kind_neighbour(1, 0)}, {_same_kind_neighbour(0, -1)}, {_same_kind_neighbour(0, 1)})), n + 1
  FROM it WHERE n < 64
), done AS (SELECT board, f, lab FROM it WHERE n = 64)
SELECT fl.board,
  CASE WHEN fl.f IS NOT NULL THEN CAST(len(list_distinct(list_filter(
    list_transform(range(64), lambda i: CASE WHEN NOT d.f[i + 1] THEN d.lab[i + 1] END), lambda x: x IS NOT NULL))) AS INTEGER)
  END AS empty_regions,
  CASE WHEN fl.f IS NOT NULL THEN CAST(len(list_distinct(list_filter(
    list_transform(range(64), lambda i: CASE WHEN d.f[i + 1] THEN d.lab[i + 1] END), lambda x: x IS NOT NULL))) AS INTEGER)
  END AS filled_regions
FROM fl LEFT JOIN done d USING (board)"""

ROUND_BOARD_FEATURES_SQL = f"""
WITH rf AS ({ROUND_FACT_SQL}), o AS ({ROUND_OPENING_SQL}), cx AS ({BOARD_COMPLEXITY_SQL}),
rg AS ({BOARD_REGIONS_SQL.replace("WITH RECURSIVE ", "WITH RECURSIVE ", 1)}), ed AS ({BOARD_EDGES_SQL}),
co AS ({BOARD_CORNERS_SQL}), dr AS ({ROUND_DEATH_RATE_SQL}),
bc AS (SELECT player_id, game_id, game_mode, round_id, max(best_lines) AS best_lines FROM ({TRAY_BEST_CLEARS_SQL}) GROUP BY ALL)
SELECT rf.player_id, rf.game_id, rf.game_mode, rf.round_id, cx.complexity, rg.empty_regions, ed.exposed, co.concave,
       rf.solvable, dr.rate AS death_rate, bc.best_lines
FROM rf
JOIN o ON {_same_game('o', 'rf')} AND o.round_id IS NOT DISTINCT FROM rf.round_id
LEFT JOIN cx ON cx.board = o.board_before LEFT JOIN rg ON rg.board = o.board_before
LEFT JOIN ed ON ed.board = o.board_before LEFT JOIN co ON co.board = o.board_before
LEFT JOIN dr ON {_same_game('dr', 'rf')} AND dr.round_id IS NOT DISTINCT FROM rf.round_id
LEFT JOIN bc ON {_same_game('bc', 'rf')} AND bc.round_id IS NOT DISTINCT FROM rf.round_id
WHERE rf.game_mode = 0 AND rf.validity = 1 AND rf.solvable IS NOT NULL"""


def _over_events(sql: str, events: str) -> str:
    """A statement evaluated over a subset of the client log instead of all of it."""
    return sql.replace("FROM game_events", f"FROM ({events}) game_events")


_FIRST_DAY = "SELECT * FROM game_events WHERE dt = (SELECT min(dt) FROM game_events)"

DAILY_TELEMETRY_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({_over_events(sql, _FIRST_DAY)})"
    for name, sql in (("move_fact", MOVE_FACT_SQL), ("revive_rounds", REVIVE_ROUNDS_SQL), ("deal_rounds", DEAL_ROUNDS_SQL),
                      ("game_detail", GAME_DETAIL_SQL), ("round_fact", ROUND_FACT_SQL), ("game_fact", GAME_FACT_SQL)))

_RESTATED = ("SELECT * FROM game_events WHERE CAST(dt AS DATE) BETWEEN "
             "(SELECT max(CAST(dt AS DATE)) - 9 FROM game_events) AND (SELECT max(CAST(dt AS DATE)) FROM game_events)")
_RESTATED_GAMES = _over_events(_EVENTS, _RESTATED) + """
SELECT distinct_id AS player_id, g AS game_id, m AS game_mode FROM k GROUP BY ALL
HAVING CAST(make_timestamp(min(event_timestamp) * 1000) AS DATE) =
       (SELECT max(CAST(dt AS DATE)) - 9 FROM game_events)"""

TELEMETRY_RESTATEMENT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT max(CAST(dt AS DATE)) - 9 FROM game_events) AS day, count(*) AS rows
        FROM ({_over_events(sql, _RESTATED)}) t
        WHERE EXISTS (SELECT 1 FROM ({_RESTATED_GAMES}) g WHERE {_same_game('g', 't')})"""
    for name, sql in (("move_fact", MOVE_FACT_SQL), ("round_fact", ROUND_FACT_SQL), ("game_fact", GAME_FACT_SQL)))

AD_REQUEST_WIDE_SQL = """
WITH r AS (SELECT * FROM ad_requests QUALIFY row_number() OVER (PARTITION BY rid ORDER BY ts, event_id) = 1),
i AS (SELECT * FROM ad_impressions QUALIFY row_number() OVER (PARTITION BY rid ORDER BY ts, event_id) = 1),
c AS (SELECT * FROM ad_clicks QUALIFY row_number() OVER (PARTITION BY rid ORDER BY ts, event_id) = 1),
texts AS (SELECT rid, unnest(bid_info) AS txt, unnest(range(len(bid_info))) AS position FROM r),
bids AS (
  SELECT rid, position, json_extract_string(txt, '$.dsp_id') AS dsp_id, json_extract_string(txt, '$.crid') AS crid,
         TRY_CAST(json_extract_string(txt, '$.fill') AS INTEGER) AS fill,
         TRY_CAST(json_extract_string(txt, '$.ret_code') AS INTEGER) AS ret_code
  FROM texts WHERE coalesce(json_valid(txt) AND starts_with(ltrim(txt), '{'), false)
  QUALIFY row_number() OVER (PARTITION BY rid, TRY_CAST(json_extract_string(txt, '$.index') AS INTEGER) ORDER BY position) = 1),
counted AS (SELECT rid, count(*) AS bids, count(*) FILTER (WHERE fill = 1) AS fills FROM bids GROUP BY rid),
won AS (SELECT * FROM bids WHERE ret_code = 10000 QUALIFY row_number() OVER (PARTITION BY rid ORDER BY position) = 1),
ids AS (SELECT rid FROM r UNION SELECT rid FROM i UNION SELECT rid FROM c)
SELECT rid, CASE WHEN r.rid IS NOT NULL THEN r.dt WHEN i.rid IS NOT NULL THEN i.dt ELSE c.dt END AS dt,
       CASE WHEN r.rid IS NOT NULL THEN r.hour WHEN i.rid IS NOT NULL THEN i.hour ELSE c.hour END AS hour,
       CASE WHEN r.rid IS NOT NULL THEN r.pid WHEN i.rid IS NOT NULL THEN i.pid ELSE c.pid END AS pid,
       r.ts AS request_ts, CASE WHEN r.rid IS NOT NULL THEN coalesce(bids, 0) END AS bids,
       CASE WHEN r.rid IS NOT NULL THEN coalesce(fills, 0) END AS fills,
       won.dsp_id AS win_dsp_id, won.crid AS win_crid, i.ts AS impression_ts, i.dsp_id AS show_dsp_id, i.crid AS show_crid,
       CASE WHEN i.rid IS NOT NULL THEN
         CAST(coalesce(TRY_CAST(i.ecpm AS DECIMAL(18,9)), 0) * 0.001 AS DECIMAL(18,9)) END AS revenue,
       c.ts AS click_ts
FROM ids LEFT JOIN r USING (rid) LEFT JOIN i USING (rid) LEFT JOIN c USING (rid) LEFT JOIN counted USING (rid)
LEFT JOIN won USING (rid)"""

PLAYER_RETENTION_SQL = """
WITH a AS (SELECT *, CAST(make_timestamp(event_timestamp * 1000) AS DATE) AS day FROM game_events),
e AS (
  SELECT *, coalesce(json_valid(properties) AND starts_with(ltrim(properties), '{'), false) AS parsed
  FROM a WHERE CAST(dt AS DATE) - day BETWEEN -2 AND 15
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY dt, hour, event_timestamp, distinct_id NULLS LAST,
                             event_name NULLS LAST, properties NULLS LAST) = 1),
paid AS (
  SELECT distinct_id, day, coalesce(TRY_CAST(CASE WHEN parsed THEN json_extract_string(properties, '$.revenue') END AS DOUBLE), 0) AS revenue
  FROM e WHERE event_name = 'banner_revenue'
     OR (event_name IN ('med_revenue_a', 'med_revenue_b', 'med_revenue_c', 'med_revenue_d')
         AND lower(trim(CASE WHEN parsed THEN json_extract_string(properties, '$.adFormat') END)) IN ('inter', 'rewarded'))),
first AS (SELECT distinct_id, min(day) AS cohort_day FROM e GROUP BY distinct_id),
cohorts AS (SELECT cohort_day, count(*) AS players FROM first GROUP BY cohort_day),
grid AS (SELECT cohort_day, players, unnest(range((SELECT max(day) FROM e) - cohort_day + 1)) AS day_no FROM cohorts),
back AS (SELECT cohort_day, day - cohort_day AS day_no, count(DISTINCT distinct_id) AS returned
         FROM e JOIN first USING (distinct_id) GROUP BY ALL),
sums AS (SELECT cohort_day, day - cohort_day AS day_no, sum(revenue) AS revenue FROM paid JOIN first USING (distinct_id) GROUP BY ALL)
SELECT cohort_day, CAST(day_no AS INTEGER) AS day_no, players, coalesce(returned, 0) AS returned,
       round(coalesce(returned, 0) / players, 6) AS return_share,
       sum(coalesce(revenue, 0)) OVER (PARTITION BY cohort_day ORDER BY day_no) AS revenue_to_date
FROM grid LEFT JOIN back USING (cohort_day, day_no) LEFT JOIN sums USING (cohort_day, day_no)"""

GAME_LOG_AUDIT_SQL = _EVENTS + f""", x AS (
  SELECT distinct_id AS player_id, g AS game_id, m AS game_mode, r, event_name = 'usr_data_game_start' AS s,
         event_name = 'game_end' AS e, event_name = 'game_touchend_block_done' AS mv, event_name = 'game_get_block_end' AS d,
         TRY_CAST(json_extract_string(properties, '$.click_rank_per_round') AS INTEGER) AS clicks,
         TRY_CAST(json_extract_string(properties, '$.gain_score') AS BIGINT) AS gain
  FROM k WHERE parsed AND g IS NOT NULL
    AND event_name IN ('usr_data_game_start', 'game_end', 'game_touchend_block_done', 'game_get_block_end')),
lost AS (
  SELECT player_id, game_id, game_mode, sum(greatest(n, 0)) AS lost_moves
  FROM (SELECT player_id, game_id, game_mode, max(clicks) - count(*) AS n FROM x WHERE mv GROUP BY player_id, game_id, game_mode, r)
  GROUP BY ALL),
t AS (
  SELECT player_id, game_id, game_mode, bool_or(s) AS has_start, bool_or(e) AS has_end, count(*) FILTER (WHERE mv) AS moves,
         max(r) FILTER (WHERE mv OR d) AS logged_round, list(DISTINCT r) FILTER (WHERE mv OR d) AS seen,
         max(gain) FILTER (WHERE mv) AS logged_score
  FROM x GROUP BY ALL),
ends AS (SELECT player_id, game_id, game_mode, final_round, score FROM ({GAME_DETAIL_SQL}))
SELECT t.player_id, t.game_id, t.game_mode, has_start, has_end, moves, coalesce(lost_moves, 0) AS lost_moves, logged_round,
       final_round AS reported_round,
       len(list_filter(range(1, coalesce(greatest(logged_round, final_round), 0) + 1),
                       lambda n: NOT list_contains(coalesce(seen, []), n))) AS missing_rounds,
       logged_score, score AS reported_score, score - logged_score AS score_gap
FROM t LEFT JOIN lost l ON l.player_id = t.player_id AND l.game_id = t.game_id AND l.game_mode IS NOT DISTINCT FROM t.game_mode
LEFT JOIN ends n ON n.player_id = t.player_id AND n.game_id = t.game_id AND n.game_mode IS NOT DISTINCT FROM t.game_mode"""

ROUND_CLIENT_MEASURES_SQL = _EVENTS + """, s AS (
  SELECT *, CASE WHEN parsed THEN properties END AS p,
         lag(event_timestamp) OVER (PARTITION BY distinct_id, g, m ORDER BY event_timestamp, uuid) AS prev
  FROM k WHERE event_name IN ('game_touchend_block_done', 'usr_data_game_start'))
SELECT distinct_id AS player_id, g AS game_id, m AS game_mode, r AS round_id,
       max(TRY_CAST(json_extract_string(p, '$.gain_score') AS BIGINT)) AS client_score,
       sum(TRY_CAST(json_extract_string(p, '$.gain_score_per_done') AS BIGINT)) AS client_points,
       avg(TRY_CAST(json_extract_string(p, '$.weight') AS DOUBLE)) AS mean_weight,
       avg(TRY_CAST(json_extract_string(p, '$.put_rate') AS DOUBLE)) AS mean_put_rate,
       sum((event_timestamp - TRY_CAST(json_extract_string(p, '$.last_click_time') AS BIGINT)) / 1000.0) AS action_s,
       max(TRY_CAST(json_extract_string(p, '$.combo_cnt') AS INTEGER)) AS max_combo,
       count(*) FILTER (WHERE json_extract_string(p, '$.is_clean_screen') IN ('1', 'true')) AS client_empty_boards,
       max(TRY_CAST(json_extract_string(p, '$.session_id') AS BIGINT)) AS session_id,
       max(app_version) AS app_version, max(network_type) AS network_type
FROM s WHERE event_name = 'game_touchend_block_done' AND event_timestamp > prev GROUP BY ALL"""
