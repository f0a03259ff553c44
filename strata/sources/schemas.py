"""Declared schemas of the landed tables and of the JSON payloads.

Tables are read with these schemas, never inferred.  Payload fields are all
declared as text: numbers are typed once with ``try_cast`` (so a bad value is
NULL, never an error) and nested lists keep their JSON text for a second,
targeted parse.
"""

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


GAME_EVENTS = _struct(
    ("uuid", S), ("distinct_id", S), ("device_id", S), ("app_id", S), ("event_name", S),
    ("os", S), ("ip", S), ("country", S), ("city", S), ("app_version", S), ("ram", S),
    ("disk", S), ("network_type", S), ("properties", S), ("game_id", S), ("game_type", S),
    ("round_id", S), ("event_timestamp", L), ("event_datetime", TS), ("install_datetime", TS),
    ("fps", D), ("dt", S), ("hour", S),
)

PLAYER_FLAGS = _struct(("distinct_id", S), ("dt", S), ("hour", S), ("is_sdk_sample", I))

PLAYER_ARMS = _struct(
    ("distinct_id", S), ("dt", S), ("hour", S), ("game_way_type", I), ("user_waynum", S),
    ("active_ab_game_way_type", I), ("nowwayarr", T.ArrayType(S)),
)

PIECES = _struct(("piece_id", I), ("shape", S), ("piece_class", I), ("difficulty_weight", D))

AD_REQUESTS = _struct(
    ("event_id", L), ("ts", TS), ("rid", S), ("pid", S), ("p_type", S), ("country", S),
    ("os", S), ("bundle_id", S), ("ver_n", S), ("devicetype", S),
    ("bid_info", T.ArrayType(S)), ("dt", S), ("hour", S),
)

_AD_EVENT_COLUMNS = (
    ("event_id", L), ("ts", TS), ("rid", S), ("pid", S), ("p_type", S), ("dsp_id", S),
    ("dsp_name", S), ("dsp_group_id", S), ("tagid", S), ("country", S), ("os", S),
    ("bundle_id", S), ("ver_n", S), ("ad_type", S), ("adomain", S), ("devicetype", S),
    ("crid", S),
)
AD_IMPRESSIONS = _struct(*_AD_EVENT_COLUMNS, ("ecpm", S), ("dt", S), ("hour", S))
AD_CLICKS = _struct(*_AD_EVENT_COLUMNS, ("dt", S), ("hour", S))

CREATIVE_SUBMISSIONS = _struct(
    ("event_id", L), ("event_name", S), ("ver", S), ("ver_n", S), ("sdk_ver", S), ("lid", S),
    ("sid", S), ("rid", S), ("pid", S), ("p_type", S), ("cst", L), ("target_id", S),
    ("dsp_group_id", S), ("country", S), ("crid", S), ("project_id", S), ("project_name", S),
    ("timestamp", L), ("ab", S), ("ext", S), ("adm", S), ("bundle_id", S), ("os", S),
    ("dt", S), ("hour", S),
)

CREATIVE_SCANS = _struct(
    ("event_id", L), ("project_id", S), ("project_name", S), ("crid", S), ("timestamp", L),
    ("scan_timestamp", L), ("creative_screenshot_url", S), ("landing_page_screenshot_url", S),
    ("creative_url", S), ("landing_page_url", S), ("country", S), ("resp", S), ("ext", S),
    ("dt", S), ("hour", S),
)

CREATIVE_ALERTS = _struct(
    ("event_id", L), ("event_name", S), ("project_id", S), ("project_name", S),
    ("alert_name", S), ("trigger_type_id", S), ("trigger_type_name", S),
    ("trigger_metadata", S), ("resp_json", S), ("timestamp", L), ("crid", S), ("country", S),
    ("ext", S), ("dt", S), ("hour", S),
)

TABLES = {
    "game_events": GAME_EVENTS,
    "player_flags": PLAYER_FLAGS,
    "player_arms": PLAYER_ARMS,
    "pieces": PIECES,
    "ad_requests": AD_REQUESTS,
    "ad_impressions": AD_IMPRESSIONS,
    "ad_clicks": AD_CLICKS,
    "creative_submissions": CREATIVE_SUBMISSIONS,
    "creative_scans": CREATIVE_SCANS,
    "creative_alerts": CREATIVE_ALERTS,
}

CORRUPT = "_corrupt_record"

# Every payload key any job reads, across all client event kinds.
PAYLOAD_KEYS = (
    "game_id", "gameId", "game_type", "GameType", "round_id", "roundId",
    "travel_id", "travel_lv", "matrix", "position", "clean", "block_id", "index_id",
    "combo_cnt", "gain_score", "gain_score_per_done", "block_list", "rec_strategy",
    "rec_strategy_fact", "last_click_time", "click_rank_per_round", "is_clean_screen",
    "weight", "put_rate", "userwaynum", "block_down_color", "session_id", "gain_item",
    "block_shape", "design_position", "cost_time", "downReason", "color_list",
    "game_time", "score", "his_max_score", "max_combo", "result_type",
    "revice_success_cnt", "revive_show_cnt", "reward_ad_click_cnt", "ABStatus",
    "is_solvable", "dead_block_list", "RealTime", "adFormat", "revenue", "adType",
)

PAYLOAD = T.StructType(
    [T.StructField(k, S, True) for k in PAYLOAD_KEYS] + [T.StructField(CORRUPT, S, True)]
)

BID = T.StructType(
    [T.StructField(k, S, True) for k in
     ("index", "dsp_id", "dsp_name", "dsp_g_name", "tagid", "ad_type", "adomain", "crid",
      "fill", "ret_code")]
    + [T.StructField(CORRUPT, S, True)]
)

SCAN_RESPONSE = T.StructType([T.StructField("status", S, True)])
