"""Names and constants shared by the jobs.

Event names, payload key spellings and ad-funnel dimensions are configuration,
so a new client version or platform only touches this module.
"""

# Client event names of the game log.
MOVE_EVENT = "game_touchend_block_done"
START_EVENT = "usr_data_game_start"
DEAL_EVENT = "game_get_block_end"
REVIVE_OFFER_EVENT = "game_revive_ui_show"
REVIVE_CLICK_EVENT = "game_popup_revive_click"
REVIVE_EVENT = "game_revive"
GAME_END_EVENT = "game_end"
GAME_END_STATS_EVENT = "usr_data_game_end"
MEDIATION_REVENUE_EVENTS = ("med_revenue_a", "med_revenue_b", "med_revenue_c", "med_revenue_d")
BANNER_REVENUE_EVENT = "banner_revenue"
AD_SHOW_EVENT = "usr_data_ad_show"

# Game modes (the payload's game type).
MODE_ENDLESS = 0
MODE_LEVELS = 2

# Deal-strategy label of a deliberately hard piece.
HARD_PUZZLE = "hard_puzzle"

# Text some clients log instead of a round number; it means round -1.
NULL_ROUND_TEXT = "<null>"

# Payload key spellings per game key: snake case first, then camel case.
GAME_ID_KEYS = ("game_id", "gameId")
GAME_MODE_KEYS = ("game_type", "GameType")
ROUND_ID_KEYS = ("round_id", "roundId")

# Ad-type bands of the in-game ad-show event.
INTERSTITIAL_AD_TYPES = (400, 500)  # [400, 500)
REWARDED_AD_TYPE_MIN = 500

# The fourteen request, bidder and creative dimensions of the exchange funnel.
FUNNEL_DIMENSIONS = (
    "pid", "p_type", "dsp_id", "dsp_name", "dsp_g_name", "tagid", "country", "os",
    "bundle_id", "ver_n", "ad_type", "adomain", "devicetype", "crid",
)
# The request-side dimensions a bid inherits from its request.
REQUEST_DIMENSIONS = ("pid", "p_type", "country", "os", "bundle_id", "ver_n", "devicetype")
# Bid fields read from each element of a request's bid list.
BID_FIELDS = ("dsp_id", "dsp_name", "dsp_g_name", "tagid", "ad_type", "adomain", "crid")
WIN_CODE = 10000

# Client-clock acceptance window around the arrival day, in days.
ACCEPT_DAYS_BACK = 15
ACCEPT_DAYS_AHEAD = 2

# Default restatement lag in days.
RESTATEMENT_LAG_DAYS = 9

# Number of stable player shards for splitting a day's move work.
PLAYER_SHARDS = 10

# Silence after which a player's next event starts a new visit.
VISIT_PAUSE_MS = 30 * 60 * 1000
