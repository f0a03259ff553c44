"""Raw client events: copies, platforms, client clocks, arrival bands and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import config
from strata.functions.events import finite_number, first_copy_order, game_keys, parse_payload, payload_ok, utc_date_of_ms


def dedup_game_events(raw: DataFrame) -> DataFrame:
    """The earliest-arriving copy of each event (smallest dt, hour; ties by
    client time, so the choice is deterministic even for inconsistent copies)."""
    w = Window.partitionBy("uuid").orderBy(*first_copy_order())
    first = raw.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return first.select("uuid", "distinct_id", "event_name", "properties", "event_timestamp", "dt", "hour")


def unify_platforms(raw: DataFrame) -> DataFrame:
    """One event schema for payload-only and promoted-column rows, with a platform."""
    w = Window.partitionBy("uuid").orderBy(*first_copy_order())
    first = raw.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    p = parse_payload(F.col("properties"))
    keys = game_keys(F.col("game_id"), F.col("game_type"), F.col("round_id"), p)
    return first.select(
        "uuid", F.lower("os").alias("platform"), F.col("distinct_id").alias("player_id"), "event_name",
        keys["game_id"].alias("game_id"), keys["game_mode"].alias("game_mode"), keys["round_id"].alias("round_id"),
        F.timestamp_millis("event_timestamp").alias("event_ts"), "dt", "hour")


def accept_event_dates(raw: DataFrame, back: int = config.ACCEPT_DAYS_BACK,
                       ahead: int = config.ACCEPT_DAYS_AHEAD) -> DataFrame:
    """Every row with lag_days = dt - UTC event date and whether the lag is in
    [-ahead, back]; a NULL client time is rejected."""
    lag = F.datediff(F.to_date("dt"), utc_date_of_ms(F.col("event_timestamp")))
    return raw.withColumn("lag_days", lag).withColumn(
        "accepted", F.coalesce((F.col("lag_days") >= -ahead) & (F.col("lag_days") <= back), F.lit(False)))


def hour_band(hour) -> "F.Column":
    return (F.floor(hour.cast("int") / 8) + 1).cast("int")


def hour_band_counts(raw: DataFrame) -> DataFrame:
    """Distinct events per arrival day, eight-hour band and event name."""
    return raw.groupBy("dt", hour_band(F.col("hour")).alias("band"), "event_name").agg(
        F.count_distinct("uuid").alias("events"))


def shard_of(player) -> "F.Column":
    """Stable shard 1..10 of a player id (Murmur3 hash, fixed seed)."""
    return (F.pmod(F.hash(player).cast("bigint"), F.lit(config.PLAYER_SHARDS)) + 1).cast("int")


def player_shards(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("distinct_id").alias("player_id")).distinct().select(
        "player_id", shard_of(F.col("player_id")).alias("shard"))


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Events per event day and lateness in days, with the cumulative share."""
    first = dedup_game_events(raw)
    d = first.select(utc_date_of_ms(F.col("event_timestamp")).alias("event_day"), "dt").withColumn(
        "late_days", F.datediff(F.to_date("dt"), F.col("event_day")))
    c = d.groupBy("event_day", "late_days").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("event_day").orderBy("late_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wt = Window.partitionBy("event_day")
    return c.select("event_day", F.col("late_days").cast("int"), "events",
                    F.round(F.sum("events").over(w) / F.sum("events").over(wt), 6).alias("cum_share"))


def accepted_first_copies(raw: DataFrame) -> DataFrame:
    """One row per uuid of the events with a credible client clock: the first to arrive."""
    order = ["dt", "hour", "event_timestamp", "distinct_id", "event_name", "properties"]
    copies = Window.partitionBy("uuid").orderBy(*[F.asc_nulls_last(c) for c in order])
    accepted = accept_event_dates(raw).where("accepted")
    return accepted.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1).drop("_copy", "lag_days", "accepted")


def paid_revenue(p: Column) -> Column:
    """In-game ad revenue of an event with payload ``p``; NULL for events that bring none."""
    name, kind = F.col("event_name"), F.lower(F.trim(p["adFormat"])).isin("inter", "rewarded")
    paid = (name == config.BANNER_REVENUE_EVENT) | (name.isin(*config.MEDIATION_REVENUE_EVENTS) & kind)
    return F.when(paid, finite_number(p["revenue"]))


def player_visits(raw: DataFrame, pause_ms: int = config.VISIT_PAUSE_MS) -> DataFrame:
    """Each player's events, parted where the player was silent for more than a pause.

    Events are first joined to runs within six hours of one player, each run then one
    row; only these rows meet for a player, however many events there are."""
    p = F.col("p")
    ev = accepted_first_copies(raw).where("distinct_id IS NOT NULL").select("*", F.explode(F.array(parse_payload(F.col("properties")))).alias("p"))
    keys = game_keys(F.col("game_id"), F.col("game_type"), F.col("round_id"), p)
    ev = ev.select(
        F.col("distinct_id").alias("player_id"), F.col("event_timestamp").alias("ms"), F.floor(F.col("event_timestamp") / 21_600_000).alias("part"),
        F.when(keys["game_id"].isNotNull(), F.struct(keys["game_id"].alias("game_id"), keys["game_mode"].alias("game_mode"))).alias("game"),
        (F.col("event_name") == config.MOVE_EVENT).cast("long").alias("moves"), paid_revenue(p).alias("revenue"),
    )

    def numbered(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        """Add no, which grows by one with every row that starts after a pause."""
        by_time = Window.partitionBy(*keys).orderBy(start, end)
        silent = F.col(start) - F.lag(end).over(by_time) > pause_ms
        return rows.withColumn("_new", F.coalesce(silent, F.lit(True)).cast("int")).withColumn("no", F.sum("_new").over(by_time))

    runs = numbered(ev, ["player_id", "part"], "ms", "ms").groupBy("player_id", "part", "no").agg(
        F.min("ms").alias("start"), F.max("ms").alias("end"), F.count(F.lit(1)).alias("events"), F.collect_set("game").alias("games"),
        F.sum("moves").alias("moves"), F.sum("revenue").alias("revenue")).drop("no")
    return numbered(runs, ["player_id"], "start", "end").groupBy("player_id", F.col("no").cast("int").alias("visit_no")).agg(
        F.timestamp_millis(F.min("start")).alias("visit_start"), F.timestamp_millis(F.max("end")).alias("visit_end"),
        F.sum("events").alias("events"), F.size(F.array_distinct(F.flatten(F.collect_list("games")))).cast("long").alias("games"),
        F.sum("moves").alias("moves"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def player_retention(raw: DataFrame) -> DataFrame:
    """Returning players and revenue to date per first-seen day and days since.

    Events are reduced to one row per player and day before players are placed in
    the cohort of their first day.  Only revenue events keep their payload."""
    revenue_events = [*config.MEDIATION_REVENUE_EVENTS, config.BANNER_REVENUE_EVENT]
    ev = accepted_first_copies(raw.withColumn("properties", F.when(F.col("event_name").isin(revenue_events), F.col("properties"))))
    days = ev.groupBy("distinct_id", utc_date_of_ms(F.col("event_timestamp")).alias("day")).agg(
        F.sum(paid_revenue(parse_payload(F.col("properties")))).alias("revenue"))
    days = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("distinct_id")))
    active = days.groupBy("cohort_day", "day").agg(F.count(F.lit(1)).alias("returned"), F.sum("revenue").alias("revenue"))
    # From here on there is at most one row for each pair of days.
    cohorts = active.withColumn("last_day", F.max("day").over(Window.partitionBy(F.lit(0)))).where(
        F.col("day") == F.col("cohort_day")).select("cohort_day", F.col("returned").alias("players"),
                                                    F.explode(F.sequence("cohort_day", "last_day")).alias("day"))
    to_date = Window.partitionBy("cohort_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    returned = F.coalesce("returned", F.lit(0))
    return cohorts.join(active, ["cohort_day", "day"], "left").select(
        "cohort_day", F.datediff("day", "cohort_day").alias("day_no"), "players", returned.alias("returned"),
        F.round(returned / F.col("players"), 6).alias("return_share"),
        F.sum(F.coalesce("revenue", F.lit(0.0))).over(to_date).alias("revenue_to_date"))


def client_event_status(raw: DataFrame, back: int = config.ACCEPT_DAYS_BACK,
                        ahead: int = config.ACCEPT_DAYS_AHEAD) -> DataFrame:
    """Each row with status 'accepted', 'bad_payload' or 'bad_date'."""
    ok = payload_ok(parse_payload(F.col("properties")))
    lag = F.datediff(F.to_date("dt"), utc_date_of_ms(F.col("event_timestamp")))
    in_window = F.coalesce((lag >= -ahead) & (lag <= back), F.lit(False))
    return raw.withColumn("status", F.when(~F.coalesce(ok, F.lit(False)), F.lit("bad_payload"))
                          .when(~in_window, F.lit("bad_date")).otherwise(F.lit("accepted")))
