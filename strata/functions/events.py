"""Expressions over raw client events: payload parsing, game keys and UTC dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import config
from strata.sources.schemas import CORRUPT, PAYLOAD

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def payload_order(properties: Column) -> Column:
    """A short stand-in for a payload text when copies are put in order."""
    return F.when(properties.isNotNull(), F.xxhash64(properties))


def first_copy_order(payload: Column | None = None) -> list[Column]:
    """Total order choosing the first copy of an event: earliest arrival, then
    client time, then a copy with a payload, so the choice never depends on
    row order even when copies disagree."""
    payload = payload_order(F.col("properties")) if payload is None else payload
    return [F.col("dt"), F.col("hour"), F.col("event_timestamp"), payload.asc_nulls_last(),
            F.col("event_name").asc_nulls_last(), F.col("distinct_id").asc_nulls_last()]


def parse_payload(text: Column) -> Column:
    """The payload struct: every key as text, plus the corrupt-record column."""
    return F.from_json(text, PAYLOAD)


def payload_ok(p: Column) -> Column:
    """True when the payload parsed as a JSON object."""
    return p.isNotNull() & p[CORRUPT].isNull()


def finite_number(text: Column) -> Column:
    """A number written as text; NULL for other texts, NaN and infinities."""
    number = text.try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def first_text(*cols: Column) -> Column:
    return F.coalesce(*cols)


def game_keys(promoted_game: Column, promoted_mode: Column, promoted_round: Column, p: Column) -> dict[str, Column]:
    """Game, mode and round: first non-null of promoted column, snake-case key and
    camel-case key, typed; round text '<null>' is -1, other non-numbers NULL."""
    game = first_text(promoted_game, *[p[k] for k in config.GAME_ID_KEYS])
    mode = first_text(promoted_mode, *[p[k] for k in config.GAME_MODE_KEYS])
    rnd = first_text(promoted_round, *[p[k] for k in config.ROUND_ID_KEYS])
    return {
        "game_id": game.try_cast("bigint"),
        "game_mode": mode.try_cast("int"),
        "round_id": F.when(F.trim(rnd) == config.NULL_ROUND_TEXT, F.lit(-1)).otherwise(rnd.try_cast("int")),
    }


def with_game_keys(df, payload_col: str = "p"):
    """Add player_id, game_id, game_mode and round_id to a raw event frame."""
    keys = game_keys(F.col("game_id"), F.col("game_type"), F.col("round_id"), F.col(payload_col))
    return df.withColumns({**keys, "player_id": F.col("distinct_id")})


def utc_date_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def utc_date_of_ts(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (MS_PER_DAY * 1000)).cast("int"))


def hour_start_ms(dt: Column, hour: Column) -> Column:
    """Epoch milliseconds of the start of a (dt, hour) arrival partition, in UTC."""
    return (F.unix_date(F.to_date(dt)).cast("bigint") * 24 + hour.cast("int")) * MS_PER_HOUR


def ms_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def json_text_list(text: Column) -> Column:
    """A JSON list as array<string> (numbers become their text); NULL otherwise."""
    # Most lists of cleared lines are empty, and starting a parser costs more than they do.
    return F.when(text == "[]", F.array().cast("array<string>")).otherwise(F.from_json(text, "array<string>"))


def dominant(values: Column) -> Column:
    """Most frequent entry of a list, ties to the first occurring; NULL if empty."""
    counts = F.transform(values, lambda x: F.size(F.filter(values, lambda y: y.eqNullSafe(x))))
    pos = F.array_position(counts, F.array_max(counts))
    return F.when(F.size(values) > 0, F.element_at(values, pos.cast("int")))


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys of which some may be null; a null equals a null."""
    other = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(other, same, "left").drop(*[f"_right_{k}" for k in keys])
