"""Multi-stage jobs that write tables: serving exports, partition checks,
ingestion with quarantine, schema evolution, and the daily and hourly runs.

Each function takes (spark, data_dir) plus optional parameters, writes under a
fresh run folder of the session's checkpoint location (see
``strata.sources.workspace``), and returns a DataFrame read back from what it
wrote.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import config
from strata.functions.events import utc_date_of_ms
from strata.operators import ads, creatives, games, moves
from strata.operators import events as ev_ops
from strata.operators.moves import GK
from strata.plans import telemetry_jobs
from strata.plans.ad_jobs import creative_safety_report, hourly_ad_funnel
from strata.plans.context import Telemetry
from strata.sources import catalog, client_json, sinks
from strata.sources.tables import read_table
from strata.sources.workspace import run_folder, run_table

AD_TABLES = ("ad_requests", "ad_impressions", "ad_clicks", "creative_submissions", "creative_scans", "creative_alerts")


def _first_hour(df: DataFrame) -> tuple[str, str]:
    row = df.agg(F.min(F.struct("dt", "hour")).alias("h")).first()
    if row["h"] is None:
        raise FileNotFoundError("no hour has landed")
    return row["h"]["dt"], row["h"]["hour"]


EXCHANGE_LOGS = ("ad_requests", "ad_impressions", "ad_clicks")
FUNNEL_COUNTERS = ("requests", "fills", "wins", "impressions", "clicks")
ALERT_COLUMNS = ("dt", "hour", "event_id", "event_name", "project_id", "project_name", "alert_name", "trigger_type_id",
                 "trigger_type_name", "trigger_metadata", "resp_json", "timestamp", "crid", "country")


def _export(job: str, rows: DataFrame, dt: str, hour: str, table: str | None, folder: str | None, counters=()) -> DataFrame:
    return sinks.serving_export(sinks.fill_for_serving(rows), table or run_table(job), folder or run_folder(rows.sparkSession, job),
                                dt, hour, counters)


def funnel_serving_export(spark: SparkSession, data_dir: str, dt: str | None = None, hour: str | None = None,
                          table: str | None = None, folder: str | None = None, funnel: DataFrame | None = None) -> DataFrame:
    """Publish one hour of the funnel with no NULLs to a serving table, from the
    funnel table if given."""
    if dt is None or hour is None:
        dt, hour = _first_hour(read_table(spark, data_dir, "ad_requests"))
    funnel = hourly_ad_funnel(spark, data_dir) if funnel is None else funnel
    rows = funnel.withColumn("revenue", F.col("revenue").cast("decimal(18,6)"))
    return _export("funnel_serving", rows, dt, hour, table, folder, FUNNEL_COUNTERS)


def creative_serving_export(spark: SparkSession, data_dir: str, dt: str | None = None, hour: str | None = None,
                            table: str | None = None, folder: str | None = None, report: DataFrame | None = None) -> DataFrame:
    """Publish one hour of the creative-safety report (NULL text '-', NULL numbers
    0), from the report table if given."""
    if dt is None or hour is None:
        dt, hour = _first_hour(read_table(spark, data_dir, "creative_submissions"))
    report = creative_safety_report(spark, data_dir) if report is None else report
    return _export("creative_serving", report, dt, hour, table, folder)


def alert_serving_export(spark: SparkSession, data_dir: str, dt: str | None = None, hour: str | None = None,
                         table: str | None = None, folder: str | None = None) -> DataFrame:
    """Publish one hour of creative-safety alerts (NULL text '-', NULL timestamp 0)."""
    alerts = read_table(spark, data_dir, "creative_alerts")
    if dt is None or hour is None:
        dt, hour = _first_hour(alerts)
    return _export("alert_serving", alerts.select(*ALERT_COLUMNS), dt, hour, table, folder)


def ad_request_wide(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the wide request table by (dt, hour) and return it as written."""
    logs = [read_table(spark, data_dir, name) for name in ("ad_requests", "ad_impressions", "ad_clicks")]
    wide, path = ads.request_wide(*logs), f"{folder or run_folder(spark, 'ad_request_wide')}/requests"
    sinks.overwrite_partitions(wide, path, ["dt", "hour"])
    return sinks.read_written(spark, path, wide.schema).select(*wide.columns)


def ad_partition_coverage(spark: SparkSession, data_dir: str, start: str = "2025-06-02 00",
                          end: str = "2025-06-08 23") -> DataFrame:
    """Register the ad logs in the catalog; rows landed in each per expected hour,
    and whether the hour is missing."""
    grid = catalog.hour_grid(spark, start, end)
    tables = {name: spark.table(catalog.register_log(spark, data_dir, name)).select("dt", "hour") for name in AD_TABLES}
    return catalog.partition_coverage(grid, tables)


def client_event_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Land the client log as a typed detail table by (dt, hour); rows with an
    unparsable payload or a far-off client date go to a quarantine table with
    their reason.  Returns row counts per (dt, hour, status) of what was written."""
    base = folder or run_folder(spark, "client_event_ingest")
    raw = read_table(spark, data_dir, "game_events")
    status = ev_ops.client_event_status(raw)
    accepted = status.where(F.col("status") == "accepted").drop("status")
    rejected = status.where(F.col("status") != "accepted").withColumnRenamed("status", "reason")
    sinks.overwrite_partitions(accepted, f"{base}/detail", ["dt", "hour"])
    sinks.overwrite_partitions(rejected, f"{base}/quarantine", ["dt", "hour"])
    detail = sinks.read_written(spark, f"{base}/detail", accepted.schema).groupBy("dt", "hour").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "status", F.lit("accepted"))
    rejects = sinks.read_written(spark, f"{base}/quarantine", rejected.schema).groupBy("dt", "hour", F.col("reason").alias("status")).agg(
        F.count(F.lit(1)).alias("rows"))
    return detail.unionByName(rejects).select("dt", "hour", "status", "rows")


def schema_evolution_read(spark: SparkSession, data_dir: str, cutoff_day: str = "2025-06-05") -> DataFrame:
    """Write older round partitions without deal_cost_time, add the column to the
    table definition (no rewrite), write newer days with it, read back by name."""
    base = run_folder(spark, "schema_evolution")
    name = "strata_rounds_" + base.rsplit("/", 1)[-1][:12]
    rf = telemetry_jobs.round_fact_frame(Telemetry(spark, data_dir)).select(
        "player_id", "game_id", "game_mode", "round_id", "moves", "deal_cost_time", "day")
    old = rf.where(F.col("day") < cutoff_day).drop("deal_cost_time")
    catalog.external_table(spark, name, "player_id string, game_id bigint, game_mode int, round_id int, moves int, day string",
                           f"{base}/rounds", ["day"])
    sinks.overwrite_partitions(old, f"{base}/rounds", ["day"])
    catalog.register_partitions(spark, name)
    catalog.evolve_schema(spark, name, {"deal_cost_time": "bigint"})
    new = rf.where((F.col("day") >= cutoff_day) | F.col("day").isNull())
    sinks.overwrite_partitions(new.select("player_id", "game_id", "game_mode", "round_id", "moves", "deal_cost_time", "day"),
                               f"{base}/rounds", ["day"])
    catalog.register_partitions(spark, name)
    spark.catalog.refreshTable(name)
    return spark.table(name).select("player_id", "game_id", "game_mode", "round_id", "moves", "deal_cost_time")


def _completed(spark: SparkSession, path: str) -> bool:
    """True when a stage at ``path`` was committed (its success marker exists)."""
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def _write_day_tables(t: Telemetry, base: str, day: str, stage: str, whole_day: bool = True,
                      markers: str | None = None) -> dict[str, DataFrame]:
    """Write move, revive, deal, game detail, round and game tables of the run's
    input into the partition of ``day``, whatever the times of its rows, and there
    into one partition for each player shard.  A run of the whole day leaves nothing
    of what the day held; others replace the shards that they have rows of.  What
    several tables are made of is worked out once and staged in ``stage``: the round
    measures, the rounds with their board search, and the totals of each game's events.
    With a folder for markers, a table that an earlier run completed is kept, so a
    rerun resumes after the last completed one.  Returns the tables."""
    out: dict[str, DataFrame] = {}
    moved, done = moves.move_fact(t.sequence), {}
    for name in ("move_fact", "revive_rounds", "deal_rounds", "game_detail", "round_fact", "game_fact"):
        done[name] = markers is not None and _completed(t.spark, f"{markers}/{name}")
    if not (done["round_fact"] and done["game_fact"]):
        t.rollup = t.written_rollup = sinks.stage_bucketed(t.rollup, f"{stage}/{uuid.uuid4().hex}", GK)
    rounds_ = telemetry_jobs.round_fact_frame(t)
    if not (done["round_fact"] or done["game_fact"]):
        rounds_ = sinks.stage_table(rounds_, f"{stage}/{uuid.uuid4().hex}")
    if not (done["game_detail"] or done["game_fact"]):
        t.game_events = sinks.stage_bucketed(t.game_events, f"{stage}/{uuid.uuid4().hex}", GK)
    tables = {
        "move_fact": moved, "revive_rounds": t.revives, "deal_rounds": t.deals, "game_detail": games.game_detail(t.game_events).drop("_g", "_m"),
        "round_fact": rounds_.drop(*telemetry_jobs.ROUND_INTERNALS), "game_fact": telemetry_jobs.game_fact_frame(t, rounds_),
    }
    for name, df in tables.items():
        path = f"{base}/{name}"
        df = df.withColumns({"day": F.lit(day), "shard": ev_ops.shard_of(F.col("player_id")).cast("int")})
        if not done[name]:
            if whole_day:
                sinks.overwrite_day(df, path, day, ["shard"])
            else:
                sinks.overwrite_partitions(df, path, ["day", "shard"])
            if markers is not None:
                t.spark.range(0).write.mode("overwrite").parquet(f"{markers}/{name}")
        out[name] = sinks.read_partition(t.spark, path, df.schema, day=day)
    return out


def daily_telemetry_run(spark: SparkSession, data_dir: str, day: str | None = None,
                        shard_ranges: list[tuple[int, int]] | None = None, folder: str | None = None) -> DataFrame:
    """The daily game chain for one arrival day: the day's events are staged once,
    without copies and by game (a restartable boundary), then the move, side, round and game tables are
    built from the staged rows and written into that day's partition.  Optional
    player-shard ranges select a subset of players.  Runs of several days, and of
    disjoint shard ranges, may share a folder; counts are those of the run's own
    players."""
    raw = read_table(spark, data_dir, "game_events")
    if day is None:
        day = raw.agg(F.min("dt")).first()[0]
    base = folder or run_folder(spark, "daily_telemetry")
    part, own, shards = raw.where(F.col("dt") == day), F.lit(True), "all"
    if shard_ranges:
        own = F.lit(False)
        for lo, hi in shard_ranges:
            own = own | F.col("shard").between(lo, hi)
        shards = "_".join(f"{lo}-{hi}" for lo, hi in sorted(shard_ranges))
        part = part.withColumn("shard", ev_ops.shard_of(F.col("distinct_id"))).where(own).drop("shard")
    run = f"{base}/runs/{day}/{shards}"
    stage = f"{run}/events"
    log = moves.keyed_log(part)
    staged = (sinks.read_written(spark, stage, log.schema) if _completed(spark, stage)
              else sinks.stage_bucketed(log, stage, GK))
    t = Telemetry(spark, data_dir, raw=staged)
    tables = _write_day_tables(t, f"{base}/tables", day, f"{run}/rounds", not shard_ranges, f"{run}/completed")
    rows = [(name, table.where(own).count()) for name, table in tables.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def telemetry_restatement(spark: SparkSession, data_dir: str, run_day: str | None = None,
                          lag: int = config.RESTATEMENT_LAG_DAYS, folder: str | None = None) -> DataFrame:
    """Rebuild the move, round and game tables of day D = run_day - lag from
    rows that arrived on D through run_day, for games whose first event falls on D."""
    raw = read_table(spark, data_dir, "game_events")
    if run_day is None:
        run_day = raw.agg(F.max("dt")).first()[0]
    d = (_dt.date.fromisoformat(run_day) - _dt.timedelta(days=lag)).isoformat()
    base = folder or run_folder(spark, "restatement")
    part = raw.where((F.col("dt") >= d) & (F.col("dt") <= run_day))
    run = f"{base}/restated/{d}/{uuid.uuid4().hex}"
    staged = sinks.stage_bucketed(moves.keyed_log(part), f"{run}/events", GK)
    # Only the day's games go on to the moves, rounds and searches.  They are written,
    # so that no table looks for them again among the other days' events.
    first = staged.groupBy(*GK).agg(F.min("event_timestamp").alias("_first"))
    own = first.where(utc_date_of_ms(F.col("_first")) == F.to_date(F.lit(d)))
    t = Telemetry(spark, data_dir, raw=sinks.stage_bucketed(staged.join(own, GK, "left_semi"), f"{run}/games", GK))
    tables = _write_day_tables(t, f"{base}/tables", d, f"{run}/rounds")
    rows = [(name, _dt.date.fromisoformat(d), tables[name].count()) for name in ("move_fact", "round_fact", "game_fact")]
    return spark.createDataFrame(rows, "table_name string, day date, rows bigint")


def _add_exposure(logs: dict[str, DataFrame], dt: str, hour: str, name: str, folder: str) -> DataFrame:
    """Bring the table of hourly exposure totals up to an hour and return it up to there.

    Only this hour, and landed hours that the table lacks, are counted."""
    spark = logs["ad_clicks"].sparkSession
    known = {tuple(k.split("=")[1] for k in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()} if (
        spark.catalog.tableExists(name)) else set()
    until = (F.col("dt") < dt) | ((F.col("dt") == dt) & (F.col("hour") <= hour))
    shows, clicks = (logs[n].where(until) for n in ("ad_impressions", "ad_clicks"))
    landed = shows.select("dt", "hour").union(clicks.select("dt", "hour")).distinct().collect()
    todo: dict[str, set[str]] = {dt: {hour}}
    for r in landed:
        if (r.dt, r.hour) not in known:
            todo.setdefault(r.dt, set()).add(r.hour)
    lacking = reduce(or_, [(F.col("dt") == d) & F.col("hour").isin(*hours) for d, hours in todo.items()])
    totals = creatives.exposure_history(shows.where(lacking), clicks.where(lacking))
    return sinks.publish_hours(totals, name, folder, [(d, h) for d, hours in todo.items() for h in hours]).where(until)


def hourly_ad_run(spark: SparkSession, data_dir: str, dt: str | None = None, hour: str | None = None,
                  tables: str | None = None, folder: str | None = None) -> DataFrame:
    """The hourly ad chain: register the landed logs, build the funnel hour and
    export it, then build and export the safety report, and export the alerts.

    Every output is built once, replaces only its hour, and is exported from the
    table written.  Runs that share ``tables`` (a name prefix) and ``folder`` fill
    the same tables and count each hour's exposure once.  The exchange logs must
    have landed; an hour may have no submissions, scans or alerts.  Without an
    hour, the first one with all exchange logs is run."""
    logs = {name: spark.table(catalog.register_log(spark, data_dir, name)) for name in AD_TABLES}
    if dt is None or hour is None:
        dt, hour = _first_hour(reduce(DataFrame.intersect, [logs[n].select("dt", "hour") for n in EXCHANGE_LOGS]))
    for name in EXCHANGE_LOGS:
        if sinks.of_hour(logs[name], dt, hour).isEmpty():
            raise FileNotFoundError(f"{name} of {dt} {hour} have not landed")
    base, prefix = folder or run_folder(spark, "hourly_ad"), tables or run_table("hourly_ad")

    def written(name: str, rows: DataFrame) -> DataFrame:
        return sinks.of_hour(sinks.publish_hours(rows, f"{prefix}_{name}", f"{base}/{name}", [(dt, hour)]), dt, hour)

    def place(name: str) -> dict[str, str]:
        return {"table": f"{prefix}_{name}", "folder": f"{base}/{name}"}

    exchange = [sinks.of_hour(logs[n], dt, hour) for n in EXCHANGE_LOGS]
    funnel = written("funnel", ads.hourly_ad_funnel(*exchange))
    served = funnel_serving_export(spark, data_dir, dt, hour, **place("funnel_serving"), funnel=funnel)
    exposure = _add_exposure(logs, dt, hour, f"{prefix}_exposure", f"{base}/exposure")
    report = written("safety_report", creatives.creative_safety_report(
        *[sinks.of_hour(logs[n], dt, hour) for n in ("creative_submissions", "creative_scans")], logs["creative_alerts"], exposure))
    creatives_served = creative_serving_export(spark, data_dir, dt, hour, **place("safety_serving"), report=report)
    alerts_served = alert_serving_export(spark, data_dir, dt, hour, **place("alert_serving"))
    outputs = {"hourly_ad_funnel": funnel, "funnel_serving_export": served, "creative_safety_report": report,
               "creative_serving_export": creatives_served, "alert_serving_export": alerts_served}
    return spark.createDataFrame([(name, rows.count()) for name, rows in outputs.items()], "table_name string, rows bigint")


def client_json_load(spark: SparkSession, path: str, tables: str | None = None, folder: str | None = None) -> DataFrame:
    """Load hour folders of client JSON lines into a detail table and a quarantine.

    ``path`` holds folders dt=.../hour=... of text files with one event a line.
    Accepted events go to ``<tables>_detail``; corrupt lines, with their text, and
    events of far-off dates go to ``<tables>_quarantine``.  Loading an hour again
    replaces that hour in both.  Returns what was loaded, one row for each line."""
    base, prefix = folder or run_folder(spark, "client_json"), tables or run_table("client_json")
    events = sinks.stage_table(client_json.client_events(client_json.client_lines(spark, path)),
                               f"{base}/staging/{uuid.uuid4().hex}")
    hours = [(r.dt, r.hour) for r in events.select("dt", "hour").distinct().collect()]
    accepted = F.col("status") == "accepted"
    detail = sinks.publish_hours(events.where(accepted).drop("line"), f"{prefix}_detail", f"{base}/detail", hours)
    rejected = sinks.publish_hours(events.where(~accepted), f"{prefix}_quarantine", f"{base}/quarantine", hours)
    loaded = detail.unionByName(rejected.drop("line"))
    return loaded.join(F.broadcast(spark.createDataFrame(hours, "dt string, hour string")), ["dt", "hour"], "left_semi")
