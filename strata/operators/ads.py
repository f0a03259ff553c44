"""Exchange funnel: bids, impressions and clicks per hour and funnel dimensions.

Plan shape: each log is deduplicated with a top-1-per-key window (Spark adds a
partial per-partition limit before the shuffle), then the three measure sets
are unioned with a tag and aggregated once on (hour, 14 dimensions).  One
aggregate replaces three aggregates and two 16-key joins, grouping treats NULL
dimensions as equal (the null-safe match), and partial aggregation runs before
the only shuffle on the dimensions.  A hot placement is just a heavy group for
the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import config
from strata.sources.schemas import BID, CORRUPT

DIMS = list(config.FUNNEL_DIMENSIONS)
HOUR = ["dt", "hour"]
REVENUE = "decimal(18,9)"


def bid_rows(requests: DataFrame, keep_ts: bool = False) -> DataFrame:
    """One row per element of each request's bid list (position is 0-based).
    Elements that are not a JSON object give NULL bid fields."""
    ex = requests.select(
        "event_id", "ts", "rid", "dt", "hour", *config.REQUEST_DIMENSIONS,
        F.posexplode("bid_info").alias("position", "_bid"),
    )
    b = F.from_json(F.col("_bid"), BID)
    ok = b.isNotNull() & b[CORRUPT].isNull()
    bid = lambda k: F.when(ok, b[k])
    cols = [
        "event_id", F.col("position").cast("int").alias("position"), "rid", "dt", "hour",
        *config.REQUEST_DIMENSIONS,
        bid("index").try_cast("int").alias("idx"),
        *[bid(k).alias(k) for k in config.BID_FIELDS],
        bid("fill").try_cast("int").alias("fill"),
        bid("ret_code").try_cast("int").alias("ret_code"),
    ]
    if keep_ts:
        cols += ["ts", ok.alias("parsed")]
    return ex.select(*cols)


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Top-1 row per key by a total order (Catalyst adds a partial group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def funnel_bids(requests: DataFrame) -> DataFrame:
    """Parsable bids, one per (hour, rid, index): the first by (ts, event_id, position).

    Requests are hash-partitioned on (dt, hour, rid) before their bid lists are
    exploded and parsed: fewer rows cross the shuffle, parsing runs on the
    reduce side, and the per-bid window key contains the partition key, so the
    deduplication needs no second shuffle."""
    rows = bid_rows(requests.repartition(*HOUR, "rid"), keep_ts=True).where(F.col("parsed"))
    return first_per_key(rows, HOUR + ["rid", "idx"], ["ts", "event_id", "position"])


def dedup_ad_events(events: DataFrame) -> DataFrame:
    """One impression (or click) per (rid, dt, hour): the earliest by (ts, event_id)."""
    return first_per_key(events, ["rid"] + HOUR, ["ts", "event_id"])


def ecpm_value(ecpm: Column) -> Column:
    return F.coalesce(ecpm.try_cast(REVENUE), F.lit(0).cast(REVENUE))


def bid_counts(requests: DataFrame) -> DataFrame:
    bids = funnel_bids(requests)
    return bids.groupBy(*HOUR, *DIMS).agg(
        F.count("rid").alias("requests"),
        F.count_if(F.col("fill") == 1).alias("fills"),
        F.count_if(F.col("ret_code") == config.WIN_CODE).alias("wins"),
    )


def _as_funnel_dims(df: DataFrame) -> list[Column]:
    return [F.col("dsp_group_id").alias("dsp_g_name") if d == "dsp_g_name" else F.col(d) for d in DIMS]


def impression_revenue(impressions: DataFrame) -> DataFrame:
    imps = dedup_ad_events(impressions)
    dims = [d if d != "dsp_g_name" else "dsp_group_id" for d in DIMS]
    return imps.groupBy(*HOUR, *dims).agg(
        F.count(F.lit(1)).alias("impressions"),
        (F.sum(ecpm_value(F.col("ecpm"))) / 1000).cast(REVENUE).alias("revenue"),
    )


def click_counts(clicks: DataFrame) -> DataFrame:
    dims = [d if d != "dsp_g_name" else "dsp_group_id" for d in DIMS]
    return dedup_ad_events(clicks).groupBy(*HOUR, *dims).agg(F.count(F.lit(1)).alias("clicks"))


def funnel_measures(requests: DataFrame, impressions: DataFrame, clicks: DataFrame,
                    window: Column | None = None) -> DataFrame:
    """Tagged union of bid, impression and click measures keyed by (time, dims).

    ``window`` replaces the arrival hour by an event-time column when given."""
    zero, zero_rev = F.lit(0).cast("bigint"), F.lit(0).cast(REVENUE)
    bids = funnel_bids(requests) if window is None else requests
    imps = dedup_ad_events(impressions) if window is None else impressions
    clks = dedup_ad_events(clicks) if window is None else clicks
    time = HOUR if window is None else [window.alias("window_start")]

    def tcols(df):
        return [F.col(c) for c in HOUR] if window is None else [window.alias("window_start")]

    b = bids.select(*tcols(bids), *[F.col(d) for d in DIMS], F.lit(1).cast("bigint").alias("requests"),
                    (F.col("fill") == 1).cast("bigint").alias("fills"),
                    (F.col("ret_code") == config.WIN_CODE).cast("bigint").alias("wins"),
                    zero.alias("impressions"), zero.alias("clicks"), zero_rev.alias("revenue"))
    i = imps.select(*tcols(imps), *_as_funnel_dims(imps), zero.alias("requests"), zero.alias("fills"),
                    zero.alias("wins"), F.lit(1).cast("bigint").alias("impressions"), zero.alias("clicks"),
                    ecpm_value(F.col("ecpm")).alias("revenue"))
    c = clks.select(*tcols(clks), *_as_funnel_dims(clks), zero.alias("requests"), zero.alias("fills"),
                    zero.alias("wins"), zero.alias("impressions"), F.lit(1).cast("bigint").alias("clicks"),
                    zero_rev.alias("revenue"))
    return b.unionByName(i).unionByName(c), time


def hourly_ad_funnel(requests: DataFrame, impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Bids, fills, wins, impressions, clicks and revenue per arrival hour and
    dimension tuple having at least one bid."""
    measures, _ = funnel_measures(requests, impressions, clicks)
    agg = measures.groupBy(*HOUR, *DIMS).agg(
        F.sum("requests").alias("requests"), F.sum("fills").alias("fills"), F.sum("wins").alias("wins"),
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        (F.sum("revenue") / 1000).cast(REVENUE).alias("revenue"),
    )
    return agg.where(F.col("requests") > 0).select(
        *HOUR, *DIMS, "requests", "fills", "wins", "impressions", "clicks", "revenue")


def bidder_daily_report(funnel: DataFrame) -> DataFrame:
    """Daily totals per bidder with fill, win and click-through rates."""
    agg = funnel.groupBy("dt", "dsp_id").agg(
        *[F.sum(c).alias(c) for c in ("requests", "fills", "wins", "impressions", "clicks")],
        F.sum("revenue").cast(REVENUE).alias("revenue"))

    def rate(n, d):
        return F.round(F.try_divide(F.col(n).cast("double"), F.col(d).cast("double")), 6)

    return agg.select("dt", "dsp_id", "requests", "fills", "wins", "impressions", "clicks", "revenue",
                      rate("fills", "requests").alias("fill_rate"), rate("wins", "fills").alias("win_rate"),
                      rate("clicks", "impressions").alias("ctr"))


def top_creatives_daily(impressions: DataFrame, clicks: DataFrame, k: int = 10) -> DataFrame:
    """The k creatives with most impressions per day, with clicks and revenue."""
    imps = dedup_ad_events(impressions).where(F.col("crid").isNotNull())
    ci = imps.groupBy("dt", "crid").agg(F.count(F.lit(1)).alias("impressions"),
                                        (F.sum(ecpm_value(F.col("ecpm"))) / 1000).cast(REVENUE).alias("revenue"))
    w = Window.partitionBy("dt").orderBy(F.col("impressions").desc(), F.col("crid"))
    top = ci.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    cc = dedup_ad_events(clicks).where(F.col("crid").isNotNull()).groupBy("dt", "crid").agg(
        F.count(F.lit(1)).alias("clicks"))
    return top.join(cc, ["dt", "crid"], "left").select(
        "dt", F.col("rank").cast("int").alias("rank"), "crid", "impressions",
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"), "revenue")


def counted_bids(bid_info: Column) -> Column:
    """A request's parsable bids, the first of each index; a missing index is one index."""
    bids = F.filter(F.transform(bid_info, lambda text: F.from_json(text, BID)),
                    lambda b: b.isNotNull() & b[CORRUPT].isNull())
    index = F.transform(bids, lambda b: F.coalesce(b["index"].try_cast("int").cast("string"), F.lit("")))
    return F.filter(bids, lambda b, i: F.array_position(index, F.get(index, i)) == i + 1)


def request_wide(requests: DataFrame, impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """One row per request id of any log, from auction to click, across hours.

    The earliest row by (ts, event_id) of each log counts.  The three logs meet in
    one aggregate on the request id, so repeated rows of a busy id are reduced
    before the only shuffle, and bid lists are parsed for the rows that are left."""
    fields = {"dt": "string", "hour": "string", "pid": "string", "ts": "timestamp", "event_id": "bigint",
              "bid_info": "array<string>", "dsp_id": "string", "crid": "string", "ecpm": "string"}

    def tagged(log: DataFrame, name: str) -> DataFrame:
        cols = [(F.col(c) if c in log.columns else F.lit(None).cast(t)).alias(c) for c, t in fields.items()]
        return log.select("rid", F.lit(name).alias("log"), F.struct(*cols).alias("e"))

    logs = tagged(requests, "request").unionByName(tagged(impressions, "impression")).unionByName(tagged(clicks, "click"))
    order = F.struct("e.ts", "e.event_id")
    rows = logs.groupBy("rid").agg(*[F.min_by("e", F.when(F.col("log") == name, order)).alias(name)
                                     for name in ("request", "impression", "click")])
    rows = rows.select("*", F.explode(F.array(counted_bids(F.col("request.bid_info")))).alias("bids"))
    first = F.coalesce("request", "impression", "click")
    win = F.get(F.filter("bids", lambda b: b["ret_code"].try_cast("int") == config.WIN_CODE), 0)
    return rows.select(
        "rid", first["dt"].alias("dt"), first["hour"].alias("hour"), first["pid"].alias("pid"),
        F.col("request.ts").alias("request_ts"),
        F.when(F.col("bids").isNotNull(), F.size("bids")).cast("bigint").alias("bids"),
        F.when(F.col("bids").isNotNull(), F.size(F.filter("bids", lambda b: b["fill"].try_cast("int") == 1)))
        .cast("bigint").alias("fills"),
        win["dsp_id"].alias("win_dsp_id"), win["crid"].alias("win_crid"),
        F.col("impression.ts").alias("impression_ts"), F.col("impression.dsp_id").alias("show_dsp_id"),
        F.col("impression.crid").alias("show_crid"),
        F.when(F.col("impression").isNotNull(), ecpm_value(F.col("impression.ecpm")) / 1000).cast(REVENUE).alias("revenue"),
        F.col("click.ts").alias("click_ts"))
