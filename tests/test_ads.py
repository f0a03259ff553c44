"""Hand-worked exchange cases on small made-up logs (not real traffic)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.operators import ads
from strata.sources.schemas import AD_CLICKS, AD_IMPRESSIONS, AD_REQUESTS

T0 = dt.datetime(2025, 6, 2, 10, 5, tzinfo=dt.timezone.utc)


def bid(i, dsp="101", fill=1, ret=10000, crid="c1", group=None):
    # Made-up bidder response for the test.
    g = "null" if group is None else f'"{group}"'
    return (f'{{"index":{i},"dsp_id":"{dsp}","dsp_name":"b{dsp}","dsp_g_name":{g},"tagid":"t","ad_type":"banner",'
            f'"adomain":"a.test","crid":"{crid}","fill":{fill},"ret_code":{ret}}}')


def request(eid, rid, bids, ts=T0, country=None):
    return (eid, ts, rid, "pl_1", "banner", country, "ios", "app.test", "1", None, bids, "2025-06-02", "10")


def impression(eid, rid, ecpm, ts=T0, group=None, country=None, crid="c1", dsp="101"):
    return (eid, ts, rid, "pl_1", "banner", dsp, f"b{dsp}", group, "t", country, "ios", "app.test", "1", "banner",
            "a.test", None, crid, ecpm, "2025-06-02", "10")


def test_revenue_example(spark):
    imps = spark.createDataFrame([impression(1, "r1", "2.5"), impression(2, "r1", "2.5", ts=T0 + dt.timedelta(seconds=5)),
                                  impression(3, "r2", "1.5")], AD_IMPRESSIONS)
    r = ads.impression_revenue(imps).collect()
    assert len(r) == 1 and r[0].impressions == 2 and r[0].revenue == Decimal("0.004000000")


def test_funnel_null_dimensions_orphans_and_bad_bids(spark):
    reqs = spark.createDataFrame([
        request(1, "r1", [bid(0), bid(1, dsp="102", fill=0, ret=204)]),
        request(1, "r1", [bid(0), bid(1, dsp="102", fill=0, ret=204)]),   # an identical repeat
        request(2, "r2", []),                                             # no bids
        request(3, "r3", ['{"index":0,"dsp_id":', bid(1)]),               # a truncated element
    ], AD_REQUESTS)
    imps = spark.createDataFrame([impression(10, "r1", "2.0"), impression(11, "zz", "9.0", crid="orphan")], AD_IMPRESSIONS)
    clks = spark.createDataFrame([impression(20, "r1", None)[:-3] + ("2025-06-02", "10")], AD_CLICKS)
    f = ads.hourly_ad_funnel(reqs, imps, clks).collect()
    by = {(r.dsp_id, r.crid): r for r in f}
    assert set(by) == {("101", "c1"), ("102", "c1")}
    won = by[("101", "c1")]
    # r1 bid 0 and r3 bid 1 share the tuple; NULL country and bidder group match the impression's NULLs.
    assert (won.requests, won.fills, won.wins, won.impressions, won.clicks) == (2, 2, 2, 1, 1)
    assert won.revenue == Decimal("0.002000000")
    assert (by[("102", "c1")].requests, by[("102", "c1")].wins) == (1, 0)
    rows = ads.bid_rows(reqs).where(F.col("rid") == "r3").orderBy("position").collect()
    assert rows[0].dsp_id is None and rows[1].dsp_id == "101"


def sub(eid, project, hour, group="g1", crid="c1"):
    return (eid, "submit", "1", "1", "1", "l", "s", "r", "pl_1", "banner", 0, "t", group, "US", crid, project, "p",
            0, "a", None, "<html/>", "app.test", "ios", "2025-06-02", hour)
