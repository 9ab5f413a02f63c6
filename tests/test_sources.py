"""Pages, packets and payloads built in the test, odd shapes included."""

from __future__ import annotations

import datetime as dt
import json
from tickerlake.sources import payloads as P
from tickerlake.sources.history import history, read_parquet_snapshots

# Made-up quote page for the test: a header row, a full row, a short row, entities and padding.
PAGE = """<html><body><table class="other">no</table>
<table class="markets-table any-other-class">
  <tr><th>Symbol</th><th>Price</th></tr>
  <tr><td><b>BTC-USD</b> Bitcoin USD</td><td>57,123.45 +120.10 (+0.21%)</td>
      <td></td><td></td><td></td><td>1.128T</td><td>31.2B</td><td></td><td></td><td>19.75M</td></tr>
  <tr><td>AT&amp;T-USD  Tee&nbsp;Coin  USD</td><td>--</td></tr>
  <tr><td>
     ABC12345-USD Alpha   USD
  </td><td> 1.5 </td><td/><td/><td/><td> 2k </td><td>&nbsp;3.1M&nbsp;</td></tr>
</table></body></html>"""
NO_TABLE = "<html><body><h1>Too Many Requests</h1></body></html>"


def pages(spark):
    fetched = dt.datetime(2024, 9, 12, 0, 31, 5)
    rows = [(1, fetched, "u", PAGE), (2, fetched, "u", NO_TABLE), (3, fetched, "u", PAGE.replace("markets-table", "marketsXtable"))]
    return spark.createDataFrame(rows, "page_id bigint, fetched_at timestamp, url string, html string")


def test_market_chart_pairs(spark):
    # Made-up chart payloads for the test: null values, odd elements, a rate-limit body, truncated JSON.
    body = json.dumps({"prices": [[1, 10.5], [2, None], "x", [3, 1, 2], [4, 7]], "total_volumes": [[1, 100.0]], "market_caps": [[1, 5]]})
    rows = [("a", dt.datetime(2024, 1, 1), body), ("b", dt.datetime(2024, 1, 1), '{"status": {"error_code": 429}}'), ("c", dt.datetime(2024, 1, 1), body[:40])]
    df = spark.createDataFrame(rows, "asset_id string, snapshot_ts timestamp, body string")
    got = sorted((r.asset_id, r.kind, r.seq, r.ts_ms, r.value) for r in P.explode_market_chart(df).collect())
    assert got == [("a", "price", 0, 1, 10.5), ("a", "price", 1, 2, None), ("a", "price", 4, 4, 7.0), ("a", "volume", 0, 1, 100.0)]
    assert [r.asset_id for r in P.usable_payloads(df).collect()] == ["a"]


def test_snapshot_paths_keep_their_names(spark, tmp_path):
    folder = tmp_path / "price_90_days_A B+_2025-07-01_03-00.parquet"
    spark.createDataFrame([(1000, 2.0)], "timestamp long, price double").write.parquet(str(folder))
    path = read_parquet_snapshots(spark, [str(folder)]).first().file_path
    assert path.split("/")[-2] == folder.name


def test_history_reads_each_snapshot_name_once(spark):
    good, bad = "/h/price_90_days_A B_2025-07-01_03-00.parquet/p", "/h/price_90_days_A_2025-13-01_03-00.parquet/p"
    rows = [(path, t, float(t), None) for path in (good, bad, None) for t in (1000, 2000, 2000)]
    got = history(spark.createDataFrame(rows, "file_path string, timestamp long, price double, volume double"))
    assert sorted((r.symbol, r.days, r.ts_s, r.value) for r in got.collect()) == [("A B", 90, 1, 1000.0), ("A B", 90, 2, 2000.0)]
    # the pattern is tested on distinct names, which are then joined to the points
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert -1 < plan.index("Join") < plan.index("RLIKE")
