"""Reports over the shop clickstream, app-marketing events and ad clicks.

A page view is a ``behavior_log`` row whose ``behavior`` is exactly ``'pv'``.
Whole-row copies share ``seq`` and count once.  Grouping columns are kept
exactly as stored and as separate columns (never joined into one string).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ranking import top_n
from tidewater.operators.scan import Running, neighbors, number_bucket, running
from tidewater.operators.windows import session_windows, sliding_aggregate
from tidewater.session import job_folder
from tidewater.sources.tables import behavior_log, read_table

SEQ_BUCKET = 100_000


def page_views(spark: SparkSession, data_dir: str, columns=("user_id", "item_id", "ts", "seq")) -> DataFrame:
    """Page-view rows; the behaviour filter and projection reach the Parquet scan."""
    return behavior_log(spark, data_dir, ["behavior", *columns]).filter(F.col("behavior") == "pv").select(*columns)


def page_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total page views (distinct ``seq`` among page-view rows)."""
    return page_views(spark, data_dir, ("seq",)).agg(F.count_distinct("seq").alias("pv"))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct users with at least one page view."""
    return page_views(spark, data_dir, ("user_id",)).agg(F.count_distinct("user_id").alias("uv"))


def unique_visitors_running(spark: SparkSession, data_dir: str, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """After each page view in log order, the number of distinct users seen so far.

    A user's first page view is found with a grouped minimum; the trace is
    then a global prefix count of first views over ``seq``.  First views are
    merged into the stream as marker rows, so no join by user is needed and a
    very active user costs nothing extra.
    """
    pv = page_views(spark, data_dir, ("user_id", "seq"))
    firsts = pv.groupBy("user_id").agg(F.min("seq").alias("seq")).select(
        "seq", "user_id", F.lit(0).alias("__row"), F.lit(1).alias("__first")
    )
    rows = pv.dropDuplicates(["seq"]).select("seq", "user_id", F.lit(1).alias("__row"), F.lit(0).alias("__first"))
    merged = firsts.unionByName(rows)
    traced = running(merged, [], ["seq", "__row"], number_bucket(F.col("seq"), seq_bucket), {"uv": Running("sum", F.col("__first"))})
    return traced.filter(F.col("__row") == 1).select("seq", "user_id", F.col("uv").cast("long").alias("uv"))


def pv_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per clock hour of event time (``window_start`` in epoch seconds)."""
    pv = page_views(spark, data_dir, ("ts", "seq"))
    hour = F.col("ts") - F.pmod(F.col("ts"), F.lit(3600))
    return pv.groupBy(hour.alias("window_start")).agg(F.count_distinct("seq").alias("pv"))


def uv_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors per clock hour of event time."""
    pv = page_views(spark, data_dir, ("user_id", "ts"))
    hour = F.col("ts") - F.pmod(F.col("ts"), F.lit(3600))
    return pv.groupBy(hour.alias("window_start")).agg(F.count_distinct("user_id").alias("uv"))


def hot_items_sliding(spark: SparkSession, data_dir: str, size: int = 3600, slide: int = 300, n: int = 3) -> DataFrame:
    """The ``n`` most viewed items per one-hour window sliding every five minutes.

    Views are counted per (item, five-minute pane) before each pane is copied
    into the twelve windows that cover it.
    """
    pv = page_views(spark, data_dir, ("item_id", "ts", "seq")).dropDuplicates(["seq"])
    counts = sliding_aggregate(pv, ["item_id"], F.col("ts"), size, slide, {"ct": ("count", F.lit(1))})
    ranked = top_n(counts, ["window_end"], [F.col("ct").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", "item_id", "ct", "rnk")


def unique_visitors_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors per UTC day (HyperLogLog++ sketch, relative error ``rsd``)."""
    pv = page_views(spark, data_dir, ("user_id", "ts"))
    day = F.col("ts") - F.pmod(F.col("ts"), F.lit(86400))
    return pv.groupBy(day.alias("day_start")).agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("uv"))


def marketing_channel_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (channel, behavior) as stored; nulls form their own groups."""
    df = read_table(spark, data_dir, "marketing_events", ["channel", "behavior"])
    return df.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("cnt"))


def marketing_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per behavior across channels."""
    df = read_table(spark, data_dir, "marketing_events", ["behavior"])
    return df.groupBy("behavior").agg(F.count(F.lit(1)).alias("cnt"))


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per (province, ad) as stored."""
    df = read_table(spark, data_dir, "ad_clicks", ["province", "ad_id"])
    return df.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("cnt"))


def ad_click_fraud(spark: SparkSession, data_dir: str, folder: str | None = None, most_clicks: int = 10) -> DataFrame:
    """Daily clicks per ad, with and without the users who clicked it more than ``most_clicks`` times that day.

    Those users are written with their number of clicks to the table ``alerts`` under ``folder``.  Clicks are counted per
    user first, so an ad with very many clicks is spread over its users.
    """
    folder = folder or job_folder(spark, "ad_click_fraud")
    day = F.col("ts") - F.pmod("ts", F.lit(86_400))
    clicks = read_table(spark, data_dir, "ad_clicks", ["user_id", "ad_id", "ts"])
    counted = clicks.groupBy(day.alias("day_start"), "ad_id", "user_id").agg(F.count(F.lit(1)).alias("clicks")).checkpoint()
    flagged = F.col("clicks") > most_clicks
    counted.filter(flagged).write.parquet(f"{folder}/alerts")
    return counted.groupBy("day_start", "ad_id").agg(
        F.sum("clicks").alias("clicks"),
        F.count_if(flagged).alias("flagged_users"),
        F.sum(F.when(flagged, 0).otherwise(F.col("clicks"))).alias("valid_clicks"),
    )


def item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: how many users viewed it, then put it in the cart, then bought it, in the order of ``(ts, seq)``.

    A user's first view and last purchase bound the search, so the earliest cart row after the view decides both later
    stages.  Minima and maxima ignore repeated rows and are combined before the shuffle.
    """
    at = F.struct("ts", "seq")
    rows = behavior_log(spark, data_dir, ["item_id", "user_id", "behavior", "ts", "seq"])
    bounds = rows.filter(F.col("behavior").isin("pv", "buy")).groupBy("item_id", "user_id").agg(
        F.min(F.when(F.col("behavior") == "pv", at)).alias("viewed"), F.max(F.when(F.col("behavior") == "buy", at)).alias("bought")
    ).filter(F.col("viewed").isNotNull())
    carts = rows.filter(F.col("behavior") == "cart").select("item_id", "user_id", at.alias("cart"))
    carted = carts.join(bounds.select("item_id", "user_id", "viewed"), ["item_id", "user_id"]).filter(F.col("cart") > F.col("viewed"))
    carted = carted.groupBy("item_id", "user_id").agg(F.min("cart").alias("carted"))
    return bounds.join(carted, ["item_id", "user_id"], "left").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count("carted").alias("carters"), F.count_if(F.col("bought") > F.col("carted")).alias("buyers")
    )


def next_item_recommendations(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """For each item the ``n`` other items that visitors most often view next.

    Steps from view to view are found per user inside hours of event time, so a crawler's views spread over tasks.
    """
    order, hour = ["ts", "seq"], number_bucket(F.col("ts"), 3600)
    views = neighbors(page_views(spark, data_dir), ["user_id"], order, hour, F.col("item_id"), lead=1, distinct_on=["seq"])
    steps = views.select("item_id", F.col("next_vals")[0].alias("next_item")).filter("next_item <> item_id")
    counted = steps.groupBy("item_id", "next_item").agg(F.count(F.lit(1)).alias("ct"))
    return top_n(counted, ["item_id"], [F.col("ct").desc(), F.col("next_item").asc()], n).select("item_id", "next_item", "ct", "rnk")


def visits(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """``(user_id, first_ts, last_ts, n, views, buys)``: a user's known actions at most ``gap`` seconds apart form a visit."""
    actions = behavior_log(spark, data_dir, ["user_id", "behavior", "ts", "seq"]).filter(F.col("behavior").isin("pv", "cart", "fav", "buy"))
    is_ = lambda behavior: ("sum", (F.col("behavior") == behavior).cast("long"))
    counts = {"n": ("count", F.lit(1)), "views": is_("pv"), "buys": is_("buy")}
    found = session_windows(actions.dropDuplicates(["seq"]), ["user_id"], "ts", gap, 12 * 3600, counts)
    return found.select("user_id", F.col("session_start").alias("first_ts"), (F.col("session_end") - gap).alias("last_ts"), *counts)


def visit_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the table of visits to ``folder`` and report on them by the UTC day on which they start."""
    folder = folder or job_folder(spark, "visits")
    visits(spark, data_dir).write.parquet(folder)
    first = F.col("first_ts")
    return spark.read.parquet(folder).groupBy((first - F.pmod(first, F.lit(86_400))).alias("day_start")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("user_id").alias("visitors"),
        F.count_if((F.col("n") == 1) & (F.col("views") == 1)).alias("bounces"),
        F.count_if(F.col("buys") > 0).alias("buying_visits"),
        F.avg(F.col("last_ts") - first).alias("avg_seconds"),
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the visitors first seen on a UTC day, how many view a page on each later day."""
    day = F.col("ts") - F.pmod(F.col("ts"), F.lit(86_400))
    active = page_views(spark, data_dir, ("user_id", "ts")).select("user_id", day.alias("day")).distinct()
    joined = active.join(active.groupBy("user_id").agg(F.min("day").alias("first_day")), "user_id")
    later = ((F.col("day") - F.col("first_day")) / 86_400).cast("int")
    counted = joined.groupBy("first_day", later.alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))
    all_ = counted.filter("days_later = 0").select("first_day", F.col("visitors").alias("__all"))
    return counted.join(all_, "first_day").select("first_day", "days_later", "visitors", (F.col("visitors") / F.col("__all")).alias("share"))


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each install to the channel of the user's latest download before it, and count those removed later.

    Downloads and installs of a user form one order in time, in which an install takes the last channel so far.
    """
    events = read_table(spark, data_dir, "marketing_events", ["user_id", "behavior", "channel", "ts"])
    known = (F.col("behavior") == "install") | ((F.col("behavior") == "download") & F.col("channel").isNotNull())
    source = F.when(F.col("behavior") == "download", F.col("channel"))
    order = ["ts", F.col("behavior").asc(), F.col("channel").desc()]  # downloads first, and of equal times the first channel last
    credited = running(events.filter(known), ["user_id"], order, number_bucket(F.col("ts"), 3_600_000), {"source": Running("last", source)})
    removals = events.filter(F.col("behavior") == "uninstall").groupBy("user_id").agg(F.max("ts").alias("removed_at"))
    installs = credited.filter(F.col("behavior") == "install").join(removals, "user_id", "left")
    return installs.groupBy(F.col("source").alias("channel")).agg(F.count(F.lit(1)).alias("installs"), F.count_if(F.col("removed_at") > F.col("ts")).alias("removed"))


NEXT_ITEM_RECOMMENDATIONS_SQL = """
WITH v AS (SELECT DISTINCT ON (seq) * FROM behavior_log WHERE behavior = 'pv'),
s AS (SELECT item_id, LEAD(item_id) OVER (PARTITION BY user_id ORDER BY ts, seq) AS next_item FROM v),
c AS (SELECT item_id, next_item, COUNT(*) AS ct FROM s WHERE next_item <> item_id GROUP BY 1, 2)
SELECT item_id, next_item, ct, CAST(ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY ct DESC, next_item) AS INTEGER) AS rnk
FROM c QUALIFY rnk <= 3"""

VISIT_REPORT_SQL = """
WITH a AS (SELECT DISTINCT ON (seq) * FROM behavior_log WHERE behavior IN ('pv', 'cart', 'fav', 'buy')),
g AS (SELECT *, CASE WHEN ts - LAG(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) <= 1800 THEN 0 ELSE 1 END AS s FROM a),
n AS (SELECT *, SUM(s) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM g),
v AS (SELECT user_id, MIN(ts) AS first_ts, MAX(ts) AS last_ts, COUNT(*) AS n, COUNT(*) FILTER (behavior = 'pv') AS views,
             COUNT(*) FILTER (behavior = 'buy') AS buys FROM n GROUP BY user_id, visit)
SELECT first_ts - first_ts % 86400 AS day_start, COUNT(*) AS visits, COUNT(DISTINCT user_id) AS visitors,
       COUNT(*) FILTER (n = 1 AND views = 1) AS bounces, COUNT(*) FILTER (buys > 0) AS buying_visits, AVG(last_ts - first_ts) AS avg_seconds
FROM v GROUP BY 1"""

VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, ts - ts % 86400 AS day FROM behavior_log WHERE behavior = 'pv'),
f AS (SELECT *, MIN(day) OVER (PARTITION BY user_id) AS first_day FROM d),
c AS (SELECT first_day, CAST((day - first_day) // 86400 AS INTEGER) AS days_later, COUNT(*) AS visitors FROM f GROUP BY 1, 2)
SELECT *, visitors / MAX(visitors) FILTER (days_later = 0) OVER (PARTITION BY first_day) AS share FROM c"""

INSTALL_ATTRIBUTION_SQL = """
WITH i AS (SELECT user_id, ts, ROW_NUMBER() OVER () AS nr FROM marketing_events WHERE behavior = 'install'),
d AS (SELECT i.nr, i.user_id, i.ts, m.channel, ROW_NUMBER() OVER (PARTITION BY i.nr ORDER BY m.ts DESC, m.channel) AS rn
      FROM i LEFT JOIN marketing_events m ON m.user_id = i.user_id AND m.behavior = 'download' AND m.channel IS NOT NULL AND m.ts <= i.ts)
SELECT channel, COUNT(*) AS installs, COUNT(*) FILTER (EXISTS (
         SELECT 1 FROM marketing_events u WHERE u.user_id = d.user_id AND u.behavior = 'uninstall' AND u.ts > d.ts)) AS removed
FROM d WHERE rn = 1 GROUP BY channel"""

_PV = "WITH pv AS (SELECT * FROM behavior_log WHERE behavior = 'pv')\n"

PAGE_VIEW_COUNT_SQL = _PV + "SELECT COUNT(DISTINCT seq) AS pv FROM pv"
UNIQUE_VISITORS_SQL = _PV + "SELECT COUNT(DISTINCT user_id) AS uv FROM pv"
UNIQUE_VISITORS_RUNNING_SQL = _PV + """
, d AS (SELECT DISTINCT ON (seq) seq, user_id FROM pv),
f AS (SELECT *, CASE WHEN seq = MIN(seq) OVER (PARTITION BY user_id) THEN 1 ELSE 0 END AS first FROM d)
SELECT seq, user_id, CAST(SUM(first) OVER (ORDER BY seq) AS BIGINT) AS uv FROM f"""
PV_PER_HOUR_SQL = _PV + "SELECT ts - ts % 3600 AS window_start, COUNT(DISTINCT seq) AS pv FROM pv GROUP BY 1"
UV_PER_HOUR_SQL = _PV + "SELECT ts - ts % 3600 AS window_start, COUNT(DISTINCT user_id) AS uv FROM pv GROUP BY 1"
HOT_ITEMS_SLIDING_SQL = _PV + """
, d AS (SELECT DISTINCT ON (seq) * FROM pv),
c AS (SELECT w + 3600 AS window_end, item_id, COUNT(*) AS ct
      FROM d, range(0, 12) k(i), LATERAL (SELECT (ts - ts % 300) - 300 * i AS w) GROUP BY 1, 2)
SELECT window_end, item_id, ct, rnk FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY ct DESC, item_id) AS INTEGER) AS rnk FROM c)
WHERE rnk <= 3"""
MARKETING_CHANNEL_BEHAVIOR_COUNTS_SQL = "SELECT channel, behavior, COUNT(*) AS cnt FROM marketing_events GROUP BY 1, 2"
MARKETING_BEHAVIOR_COUNTS_SQL = "SELECT behavior, COUNT(*) AS cnt FROM marketing_events GROUP BY 1"
AD_CLICKS_BY_PROVINCE_SQL = "SELECT province, ad_id, COUNT(*) AS cnt FROM ad_clicks GROUP BY 1, 2"
AD_CLICK_FRAUD_SQL = """
WITH u AS (SELECT ts - ts % 86400 AS day_start, ad_id, user_id, COUNT(*) AS n FROM ad_clicks GROUP BY ALL)
SELECT day_start, ad_id, CAST(SUM(n) AS BIGINT) AS clicks, COUNT(*) FILTER (n > 10) AS flagged_users,
       CAST(COALESCE(SUM(n) FILTER (n <= 10), 0) AS BIGINT) AS valid_clicks
FROM u GROUP BY ALL"""
ITEM_FUNNEL_SQL = """
SELECT p.item_id, COUNT(DISTINCT p.user_id) AS viewers, COUNT(DISTINCT c.user_id) AS carters, COUNT(DISTINCT b.user_id) AS buyers
FROM behavior_log p
LEFT JOIN behavior_log c ON c.behavior = 'cart' AND c.item_id = p.item_id AND c.user_id = p.user_id
     AND (c.ts > p.ts OR c.ts = p.ts AND c.seq > p.seq)
LEFT JOIN behavior_log b ON b.behavior = 'buy' AND b.item_id = c.item_id AND b.user_id = c.user_id
     AND (b.ts > c.ts OR b.ts = c.ts AND b.seq > c.seq)
WHERE p.behavior = 'pv' GROUP BY 1"""
