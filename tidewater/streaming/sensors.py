"""Sensor readings followed live: alarms, rankings and counts that survive a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.operators.lateness import counted_window_ends, with_watermark_column
from tidewater.operators.ranges import seen_with, unseen
from tidewater.operators.ranking import top_n
from tidewater.plans.lateness import sliding_counts
from tidewater.session import job_folder
from tidewater.streaming.runner import run_available_now, stream_table
from tidewater.streaming.tables import PublishedTable, StateTable, write_batch
from tidewater.streaming.timers import alarm_events, clocked

READINGS = "id string, ts long, vc int, arrival timestamp, seq long"


def live_alarms(readings: DataFrame, folder: str, hold_seconds: int = 10, ticks: DataFrame | None = None) -> DataStreamWriter:
    """The query that writes every reading under ``folder``/readings and every alarm under ``folder``/alarms."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        passed, raised = batch.where("alarm_at IS NULL"), batch.where("alarm_at IS NOT NULL")
        write_batch(passed.select("id", "ts", "vc", F.timestamp_micros("at").alias("arrival"), "seq"), f"{folder}/readings/batch_id={batch_id}")
        write_batch(raised.select("id", F.timestamp_micros("alarm_at").alias("alarm_time"), "armed_seq"), f"{folder}/alarms/batch_id={batch_id}")
        batch.unpersist()

    events = alarm_events(clocked(readings, "arrival", ticks), hold_seconds)
    return events.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(publish)


def sensor_alarm_streaming(spark: SparkSession, data_dir: str, folder: str | None = None, trigger_files: int | None = None) -> DataFrame:
    """Alarms of sensors whose level keeps rising for 10 seconds, raised as the readings stream in."""
    folder = folder or job_folder(spark, "sensor_alarm_streaming")
    run_available_now(live_alarms(stream_table(spark, data_dir, "sensor_readings", None, trigger_files, READINGS), folder))
    return spark.read.parquet(f"{folder}/alarms").select("id", "alarm_time", "armed_seq")


RANKING = "window_end long, ranks array<struct<id: string, ct: long, rnk: int>>"


def live_ranking(
    readings: DataFrame, folder: str, size: int = 30, slide: int = 5, delay: int = 2, lateness: int = 5, n: int = 3
) -> tuple[DataStreamWriter, PublishedTable]:
    """The query that publishes the ``n`` most frequent sensors of each sliding window it changes, and the table it publishes to.

    The state is one row with the latest reading and event time, and the counts of the windows that a later reading can
    still change.  A window's ranking is one row, so a new one replaces all ranks.  Readings up to the
    latest one's ``(arrival, seq)`` are copies.
    """
    spark = readings.sparkSession
    horizon = StateTable(spark, f"{folder}/horizon", "max_ts long, arrival timestamp, seq long")
    open_windows = StateTable(spark, f"{folder}/windows", "id string, window_end long, ct long")
    rankings = PublishedTable(f"{folder}/rankings", RANKING, ["window_end"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        past = horizon.before(batch_id).first()  # a single row
        later = lambda at, seq: (F.col("arrival") > at) | ((F.col("arrival") == at) & (F.col("seq") > seq))
        new = batch.where(later(F.lit(past["arrival"]), past["seq"])) if past else batch
        marked = with_watermark_column(new, "ts", ["arrival", "seq"], "arrival", delay, distinct_on=["seq"])
        if past:
            marked = marked.withColumn("watermark", F.greatest("watermark", F.lit(past["max_ts"] - delay)))
        lo, hi = counted_window_ends(F.col("ts"), F.col("watermark"), size, slide, lateness)
        fresh = sliding_counts(marked.withColumn("__lo", lo).withColumn("__hi", hi), slide).withColumnRenamed("cnt", "ct").persist()

        counts = open_windows.before(batch_id).unionByName(fresh).groupBy("id", "window_end").agg(F.sum("ct").alias("ct")).persist()
        ranked = top_n(counts.join(fresh.select("window_end").distinct(), "window_end"), ["window_end"], [F.col("ct").desc(), F.col("id").asc()], n)
        ranks = F.array_sort(F.collect_list(F.struct("rnk", "id", "ct")))
        rankings.publish(ranked.groupBy("window_end").agg(F.transform(ranks, lambda r: F.struct(r["id"], r["ct"], r["rnk"])).alias("ranks")), batch_id)

        newest = F.max_by(F.struct("arrival", "seq"), F.struct("arrival", "seq"))
        last = batch.agg(F.max("ts").alias("max_ts"), newest.alias("at")).select("max_ts", "at.*").where("max_ts IS NOT NULL")
        last = last.unionByName(horizon.before(batch_id)).agg(F.max("max_ts").alias("max_ts"), F.max(F.struct("arrival", "seq")).alias("at")).select("max_ts", "at.*")
        horizon.replace(last.where("max_ts IS NOT NULL"), batch_id)
        reached = (horizon.before(batch_id + 1).first() or [0])[0]
        open_windows.replace(counts.where(F.col("window_end") + lateness > reached - delay), batch_id)
        fresh.unpersist()
        counts.unpersist()

    return readings.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(publish), rankings


def window_top_n_stream(spark: SparkSession, data_dir: str, folder: str | None = None, trigger_files: int | None = None) -> DataFrame:
    """The three most frequent sensors per 30 s window sliding by 5 s, corrected as late readings stream in."""
    folder = folder or job_folder(spark, "window_top_n_stream")
    writer, rankings = live_ranking(stream_table(spark, data_dir, "sensor_readings", None, trigger_files, READINGS), folder)
    run_available_now(writer)
    return rankings.latest(spark).select("window_end", F.inline("ranks")).select("window_end", "id", "ct", "rnk")


def live_counts(readings: DataFrame, folder: str) -> tuple[DataStreamWriter, StateTable]:
    """The query that counts each sensor's readings once per ``seq``, and the table of counts.

    Numbers seen are kept as ranges, so a copy is told however late it comes and the state stays small.
    """
    spark = readings.sparkSession
    counts = StateTable(spark, f"{folder}/counts", "id string, cnt long")
    seen = StateTable(spark, f"{folder}/seen", "block long, first long, last long")

    def count(batch: DataFrame, batch_id: int) -> None:
        new = unseen(batch, [], "seq", seen.before(batch_id)).persist()
        added = new.groupBy("id").agg(F.count("*").alias("cnt"))
        counts.replace(counts.before(batch_id).unionByName(added).groupBy("id").agg(F.sum("cnt").alias("cnt")), batch_id)
        seen.replace(seen_with(seen.before(batch_id), new, [], "seq"), batch_id)
        new.unpersist()

    return readings.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(count), counts


def resumable_count(spark: SparkSession, data_dir: str, folder: str | None = None, trigger_files: int | None = None) -> DataFrame:
    """Readings per sensor, counted once per ``seq`` across stops and restarts."""
    folder = folder or job_folder(spark, "resumable_count")
    writer, counts = live_counts(stream_table(spark, data_dir, "sensor_readings", ["id", "seq"], trigger_files, READINGS), folder)
    run_available_now(writer)
    return counts.current()


RESUMABLE_COUNT_SQL = "SELECT id, COUNT(DISTINCT seq) AS cnt FROM sensor_readings GROUP BY id"
