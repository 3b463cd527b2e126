"""Regression tests for the physical plan properties that let the main jobs scale."""

import re
from collections import Counter

from pyspark.sql.functions import col, lit, spark_partition_id, when

from phasorlake.operators.binding import bind_records
from phasorlake.operators.frames import classify_frames
from phasorlake.queries import frames, grid, records
from tests.builders import Pmu, config_frame, data_frame
from tests.support import make_dataframe, get_physical_plan, collect_rows


def executed_plan(df):
    df.toArrow()
    return get_physical_plan(df)


def test_frequency_series_prunes_unused_decoding_and_columns(spark, data_dir):
    plan = executed_plan(records.frequency_series(spark, data_dir))
    assert "regexp_replace" not in plan
    assert "received_at" not in plan
    assert "Join" not in plan
    assert len(re.findall(r"ReadSchema: [^\n]*frame:binary", plan)) == 2


def test_two_pass_queries_use_single_file_scan(spark, data_dir):
    for query in (frames.split_frames, grid.unwrap_angles):
        assert executed_plan(query(spark, data_dir)).count("FileScan") == 1


def test_each_checksum_is_computed_once(spark, data_dir):
    assert (
        get_physical_plan(frames.rejected_frames(spark, data_dir)).count("_crc16(") == 1
    )


def test_stored_frame_type_filter_is_pushed_down(spark, tmp_path):
    rows = [("s", 0, config_frame(), 0), ("s", 1, data_frame(), 0)]
    classify_frames(make_dataframe(spark, "frames", rows)).write.parquet(
        str(tmp_path / "frames")
    )
    stored_df = spark.read.parquet(str(tmp_path / "frames"))
    assert "EqualTo(frame_type,Config-2)" in get_physical_plan(bind_records(stored_df))
    assert collect_rows(bind_records(stored_df).select("seq", "config_seq")) == [(1, 0)]


def test_skewed_stream_is_distributed_across_partitions(spark):
    pmu = Pmu()
    frame_col = when(col("id") == 0, config_frame(pmu)).otherwise(
        data_frame(pmu.measure())
    )
    skewed_df = spark.range(40_000).select(
        lit("s").alias("stream_id"), col("id").alias("seq"), frame_col.alias("frame")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = Counter(
            collect_rows(
                bind_records(skewed_df, block_bits=8).select(spark_partition_id())
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert partition_sizes.total() == 39_999
    assert max(partition_sizes.values()) < 10_000
