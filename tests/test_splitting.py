"""Test parallel frame splitting against a byte-by-byte reference across segment and chunk boundaries."""

import random
from binascii import crc_hqx

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from phasorlake.functions.checksum import check_span_crcs
from phasorlake.operators.runs import assemble_runs
from phasorlake.operators.splitting import split_frames
from phasorlake.queries import frames as queries
from phasorlake.sources.tables import load
from tests import builders
from tests.builders import split_into_chunks, frame, overlapping_frames
from tests.odd_rows import generate_device_traffic
from tests.support import (
    assert_same_rows,
    make_dataframe,
    reference_split_frames,
    reference_runs,
    collect_rows,
)


@pytest.fixture(scope="module")
def hostile_chunks():
    """Return chunks of synthetic streams where splitting a segment depends on all earlier ones."""
    rng = random.Random(2)
    traffic = b"".join(generate_device_traffic(rng, 3_000))
    max_size_frame = frame(builders.HEADER, traffic[: 65_535 - 16])
    streams = {
        "talk": traffic * 3,
        "quoting": b"\x00" + max_size_frame * 9 + traffic,
        "even links": overlapping_frames(12_000),
        "odd links": overlapping_frames(12_000)[1:],
        "dead": traffic[:999] + bytes(700_000) + traffic[:999] + rng.randbytes(200_000),
        "all sync": b"\xaa" * 50_000 + traffic[:5_000],
        "sparse": b"".join(
            bytes(rng.randrange(60_000, 140_000)) + frame(builders.DATA)
            for _ in range(7)
        ),
        "lossy": (bytes(70_000) + max_size_frame + traffic[:20_000]) * 5,
    }
    return [
        (stream_id, offset, payload, 0)
        for stream_id, data in streams.items()
        for offset, payload in split_into_chunks(
            data, [1, 1_460, 30_000, 90_000], rng, rng.randrange(-(1 << 34), 1 << 34)
        )
        if stream_id != "lossy" or len(payload) > 1 or rng.random() < 0.5
    ]


@pytest.mark.parametrize("segment_bytes", [65_535, 100_003, 300_000])
def test_split_frames_is_independent_of_segment_size(
    spark, hostile_chunks, segment_bytes
):
    frames_df = split_frames(
        make_dataframe(spark, "chunks", hostile_chunks), segment_bytes
    )
    assert sorted(collect_rows(frames_df)) == sorted(
        reference_split_frames(hostile_chunks)
    )


def test_runs_starting_or_ending_at_segment_boundary(spark):
    data = (
        frame(builders.DATA)
        + b"\xaa\x01"
        + frame(builders.HEADER, frame(builders.DATA))
    )
    chunks = [
        (f"s{shift}", 5 * 65_535 - shift + i, data[i : i + 1], 0)
        for shift in range(-1, 53)
        for i in range(len(data))
    ]
    assert_same_rows(
        split_frames(make_dataframe(spark, "chunks", chunks), 65_535),
        reference_split_frames(chunks),
    )


def test_sample_and_edge_case_streams_match_reference(spark, data_dir):
    reference_frames = reference_split_frames(
        collect_rows(load(spark, data_dir, "chunks"))
    )
    expected = [
        (*row[:3], len(row[3]), row[3].hex().upper()) for row in reference_frames
    ]
    assert_same_rows(queries.split_frames(spark, data_dir), expected)


def test_overlapping_chunks_prefer_lower_offset(spark):
    chunks = [
        ("s", 0, b"abcdef", 0),
        ("s", 2, b"XX", 0),
        ("s", 3, b"YYYgh", 0),
        ("s", 9, b"j", 0),
    ] * 2
    assert list(reference_runs(chunks)) == [("s", 0, b"abcdefgh"), ("s", 9, b"j")]
    runs_df = assemble_runs(make_dataframe(spark, "chunks", chunks), segment_bytes=5)
    assert_same_rows(runs_df, [("s", 0, b"abcde"), ("s", 5, b"fgh"), ("s", 9, b"j")])


def test_rejects_segment_size_below_max_frame_size(spark):
    with pytest.raises(ValueError):
        split_frames(make_dataframe(spark, "chunks", []), segment_bytes=1_000)


@settings(deadline=None, database=None)
@given(st.binary(max_size=20), st.binary(max_size=20), st.binary(max_size=20))
def test_vectorized_crc_check_matches_per_span_check(prefix, body, suffix):
    data = prefix + frame(builders.DATA, body) + suffix
    starts, ends = np.triu_indices(len(data) + 1, 1)
    expected = [
        crc_hqx(data[start:end], 0xFFFF) == 0 for start, end in zip(starts, ends)
    ]
    assert check_span_crcs(data, starts, ends).tolist() == expected
