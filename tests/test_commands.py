"""Test command frame encoding against a ``struct``-based reference implementation."""

import struct
from binascii import crc_hqx

import pytest

from phasorlake.operators.commands import encode_commands
from phasorlake.queries import frames as queries
from phasorlake.sources.tables import load
from tests.support import assert_same_rows, make_dataframe, collect_rows


def pack_command_hex(idcode, soc, fracsec, command):
    try:
        packed = struct.pack(">HHHIIH", 0xAA41, 18, idcode, soc, fracsec, command)
    except struct.error:
        return None
    return (packed + struct.pack(">H", crc_hqx(packed, 0xFFFF))).hex().upper()


def test_encodes_ieee_example_command(spark):
    command_df = make_dataframe(
        spark, "commands", [(1, "e", 1, 7734, 1149591600_770000, 2)]
    )
    assert encode_commands(command_df, time_quality=15).first().frame == bytes.fromhex(
        "AA4100121E36448560300F0BBFD00002CE00"
    )
    assert encode_commands(command_df, time_base=100).first().frame[10:14] == (
        77
    ).to_bytes(4)
    with pytest.raises(ValueError):
        encode_commands(command_df, time_base=0)


def test_encodes_operator_commands(spark, data_dir):
    expected = []
    for command_id, endpoint_id, step, *values in set(
        collect_rows(load(spark, data_dir, "commands"))
    ):
        idcode, issued_at, command = values
        if None in values:
            outcome = (None, "missing")
        else:
            frame_hex = pack_command_hex(idcode, *divmod(issued_at, 1_000_000), command)
            outcome = (frame_hex, None if frame_hex else "out_of_range")
        expected.append((command_id, endpoint_id, step, *outcome))
    assert_same_rows(queries.encode_commands(spark, data_dir), expected)


def test_session_handshake_and_shutdown_commands(spark, data_dir):
    idcodes = {
        row[0]: row[3]
        for row in collect_rows(load(spark, data_dir, "endpoints"))
        if row[3] in range(65536)
    }
    expected = []
    for stream_id, endpoint_id, opened_at, closed_at, reason in collect_rows(
        load(spark, data_dir, "device_sessions")
    ):
        commands = (
            []
            if reason == "refused"
            else [(opened_at, 1), (opened_at, 5), (opened_at, 2)]
        )
        commands += (
            [(closed_at, 1)] if reason == "stopped" and closed_at is not None else []
        )
        for step, (issued_at, command) in enumerate(commands, 1):
            idcode, (soc, micros) = idcodes.get(endpoint_id, 1001), divmod(
                issued_at, 1_000_000
            )
            hex_frames = (
                pack_command_hex(idcode, soc, micros, command),
                pack_command_hex(1001, soc, micros // 1000 * 256 + 0x27, command),
            )
            expected.append(
                (stream_id, step, endpoint_id, idcode, issued_at, command, *hex_frames)
            )
    assert_same_rows(queries.session_commands(spark, data_dir), expected)
