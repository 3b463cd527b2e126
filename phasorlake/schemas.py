"""Schemas and key columns of the input tables."""

FRAMES = "stream_id string, seq bigint, frame binary, received_at timestamp"
CHUNKS = "stream_id string, byte_offset bigint, payload binary, received_at timestamp"
DEVICE_SESSIONS = (
    "stream_id string, endpoint_id string, opened_at timestamp, closed_at timestamp, "
    "close_reason string"
)
COMMANDS = "command_id bigint, endpoint_id string, step int, idcode int, issued_at timestamp, command int"

_PHASES_TYPE = "array<struct<magnitude: double, angle_rad: double>>"
READINGS = (
    "pmu_id bigint, event_time timestamp, received_at timestamp, stat int, freq_hz double, "
    f"rocof_hz_s double, voltages {_PHASES_TYPE}, currents {_PHASES_TYPE}"
)
READING_BACKFILLS = f"backfill_id bigint, {READINGS}"
RECORDER_READINGS = "pmu_id bigint, event_time timestamp, stat int, freq_hz double"
REVIEW_WINDOWS = (
    "window_id bigint, pmu_id bigint, window_start timestamp, window_end timestamp, "
    "disturbance string"
)

ENDPOINTS = "endpoint_id string, host string, port int, idcode int"
PMU_SITES = (
    "pmu_id bigint, endpoint_id string, pmu_idcode int, station string, grid_area string, "
    "nominal_hz int, nominal_volts double"
)
GRID_LINES = (
    "line_id bigint, from_pmu bigint, to_pmu bigint, resistance_ohm double, "
    "reactance_ohm double, metered boolean"
)

TABLE_SCHEMAS = {
    "frames": FRAMES,
    "chunks": CHUNKS,
    "device_sessions": DEVICE_SESSIONS,
    "commands": COMMANDS,
    "readings": READINGS,
    "reading_backfills": READING_BACKFILLS,
    "recorder_readings": RECORDER_READINGS,
    "review_windows": REVIEW_WINDOWS,
    "endpoints": ENDPOINTS,
    "pmu_sites": PMU_SITES,
    "grid_lines": GRID_LINES,
}

# Deduplication keys: rows with the same key are duplicates from a retried write.
FRAME_KEY = ["stream_id", "seq"]
READING_KEY = ["pmu_id", "event_time"]

PMU_ROW_KEY = [*FRAME_KEY, "pmu_index"]
