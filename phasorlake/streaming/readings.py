"""Live grid views for the control room that stay correct with arbitrarily late readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from phasorlake.analytics.frequency import get_alarm_signals, get_alarm_transitions
from phasorlake.analytics.lines import angle_alarms_of
from phasorlake.analytics.quality import (
    SESSION_GAP_US,
    merge_reporting_sessions,
    sessionize_readings,
)
from phasorlake.analytics.readings import (
    is_valid_sample,
    deduplicate_readings,
    get_voltage_angles,
)
from phasorlake.functions import clock, status
from phasorlake.jobs.progress import (
    UNBOUNDED_POSITION,
    IS_LATE,
    HistoryTable,
    IncrementalLoad,
)
from phasorlake.schemas import READING_KEY
from phasorlake.sources.changes import as_inserts, compute_changes
from phasorlake.sources.scratch import materialize
from phasorlake.sources.store import Commit
from phasorlake.streaming.runner import (
    TRIGGER_EVERY_SECOND,
    Sink,
    Trigger,
    start_exactly_once_query,
)
from phasorlake.streaming.windows import WindowedTable

FREQUENCY_ALARMS = HistoryTable("frequency_alarms", *READING_KEY, is_timed=True)
ANGLE_ALARMS = WindowedTable(
    "angle_alarms",
    ("line_id", "second_start"),
    "second_start",
    "angles",
    (*READING_KEY,),
)
SPELLS = HistoryTable("spells", "pmu_id", "end_time", is_timed=True)
LATEST_STATE_TABLE = "latest_state"
# Each history table block spans about 19 hours.
HISTORY_TIME_BITS = 36

_SIGNALS = HistoryTable("signals", *READING_KEY, is_timed=True)
_INSTANTS = HistoryTable("instants", *READING_KEY, is_timed=True)
_EVENT_TIME_US_EXPR = "unix_micros(event_time)"
# Field order matters: max() over this struct returns the latest version of a PMU's last session.
_SPELL_FIELDS = {
    "end_time": "timestamp",
    "reading_count": "bigint",
    "trusted_count": "bigint",
    "start_time": "timestamp",
}
_SPELL_TYPE = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _SPELL_FIELDS.items())}>"
)


def _compute_alarms(signals: DataFrame, initial_states: DataFrame) -> DataFrame:
    """Compute alarms from signals, starting each PMU in its initial ``state`` at time ``low``."""
    seed_rows = initial_states.filter("state IS NOT NULL").selectExpr(
        "pmu_id", "timestamp_micros(low - 1) AS event_time", "state AS new_state"
    )
    alarms = get_alarm_transitions(
        signals.unionByName(seed_rows, allowMissingColumns=True)
    )
    return alarms.filter("freq_hz IS NOT NULL")


def _replay_alarms(load: IncrementalLoad) -> DataFrame:
    """Replay PMUs with late data through the next stored signal and return the alarm changes."""
    late_keys = load.keys.filter(IS_LATE)
    prev_signals = load.nearest(_SIGNALS, late_keys, "low", backwards=True).select(
        "pmu_id", "new_state"
    )
    next_signals = load.nearest(_SIGNALS, late_keys, "high + 1").selectExpr(
        "pmu_id", f"{_EVENT_TIME_US_EXPR} AS end"
    )
    state_expr = f"if({IS_LATE}, new_state, carry)"
    until_expr = f"coalesce(end + 1, {UNBOUNDED_POSITION})"
    replay_ranges = materialize(
        load.keys.join(prev_signals, "pmu_id", "left")
        .join(next_signals, "pmu_id", "left")
        .selectExpr(
            *load.keys.columns, f"{state_expr} AS state", f"{until_expr} AS until"
        )
    )
    stored_signals, stored_alarms = (
        load.stored(table, replay_ranges, "low", "until")
        for table in (_SIGNALS, FREQUENCY_ALARMS)
    )
    replay_signals = load.rows.union(stored_signals.select(load.rows.columns))
    return compute_changes(
        stored_alarms, _compute_alarms(replay_signals, replay_ranges), READING_KEY
    )


def frequency_alarm_stream(
    readings: DataFrame,
    sites: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = TRIGGER_EVERY_SECOND,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Raise and clear frequency alarms as readings arrive, writing them to ``FREQUENCY_ALARMS``.

    Per-PMU state is carried across batches. A late reading triggers a replay of its PMU through the
    next stored reading, and any alarms it invalidates are retracted.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> DataFrame:
        signals = materialize(get_alarm_signals(batch_df, sites))
        load = IncrementalLoad(
            commit, signals, _SIGNALS, HISTORY_TIME_BITS, carry_type="string"
        )
        commit.meanwhile(load.append, _SIGNALS, load.rows)
        last_states = load.rows.groupBy("pmu_id").agg(
            max_by("new_state", "event_time").alias("last")
        )
        state_exprs = "pmu_id", "if(high < reach, carry, last) AS carry"
        load.remember(load.keys.join(last_states, "pmu_id").selectExpr(*state_exprs))
        if load.is_late:
            return load.correct(FREQUENCY_ALARMS, _replay_alarms(load))
        alarms = _compute_alarms(
            load.rows, load.keys.withColumnRenamed("carry", "state")
        )
        return as_inserts(load.append(FREQUENCY_ALARMS, alarms))

    return start_exactly_once_query(
        readings, process_batch, output, checkpoint, trigger, sink
    )


def angle_alarm_stream(
    readings: DataFrame,
    lines: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = TRIGGER_EVERY_SECOND,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Detect phase angle divergence between line ends and write the alarms to ``ANGLE_ALARMS``.

    A stream-stream join would need unbounded state, since the reading from the other end can arrive
    arbitrarily late. Instead, the angles are stored and each batch recomputes the affected
    one-second windows.
    """

    def compute_angle_alarms(angles: DataFrame) -> DataFrame:
        return angle_alarms_of(angles.drop("second_start"), lines)

    def process_batch(commit: Commit, batch_df: DataFrame) -> DataFrame:
        second_start = clock.period_start("event_time", clock.SECOND).alias(
            "second_start"
        )
        return ANGLE_ALARMS.update(
            commit, get_voltage_angles(batch_df, second_start), compute_angle_alarms
        )

    return start_exactly_once_query(
        readings, process_batch, output, checkpoint, trigger, sink
    )


def latest_state_stream(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = TRIGGER_EVERY_SECOND,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Maintain each PMU's latest reading and last valid frequency in ``LATEST_STATE_TABLE``.

    The state is a streaming aggregation with one row per PMU. ``sink`` receives the full table.
    """
    valid_sample_time = when(is_valid_sample(), col("event_time"))
    latest = readings.groupBy("pmu_id").agg(
        F.max("event_time").alias("event_time"),
        *(
            max_by(name, "event_time").alias(name)
            for name in ("received_at", "stat", "freq_hz")
        ),
        F.max(valid_sample_time).alias("good_time"),
        max_by("freq_hz", valid_sample_time).alias("good_freq_hz"),
    )

    def upsert_batch(commit: Commit, updated: DataFrame) -> DataFrame:
        if LATEST_STATE_TABLE in commit.store:
            old, new = (
                df.select("pmu_id", struct(*latest.columns).alias(name))
                for df, name in (
                    (commit.store.read(LATEST_STATE_TABLE), "old"),
                    (updated, "new"),
                )
            )
            updated = new.join(old, "pmu_id", "full").selectExpr(
                "inline(array(coalesce(new, old)))"
            )
        return commit.replace(LATEST_STATE_TABLE, updated)

    return start_exactly_once_query(
        latest, upsert_batch, output, checkpoint, trigger, sink, output_mode="update"
    )


def _merge_with_stored_spells(
    load: IncrementalLoad, new_sessions: DataFrame
) -> DataFrame:
    """Merge a load's sessions with stored ones after late readings; return the ``SPELLS`` changes."""
    start_expr = f"low - {SESSION_GAP_US}"
    until_expr = f"high + {SESSION_GAP_US}"
    ending_in_range = load.stored(SPELLS, load.keys, start_expr, until_expr)
    stored_sessions = ending_in_range.union(
        load.nearest(SPELLS, load.keys, until_expr)
    ).join(load.keys, "pmu_id")
    candidates = stored_sessions.filter(
        f"unix_micros(start_time) - high <= {SESSION_GAP_US}"
    ).select(new_sessions.columns)
    candidates = materialize(candidates)
    return compute_changes(
        candidates,
        merge_reporting_sessions(candidates.union(materialize(new_sessions))),
        SPELLS.identity,
    )


def reporting_spells_stream(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = TRIGGER_EVERY_SECOND,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Sessionize each PMU's readings to track dropouts, writing the sessions to ``SPELLS``.

    Each PMU's last session is carried across batches, so an open session is visible immediately and
    is extended without scanning stored readings. A late reading is merged into overlapping or
    adjacent stored sessions and can bridge two of them.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> DataFrame:
        deduplicated = materialize(
            deduplicate_readings(batch_df, status.is_trusted().alias("trusted"))
        )
        load = IncrementalLoad(
            commit, deduplicated, _INSTANTS, HISTORY_TIME_BITS, carry_type=_SPELL_TYPE
        )
        commit.meanwhile(load.append, _INSTANTS, load.rows)
        last_sessions = load.keys.filter("carry IS NOT NULL").select(
            "pmu_id", "low", "carry.*"
        )
        if load.is_late:
            changes = _merge_with_stored_spells(load, sessionize_readings(load.rows))
        else:
            open_sessions = last_sessions.filter(
                f"low - unix_micros(end_time) <= {SESSION_GAP_US}"
            ).drop("low")
            retractions = open_sessions.withColumn("retracted", lit(True))
            changes = as_inserts(
                sessionize_readings(load.rows, begun=open_sessions)
            ).unionByName(retractions)
        changes = load.correct(SPELLS, changes)
        sessions = changes.drop("retracted").unionByName(last_sessions.drop("low"))
        load.remember(
            sessions.groupBy("pmu_id").agg(F.max(struct(*_SPELL_FIELDS)).alias("carry"))
        )
        return changes

    return start_exactly_once_query(
        readings, process_batch, output, checkpoint, trigger, sink
    )
