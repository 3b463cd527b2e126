"""Track each endpoint's configuration changes and outages across sessions.

An endpoint's configurations are ordered by session start time, then by stream and
``seq``.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    translate,
    trim,
    when,
)

from phasorlake.functions import clock, config, header, wire
from phasorlake.functions.layout import COUNTS
from phasorlake.operators.configs import explode_pmus
from phasorlake.plans.series import (
    Series,
    filter_with_previous_row,
    sessionize,
    seq_block,
    with_max_before,
    with_sum_before,
)
from phasorlake.schemas import FRAME_KEY, PMU_ROW_KEY
from phasorlake.sources.scratch import materialize

CATALOG_KEY = ["endpoint_id", "pmu_idcode"]


def _announcements(configs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join configurations to sessions, adding ``endpoint_id`` and the sort key struct ``place``."""
    sort_key = wire.struct(
        opened_at="opened_at",
        stream_id="stream_id",
        seq="seq",
        soc=header.FIELDS["soc"],
    )
    endpoint_configs = configs.join(
        sessions.select("stream_id", "endpoint_id", "opened_at"), "stream_id"
    )
    return endpoint_configs.withColumn("place", expr(sort_key))


def _announcement_series() -> Series:
    """Define the per-endpoint configuration series, partitioned into blocks to limit skew.

    Hourly blocks split endpoints with many sessions; ``seq`` blocks split long sessions.
    """
    hour_block = clock.period_number("place.opened_at", clock.HOUR)
    session_block = struct("place.opened_at", "place.stream_id", seq_block("place.seq"))
    return Series(["endpoint_id"], "place", [hour_block, session_block])


def config_history(configs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Group each endpoint's consecutive configurations with the same body into numbered versions.

    ``valid_from`` and ``valid_to`` are device timestamps, so they may not be monotonic.
    """
    series = _announcement_series()
    endpoint_configs = _announcements(configs, sessions).select(
        "endpoint_id",
        "place",
        header.body().alias("body"),
        "data_rate",
        *wire.columns(announcements="1L", num_pmu=config.NUM_PMU),
    )
    aggregations = {"announcements": F.sum, "num_pmu": F.min, "data_rate": F.min}
    versions = materialize(
        sessionize(endpoint_configs, series, "body", aggregations).drop("body")
    )
    return with_sum_before(versions, series, "earlier", lit(1)).selectExpr(
        "endpoint_id",
        "int(earlier + 1) AS version",
        "place.stream_id",
        "place.seq",
        *aggregations,
        "timestamp_seconds(place.soc) AS valid_from",
        "timestamp_seconds(followed_at.soc) AS valid_to",
    )


def channel_changes(configs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return phasor and analog channels added, removed or changed since the prior configuration."""

    def zip_old_and_new(old: str, new: str) -> str:
        pair = wire.struct(old="a", new="b")
        return f"zip_with(coalesce({old}, array()), coalesce({new}, array()), (a, b) -> {pair})"

    channels_struct = wire.struct(phasor="p", analog="a")
    channels = (
        f"zip_with(phasor_channels, analog_channels, (p, a) -> {channels_struct})"
    )
    endpoint_configs = _announcements(configs, sessions).selectExpr(
        "endpoint_id", "place", f"{channels} AS pmus"
    )
    changed_configs = filter_with_previous_row(
        endpoint_configs,
        _announcement_series(),
        ["pmus"],
        expr("pmus != previous.pmus"),
    )
    pairs_by_type = ", ".join(
        f"'{t}', {zip_old_and_new(f'pmu.old.{t}', f'pmu.new.{t}')}"
        for t in ("phasor", "analog")
    )
    change_type = "CASE WHEN c.old IS NULL THEN 'added' WHEN c.new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        changed_configs.selectExpr(
            "*",
            f"posexplode({zip_old_and_new('previous.pmus', 'pmus')}) AS (pmu_place, pmu)",
        )
        .selectExpr("*", f"explode(map({pairs_by_type})) AS (channel_type, channels)")
        .selectExpr("*", "posexplode(channels) AS (channel_place, c)")
        .filter("NOT c.old <=> c.new")
        .selectExpr(
            "endpoint_id",
            "place.stream_id",
            "place.seq",
            "pmu_place + 1 AS pmu_index",
            "channel_type",
            "channel_place + 1 AS channel_index",
            f"{change_type} AS change_type",
            *(
                f"c.{side}.{field} AS {side}_{field}"
                for field in ("name", "kind", "scale")
                for side in ("old", "new")
            ),
        )
    )


def catalog_entries(configs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one catalog row per PMU in each configuration that has a matching session."""
    return explode_pmus(_announcements(configs, sessions)).selectExpr(
        "endpoint_id",
        "pmu.pmu_idcode",
        *PMU_ROW_KEY,
        "station",
        *(f"pmu.{name}" for name in ("nominal_hz", "cfg_count", *COUNTS)),
        "data_rate",
        "opened_at AS first_seen",
        "opened_at AS last_seen",
    )


def get_latest_catalog_entries(entries: DataFrame) -> DataFrame:
    """Aggregate catalog rows into the latest settings for each PMU.

    The aggregation is idempotent and order-independent, so its result can be merged with new rows.
    """
    setting_cols = [
        name
        for name in entries.columns
        if name not in (*CATALOG_KEY, "first_seen", "last_seen")
    ]
    recency_key = struct("last_seen", *FRAME_KEY, -col("pmu_index"))
    return (
        entries.groupBy(*CATALOG_KEY)
        .agg(
            max_by(struct(*setting_cols), recency_key).alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(*CATALOG_KEY, "latest.*", "first_seen", "last_seen")
    )


def _normalize_name(col_name: str) -> Column:
    return translate(trim(col_name), string.ascii_uppercase, string.ascii_lowercase)


def registry_audit(
    configs: DataFrame, sessions: DataFrame, sites: DataFrame
) -> DataFrame:
    """Reconcile the manually maintained registry with each endpoint's latest configuration.

    A PMU is ``matched``, ``unregistered`` (configuration only), ``missing`` (registry only) or
    ``silent`` (registered under an endpoint that never sent a configuration).
    """
    latest_configs = materialize(
        _announcements(configs, sessions)
        .groupBy("endpoint_id")
        .agg(max_by(struct("layout", "station"), "place").alias("last"))
        .select("endpoint_id", "last.*")
    )
    first_block = min_by(struct("station", "pmu.nominal_hz"), "pmu_index").alias(
        "device"
    )
    configured_pmus = (
        explode_pmus(latest_configs)
        .groupBy("endpoint_id", "pmu.pmu_idcode")
        .agg(first_block)
    )
    reporting_endpoints = latest_configs.select("endpoint_id", lit(True).alias("heard"))
    finding = (
        when(isnull("pmu_id"), "unregistered")
        .when(isnotnull("device"), "matched")
        .when(col("heard"), "missing")
        .otherwise("silent")
    )
    return (
        sites.join(reporting_endpoints, "endpoint_id", "left")
        .join(configured_pmus, CATALOG_KEY, "full")
        .select(
            *CATALOG_KEY,
            finding.alias("finding"),
            "pmu_id",
            col("device.station").alias("announced_station"),
            (_normalize_name("device.station") != _normalize_name("station")).alias(
                "name_differs"
            ),
            (col("device.nominal_hz") != col("nominal_hz")).alias("nominal_differs"),
        )
    )


def endpoint_outages(sessions: DataFrame) -> DataFrame:
    """Find the gaps between each endpoint's connections and count the refused attempts in each.

    A session whose ``closed_at`` is null or precedes ``opened_at`` is treated as zero-length.
    """
    is_refused = col("close_reason").eqNullSafe("refused")
    opened_at = col("opened_at")
    session_starts = sessions.groupBy("endpoint_id", "opened_at").agg(
        F.max(when(~is_refused, greatest("opened_at", "closed_at"))).alias("up_until"),
        count_if(is_refused).alias("refusals"),
    )
    series = Series(
        ["endpoint_id"], "opened_at", [clock.period_number(opened_at, clock.DAY)]
    )
    session_starts = with_max_before(
        session_starts, series, "down_since", col("up_until")
    )

    # Emit two rows per start time: it can end one outage and, if its sessions are zero-length,
    # also add refused attempts to the next.
    reconnected_at = when(
        isnotnull("up_until") & (col("down_since") < opened_at), opened_at
    )
    outage_start = greatest("down_since", "up_until")
    outage_rows = stack(
        lit(2),
        *(col("down_since"), reconnected_at, lit(0).cast("bigint")),
        *(outage_start, lit(None), when(outage_start <= opened_at, col("refusals"))),
    )
    return (
        session_starts.select(
            "endpoint_id", outage_rows.alias("outage_start", "outage_end", "refusals")
        )
        .groupBy("endpoint_id", "outage_start")
        .agg(
            F.max("outage_end").alias("outage_end"),
            F.sum("refusals").alias("failed_attempts"),
        )
        .filter(isnotnull("outage_end"))
        .withColumn("duration_us", clock.elapsed_us("outage_start", "outage_end"))
        .select(
            "endpoint_id",
            "outage_start",
            "outage_end",
            "duration_us",
            "failed_attempts",
        )
    )
