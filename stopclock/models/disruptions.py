"""Detect incidents: areas and time periods in which several routes had abnormal delays."""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    hour,
    lit,
    percentile,
    struct,
    weekday,
    when,
)

from stopclock.analytics.segments import compute_delay_changes
from stopclock.functions.geo import grid_cell_index
from stopclock.functions.punctuality import effective_time
from stopclock.functions.times import floor_div, from_seconds, time_stamp, to_seconds
from stopclock.operators.graphs import connected_components
from stopclock.operators.sizing import prepare_lookup_table
from stopclock.schemas import RUN_KEY
from stopclock.workspace import checkpoint

SEGMENT_KEY = ["from_stop_id", "stop_id"]
SEGMENT_HOUR_KEY = [*SEGMENT_KEY, "is_weekend", "planned_hour"]
ZONE_KEY = ("slot", "cell_y", "cell_x")

# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class DisruptionSettings:
    """Thresholds for flagging slow segment passes and grouping them into incidents."""

    min_lost_seconds: int = 60
    deviations: float = 3
    min_norm_passes: int = 8
    cells_per_degree: int = 128
    slot_minutes: int = 20
    min_slow_share: float = 0.4
    min_routes: int = 2
    min_slow_passes: int = 6


DEFAULT_DISRUPTION_SETTINGS = DisruptionSettings()


def find_incidents(
    facts: DataFrame,
    stop_locations: DataFrame,
    settings: DisruptionSettings = DEFAULT_DISRUPTION_SETTINGS,
) -> DataFrame:
    """Return one row per incident with its time range, location, impact and total time lost.

    A segment's baseline is the median and spread of its delay gain by hour and weekday/weekend, so
    regular rush-hour congestion is not flagged. Hours with too few passes fall back to the all-day
    baseline. A pass is slow if its gain far exceeds the baseline. A zone (one grid cell in one time
    slot) is disrupted if a large enough share of its passes are slow.

    Disrupted zones are merged into one incident if they are adjacent in space and time, or if a run
    had consecutive slow passes in them, regardless of the time gap. An incident must affect several
    routes to be reported, so a single bus with an outlier delay cannot trigger one.
    """
    passes = checkpoint(_score_passes(facts, stop_locations, settings))
    disrupted_zones = checkpoint(
        passes.groupBy("node")
        .agg(avg(col("is_slow").cast("int")).alias("slow_share"))
        .where(col("slow_share") >= settings.min_slow_share)
        .select("node")
    )
    slow_passes = passes.where("is_slow").join(
        prepare_lookup_table(disrupted_zones), "node", "left_semi"
    )
    edges = _build_adjacent_zone_edges(disrupted_zones).union(
        _build_consecutive_pass_edges(slow_passes)
    )
    zone_components = disrupted_zones.join(connected_components(edges), "node", "left")
    first_zone = F.min("node")
    first_slot_start = from_seconds(first_zone["slot"] * settings.slot_minutes * 60)
    incident_id = concat_ws(
        "/", time_stamp(first_slot_start), first_zone["cell_y"], first_zone["cell_x"]
    )
    return (
        passes.where("is_slow")
        .join(prepare_lookup_table(zone_components), "node")
        .groupBy(coalesce("component", "node").alias("incident"))
        .agg(
            incident_id.alias("incident_id"),
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.round(avg("stop_lat"), 6).alias("centre_lat"),
            F.round(avg("stop_lon"), 6).alias("centre_lon"),
            F.max(struct("lost", "stop_id"))["stop_id"].alias("worst_stop_id"),
            count_distinct("route_id").alias("routes"),
            count_distinct("stop_id").alias("stops"),
            count("*").alias("slow_passes"),
            F.sum("lost").alias("lost_seconds"),
        )
        .where(col("routes") >= settings.min_routes)
        .where(col("slow_passes") >= settings.min_slow_passes)
        .drop("incident")
    )


def _score_passes(
    facts: DataFrame, stop_locations: DataFrame, settings: DisruptionSettings
) -> DataFrame:
    """Compute the zone (``node``), time lost and slow flag for each pass.

    Passes without a baseline or a stop location are dropped.
    """
    # Use the scheduled hour so a delayed bus is still compared with the right baseline.
    planned_hour = hour(from_seconds(to_seconds("time") - col("delay")))
    passes = checkpoint(
        compute_delay_changes(facts)
        .withColumn("time", effective_time())
        .where(col("time").isNotNull())
        .withColumns(
            {"planned_hour": planned_hour, "is_weekend": weekday("service_date") >= 5}
        )
        .select(*RUN_KEY, *SEGMENT_HOUR_KEY, "route_id", "gain", "time")
    )
    hourly_baselines = _compute_baselines(
        passes, SEGMENT_HOUR_KEY, settings
    ).withColumnRenamed("norm", "hourly_norm")
    all_day_baselines = _compute_baselines(passes, SEGMENT_KEY, settings).join(
        stop_locations, "stop_id"
    )
    baseline = coalesce("hourly_norm", "norm")
    baselines = (
        hourly_baselines.join(all_day_baselines, SEGMENT_KEY)
        .withColumn("norm", baseline)
        .dropna(subset="norm")
    )
    lost_seconds = col("gain") - col("norm.usual")
    zone_columns = (
        floor_div(to_seconds("time"), settings.slot_minutes * 60),
        grid_cell_index(col("stop_lat"), settings.cells_per_degree),
        grid_cell_index(col("stop_lon"), settings.cells_per_degree),
    )
    return passes.join(baselines, SEGMENT_HOUR_KEY).select(
        struct(
            *(column.alias(name) for column, name in zip(zone_columns, ZONE_KEY))
        ).alias("node"),
        "time",
        *RUN_KEY,
        *SEGMENT_KEY,
        "route_id",
        "stop_lat",
        "stop_lon",
        lost_seconds.alias("lost"),
        (lost_seconds > col("norm.unusual")).alias("is_slow"),
    )


def _compute_baselines(
    passes: DataFrame, keys: list[str], settings: DisruptionSettings
) -> DataFrame:
    """Compute each group's median gain and the threshold for excess delay above that median.

    The baseline is null for groups with too few passes.
    """
    quartiles = percentile("gain", [0.25, 0.5, 0.75])
    robust_stddev = (quartiles[2] - quartiles[0]) / IQR_PER_STDDEV
    threshold = greatest(
        lit(settings.min_lost_seconds), settings.deviations * robust_stddev
    )
    baseline = struct(quartiles[1].alias("usual"), threshold.alias("unusual"))
    has_enough_passes = count("*") >= settings.min_norm_passes
    return passes.groupBy(keys).agg(when(has_enough_passes, baseline).alias("norm"))


def _build_consecutive_pass_edges(slow_passes: DataFrame) -> DataFrame:
    """Build edges between the zones of consecutive slow passes within a run."""
    arrivals = slow_passes.groupBy(*RUN_KEY, "stop_id").agg(F.min("node"))
    previous_passes = arrivals.toDF(*RUN_KEY, "from_stop_id", "source")
    pairs = slow_passes.join(previous_passes, [*RUN_KEY, "from_stop_id"])
    return pairs.select("source", col("node").alias("target"))


def _build_adjacent_zone_edges(zones: DataFrame) -> DataFrame:
    """Build edges between zones at most one step apart in time, latitude and longitude."""
    forward_offsets = [
        offset
        for offset in product((-1, 0, 1), repeat=len(ZONE_KEY))
        if offset > (0, 0, 0)
    ]
    zone_offsets = zones.withColumn(
        "step", explode(lit([list(offset) for offset in forward_offsets]))
    )
    neighbor_columns = (
        (col("node")[name] + col("step")[axis]).alias(name)
        for axis, name in enumerate(ZONE_KEY)
    )
    edges = zone_offsets.select(
        col("node").alias("source"), struct(*neighbor_columns).alias("target")
    )
    return edges.join(zones.toDF("target"), "target", "left_semi")
