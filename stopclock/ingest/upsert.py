"""Upsert predictions into the fact table. Each batch commits atomically and writes only its rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

from stopclock.ingest.flatten import get_latest_predictions
from stopclock.operators.constraints import require_constraints, require_values
from stopclock.schemas import (
    FACT_LINEAGE_COLUMNS,
    FACTS,
    PREDICTION_ORDER,
    STORED_FACTS,
    VISIT_KEY,
)
from stopclock.settings import DEFAULT_COLLECTOR
from stopclock.sources.layers import LayeredTable
from stopclock.sources.tables import Partitions
from stopclock.workspace import stage


def upsert_predictions(
    facts: LayeredTable,
    predictions: DataFrame,
    keep_newer: bool = False,
    collector: str = DEFAULT_COLLECTOR,
    notes: Mapping[str, str] | None = None,
) -> Partitions:
    """Upsert the latest prediction per visit and return the affected service date partitions.

    The whole row is replaced: nulls overwrite values and the route may change. By default this
    ignores the stored row's age, so corrections apply. With ``keep_newer``, a row from a later
    poll is kept, so the result is independent of arrival order and concurrent writers.
    """
    return _upsert_latest(
        facts, get_latest_predictions(predictions), collector, keep_newer, notes
    )


def import_facts(facts: LayeredTable, history: DataFrame) -> Partitions:
    """Validate and store externally collected facts. Any new poll is treated as newer than them."""
    require_constraints(history, FACTS)
    return copy_facts(facts, history)


def copy_facts(facts: LayeredTable, source_facts: DataFrame) -> Partitions:
    """Copy already validated rows from another fact table, with null lineage columns."""
    null_lineage = (
        lit(None).cast(STORED_FACTS.columns[name]).alias(name)
        for name in FACT_LINEAGE_COLUMNS
    )
    return facts.commit(source_facts.select(*FACTS.columns, *null_lineage))


def stage_incoming_visits(predictions: DataFrame) -> DataFrame:
    """Stage the latest prediction per visit, with its input row count as ``incoming_rows``."""
    values = struct(*(name for name in predictions.columns if name not in VISIT_KEY))
    latest = max_by(values, struct(*PREDICTION_ORDER)).alias("latest")
    deduplicated = predictions.groupBy(*VISIT_KEY).agg(
        latest, count("*").alias("incoming_rows")
    )
    return stage(
        deduplicated.select(*VISIT_KEY, "latest.*", "incoming_rows"), "incoming"
    )


def upsert_with_changes(facts: LayeredTable, incoming: DataFrame) -> DataFrame:
    """Upsert the output of ``stage_incoming_visits`` and return each stored row with its action."""
    visit_key = list(VISIT_KEY)
    previous_commit = facts.latest()
    affected_partitions = _upsert_latest(facts, incoming, DEFAULT_COLLECTOR)
    previous_rows = facts.read_partitions(affected_partitions, previous_commit).select(
        *visit_key,
        lit("replaced").alias("action"),
        col("arrival_delay").alias("old_delay"),
    )
    changes = incoming.select(*visit_key, "incoming_rows").join(
        previous_rows, visit_key, "left"
    )
    return changes.join(facts.read_partitions(affected_partitions), visit_key).select(
        *FACTS.columns,
        coalesce("action", lit("inserted")).alias("action"),
        "incoming_rows",
        col("old_delay").alias("old_arrival_delay"),
    )


def _upsert_latest(
    facts: LayeredTable,
    latest: DataFrame,
    collector: str,
    keep_newer: bool = False,
    notes: Mapping[str, str] | None = None,
) -> Partitions:
    """Commit rows already deduplicated by key, so only not-null constraints need checking."""
    rows = latest.withColumn("collector", lit(collector))
    return facts.commit(
        rows, keep_newer, notes, check=partial(require_values, spec=facts.spec)
    )
