"""Access to the warehouse tables of a deployment."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import sha2, substring

from stopclock import schemas
from stopclock.schemas import TableSpec
from stopclock.sources.layers import LayeredTable
from stopclock.sources.tables import Table
from stopclock.workspace import make_unique_path


def agency_key(agency_id: Column | str) -> Column:
    """Hash an agency ID into its timetable partition key, since not every ID is path-safe."""
    return substring(sha2(agency_id, 256), 1, 32)


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under a root folder. Missing tables are created empty on first use."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the session's shared folder."""
        return cls(spark, make_unique_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Return a table with partition-level overwrites."""
        return Table(self.spark, self.root, spec)

    def layered(
        self,
        spec: TableSpec,
        replace_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
    ) -> LayeredTable:
        """Return a table with atomic batch commits."""
        return LayeredTable(self.spark, self.root, spec, replace_by, order_by)

    def core_tables(self) -> list[Table | LayeredTable]:
        """Return the fact table, the poll log, both summaries and the six timetable tables."""
        schedule_tables = [self.schedule(spec) for spec in schemas.SCHEDULE_FILES]
        return [
            self.facts,
            self.poll_log,
            self.daily_summary,
            self.hourly_summary,
            *schedule_tables,
        ]

    @cached_property
    def facts(self) -> LayeredTable:
        """The latest prediction for every stop visit."""
        return self.layered(
            schemas.STORED_FACTS, schemas.VISIT_KEY, schemas.FACT_LINEAGE_COLUMNS
        )

    @cached_property
    def poll_log(self) -> LayeredTable:
        """The outcome of every poll."""
        return self.layered(schemas.STORED_POLL_LOG)

    @cached_property
    def daily_summary(self) -> Table:
        """Punctuality by service date and route."""
        return self.table(schemas.DAILY_SUMMARY)

    @cached_property
    def hourly_summary(self) -> Table:
        """Punctuality by service date, route and hour."""
        return self.table(schemas.HOURLY_SUMMARY)

    @cached_property
    def schedule_sources(self) -> LayeredTable:
        """The source archive of each agency's timetable tables."""
        return self.layered(schemas.SCHEDULE_SOURCES, schemas.SCHEDULE_SOURCES.key)

    def schedule(self, spec: TableSpec) -> Table:
        """Return the typed table for one GTFS file across all agencies, with lineage columns."""
        lineage_columns = {
            "agency_id": "string",
            "archive_id": "bigint",
            "agency_key": "string",
        }
        return self.table(
            replace(
                spec,
                name=f"gtfs_{spec.name}",
                columns={**spec.columns, **lineage_columns},
                key=("agency_id", *spec.key),
                partition_by="agency_key",
            )
        )
