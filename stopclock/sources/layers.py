"""Merge-on-read Parquet tables with atomic commits whose cost scales with the batch size.

Each batch is written to its own folder, adding a *layer* to every affected partition. It becomes
visible once a versioned commit marker lists it, and only one writer can create each version's
marker. Files are immutable, which gives reads snapshot isolation. Layers are merged at read time,
and a partition's newest layers are compacted when it has too many.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, when

from stopclock.operators.ranking import latest_per_key
from stopclock.schemas import TableSpec
from stopclock.sources.files import Location
from stopclock.sources.tables import Partitions, create_empty_df, build_table_writer

MAX_LAYERS = 12
# A base layer this many times larger than its deltas combined is joined to avoid shuffling it.
LARGE_BASE_RATIO = 4
UNPARTITIONED_KEY = ""


class WriteConflict(RuntimeError):
    """A concurrent writer committed after the version that this write was based on."""


class Layer(NamedTuple):
    """The files that one batch wrote to one partition. A higher ``version`` is newer.

    ``replaces`` is set if all of its rows are known to overwrite stored rows regardless of recency.
    """

    version: int
    folder: str
    size: int
    replaces: bool = False


type Stacks = Mapping[str, Sequence[Layer]]


@dataclass(frozen=True)
class Commit:
    """A table version: each partition's layers, oldest first, and writer-supplied metadata."""

    version: int = 0
    stacks: Stacks = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


class LayeredTable:
    """A date-partitioned or unpartitioned table stored in the folder ``spec.name`` under ``root``.

    Batches are upserted on the ``replace_by`` key columns, or appended if there are none. For a
    batch committed with ``keep_newer``, the ``newest_by`` columns determine which row is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        replace_by: Sequence[str] = (),
        newest_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root.rstrip('/')}/{spec.name}"
        self._replace_by = list(replace_by)
        self._newest_by = list(newest_by)
        self._file_spec = spec.with_columns(replaces="boolean")
        self._known = Commit()
        for subfolder in ("commits", "layers"):
            Location(spark, f"{self.path}/{subfolder}").make_folder()
        if any("=" in name for name in Location(spark, self.path).names()):
            raise ValueError(
                f"{self.path} has plain partitions; import them into a new warehouse"
            )

    def latest(self) -> Commit:
        """Return the latest commit, using exponential search to avoid listing all markers."""
        version, step = self._known.version, 1
        while step:
            if self._marker(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._known.version:
            stacks, notes = json.loads(self._marker(version).read_text())
            layers = {
                name: [Layer(*layer) for layer in stack]
                for name, stack in stacks.items()
            }
            self._known = Commit(version, layers, notes)
        return self._known

    def read(self) -> DataFrame:
        """Read the table as of the latest commit. Later commits don't affect the result."""
        return self._resolved(self.latest().stacks).select(*self.spec.columns)

    def read_partitions(
        self, partitions: Partitions, at: Commit | None = None
    ) -> DataFrame:
        """Read partitions as of commit ``at`` (default: latest), without listing other files."""
        stacks = self._among(partitions, at or self.latest())
        return self._resolved(stacks).select(*self.spec.columns)

    def commit(
        self,
        rows: DataFrame,
        keep_newer: bool = False,
        notes: Mapping[str, Any] | None = None,
        based_on: Commit | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> Partitions:
        """Commit a batch with ``notes`` as its metadata and return the affected partitions.

        If the batch depends on stored data, pass the commit it was read from as ``based_on``;
        ``WriteConflict`` is raised if that is no longer the latest. Without it, the commit is
        retried on conflict. ``check`` validates the written rows and can raise to abort the commit.
        """
        folder, sizes = self._write(rows.withColumn("replaces", lit(not keep_newer)))
        if not sizes:
            return []
        if check:
            check(self._scan((name, folder) for name in sizes))

        def build_batch_commit(head: Commit) -> Commit:
            if based_on and based_on.version != head.version:
                raise WriteConflict(
                    f"{self.path} has moved on to commit {head.version}"
                )
            version = head.version + 1
            updated = {
                name: [
                    *head.stacks.get(name, ()),
                    Layer(version, folder, size, not keep_newer),
                ]
                for name, size in sizes.items()
            }
            return Commit(
                version, {**head.stacks, **updated}, {**head.notes, **(notes or {})}
            )

        commit = self._publish(build_batch_commit)
        to_compact = {
            name: stack
            for name, stack in commit.stacks.items()
            if len(stack) > MAX_LAYERS
        }
        self._merge(
            {
                name: _select_layers_to_compact(stack)
                for name, stack in to_compact.items()
            },
            commit,
        )
        return sorted(
            date.fromisoformat(name.partition("=")[2]) for name in sizes if name
        )

    def compact(self, partitions: Partitions) -> None:
        """Compact each given partition into a single layer, so reads don't have to merge."""
        head = self.latest()
        stacks = self._among(partitions, head).items()
        self._merge({name: stack for name, stack in stacks if len(stack) > 1}, head)

    def unused_folders(self) -> list[str]:
        """List folders the latest commit doesn't reference: compacted, failed or in progress."""
        stacks = self.latest().stacks.values()
        used = {f"layer={layer.folder}" for stack in stacks for layer in stack}
        unused = set(Location(self.spark, f"{self.path}/layers").names()) - used
        return [f"{self.path}/layers/{name}" for name in sorted(unused)]

    def _write(self, rows: DataFrame) -> tuple[str, dict[str, int]]:
        """Write rows to a new folder and return its name and each partition's size in bytes."""
        folder = uuid4().hex
        path = self._layer_path(UNPARTITIONED_KEY, folder)
        build_table_writer(rows, self._file_spec).save(path)
        names = [UNPARTITIONED_KEY]
        if self.spec.partition_by:
            names = [name for name in Location(self.spark, path).names() if "=" in name]
        return folder, {
            name: Location(self.spark, path + name).size() for name in names
        }

    def _publish(self, build_commit: Callable[[Commit], Commit]) -> Commit:
        while True:
            commit = build_commit(self.latest())
            if self._marker(commit.version).create_once(
                json.dumps([commit.stacks, commit.notes])
            ):
                return commit

    def _merge(self, stacks: Stacks, base_commit: Commit) -> None:
        """Compact each partition's given layers, its newest as of ``base_commit``, into one."""
        if not stacks:
            return
        folder, sizes = self._write(self._resolved(stacks))

        def build_compaction_commit(head: Commit) -> Commit:
            updated = dict(head.stacks)
            for name, old_layers in stacks.items():
                if set(old_layers) <= set(updated[name]):
                    replaces = all(layer.replaces for layer in old_layers)
                    compacted_layer = Layer(
                        base_commit.version, folder, sizes[name], replaces
                    )
                    updated[name] = sorted(
                        {*updated[name], compacted_layer} - set(old_layers)
                    )
            return Commit(head.version + 1, updated, head.notes)

        self._publish(build_compaction_commit)

    def _resolved(self, stacks: Stacks) -> DataFrame:
        passthrough = []
        large_bases = []
        bases_to_merge = []
        to_merge = []
        for name, (base, *deltas) in stacks.items():
            layer_refs = [(name, layer.folder) for layer in (base, *deltas)]
            if not deltas or not self._replace_by:
                passthrough += layer_refs
            elif base.size > LARGE_BASE_RATIO * sum(layer.size for layer in deltas):
                large_bases.append(layer_refs[0])
                to_merge += layer_refs[1:]
                # A base row can only take precedence over a layer written with keep_newer.
                if not all(layer.replaces for layer in deltas):
                    bases_to_merge.append(layer_refs[0])
            else:
                to_merge += layer_refs

        dfs = [self._scan(passthrough)] if passthrough else []
        if to_merge:
            candidates = self._scan(to_merge)
            keys = candidates.select(self._replace_by)
            if large_bases:
                dfs.append(
                    self._scan(large_bases).join(keys, self._replace_by, "left_anti")
                )
            if bases_to_merge:
                matched = self._scan(bases_to_merge).join(
                    keys, self._replace_by, "left_semi"
                )
                candidates = candidates.unionByName(matched)
            dfs.append(self._winners(candidates, stacks))
        return reduce(
            DataFrame.unionByName, dfs or [create_empty_df(self.spark, self._file_spec)]
        )

    def _winners(self, candidates: DataFrame, stacks: Stacks) -> DataFrame:
        """Drop overwritten rows, then keep the latest row per key if ``newest_by`` is set."""
        layers = sorted(
            {layer[:2] for stack in stacks.values() if stack[1:] for layer in stack}
        )
        layer_rank = array_position(lit([folder for _, folder in layers]), col("layer"))
        key_window = Window.partitionBy(self._replace_by)
        replaced_at = F.max(when(col("replaces"), col("_age")).otherwise(0)).over(
            key_window
        )
        current = candidates.withColumn("_age", layer_rank).withColumn(
            "_replaced_at", replaced_at
        )
        current = current.where("_age >= _replaced_at")
        if self._newest_by:
            current = latest_per_key(
                current, self._replace_by, [*self._newest_by, "_age"]
            )
        return current.withColumn("replaces", col("_replaced_at") > 0).select(
            candidates.columns
        )

    def _scan(self, layer_refs: Iterable[tuple[str, str]]) -> DataFrame:
        reader = self.spark.read.schema(f"{self._file_spec.ddl}, layer string")
        paths = (self._layer_path(*layer_ref) for layer_ref in layer_refs)
        return reader.option("basePath", f"{self.path}/layers").parquet(*paths)

    def _among(self, partitions: Partitions, commit: Commit) -> Stacks:
        names = (f"{self.spec.partition_by}={value}" for value in partitions)
        return {name: commit.stacks[name] for name in names if name in commit.stacks}

    def _layer_path(self, partition: str, folder: str) -> str:
        return f"{self.path}/layers/layer={folder}/{partition}"

    def _marker(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{version:012}.json")


def _select_layers_to_compact(stack: Sequence[Layer]) -> Sequence[Layer]:
    """Select the newer half of the layers, adding older ones until one exceeds the selected size.

    A large layer is therefore rewritten only after a similar amount of new data has accumulated.
    """
    start = (len(stack) - 1) // 2
    while start and stack[start - 1].size <= sum(layer.size for layer in stack[start:]):
        start -= 1
    return stack[start:]
