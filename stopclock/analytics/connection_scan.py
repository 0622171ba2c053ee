"""Earliest-arrival routing for many journeys, with no limit on wait time or transfers.

The Connection Scan Algorithm (Dibbelt, Pajor, Strasser and Wagner, 2018) makes a single pass over a
day's hops (stop-to-stop connections) in departure order. Spark hash-partitions each network's
journeys into blocks and streams a week of sorted hops through each block, one day at a time. A set
of a block's journeys, ``riders``, is stored as an integer bitmask, so a hop is applied to all of
them at once. Journeys are never joined to departures, so the cost of a hub depends only on its
number of hops. Times are epoch microseconds.
"""

import math
import sys
from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Collection, Iterable, Iterator, Sequence
from datetime import date
from functools import partial
from itertools import batched, chain, groupby, zip_longest
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stopclock.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WALK, START, HOP = range(3)
BLOCK = ("network", "block", "week")
PART = ("kind", "day")
MOVE_COLUMNS = ("departs", "arrives", "line", "source", "id", "target")
# Indexes into a ride: [rider bitmask, hop, boarding state]. Riders and state are set on departure.
RIDERS, TAKEN, ABOARD = range(3)
SEARCH_RESULT_SCHEMA = (
    "day int, journey_id bigint, micros bigint, "
    "changes array<struct<feeder: bigint, walk: bigint, onward: bigint>>"
)
HOPS_PER_STEP = 256
EVENTS_PER_SWEEP = 100_000


def quickest_ways(
    dates: Collection[date],
    starts: DataFrame,
    hops: DataFrame,
    walks: DataFrame,
    num_partitions: int,
    with_changes: bool = False,
) -> DataFrame:
    """Return each journey's shortest travel time, ``micros``, for each date on which it's feasible.

    All inputs have the columns ``network``, ``blocks`` (the network's block count), ``source`` and
    ``target``. In addition, ``starts`` has the journey's ``id`` and ``start_seconds``, ``hops`` has
    ``service_date``, ``departs`` and ``arrives``, and ``walks`` has the duration, ``walk``.

    ``changes`` lists the feeder hop, walk time and onward hop of every transfer between lines. It
    is populated only if ``with_changes`` is set, which requires ``id`` and ``line`` in ``hops``.
    """
    days = {(day - date(1970, 1, 1)).days for day in dates}
    exploded_weeks = explode(
        lit(sorted({day // 7 for day in days})).cast("array<bigint>")
    )
    exploded_blocks = explode(sequence(lit(0), col("blocks") - 1))
    hashed_block = pmod(xxhash64("id"), "blocks")
    day = unix_date("service_date")
    start_micros = col("start_seconds").cast("bigint") * MICROS_PER_SECOND
    row_type = to_arrow_type(StructType.fromDDL(SEARCH_RESULT_SCHEMA))
    return (
        _normalize_moves(
            WALK,
            walks.withColumn("week", exploded_weeks),
            block=exploded_blocks,
            arrives=col("walk"),
        )
        .union(
            _normalize_moves(
                START,
                starts,
                block=hashed_block,
                week=exploded_weeks,
                departs=start_micros,
            )
        )
        .union(
            _normalize_moves(
                HOP, hops, block=exploded_blocks, week=floor(day / 7), day=day
            )
        )
        .repartition(num_partitions, *BLOCK)
        .sortWithinPartitions(*BLOCK, *PART, *MOVE_COLUMNS)
        .mapInArrow(
            partial(_search_partition, days, with_changes, row_type),
            SEARCH_RESULT_SCHEMA,
        )
        .withColumn("day", date_from_unix_date("day"))
        .withColumnRenamed("day", "service_date")
    )


def _normalize_moves(
    kind: int, rows: DataFrame, **derived_columns: Column
) -> DataFrame:
    """Project rows onto the schema shared by all move kinds, with 0 for missing numeric columns."""
    columns = {"kind": lit(kind), "line": lit(None).cast("string")}
    columns |= {name: col(name) for name in rows.columns} | derived_columns
    return rows.select(
        [columns.get(name, lit(0)).alias(name) for name in BLOCK + PART + MOVE_COLUMNS]
    )


def _search_partition(
    days: set[int],
    with_changes: bool,
    row_type: pa.DataType,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def search_day(day: int, hops: Iterable[tuple]) -> pa.RecordBatch:
        scan = _ScanState(
            day * SECONDS_PER_DAY * MICROS_PER_SECOND, starts, walks, with_changes
        )
        results = [(day, *result) for result in scan.run(hops)]
        return pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    for (*_, week), block_rows in groupby(
        chain.from_iterable(map(_iter_rows, batches)), itemgetter(0)
    ):
        walks, starts, pending_days = {}, [], {day for day in days if day // 7 == week}
        for (kind, day), rows in groupby(block_rows, itemgetter(1)):
            moves = map(itemgetter(2), rows)
            if kind == WALK:
                for _, walk_time, _, source, _, target in moves:
                    walks.setdefault(source, [(source, 0)]).append((target, walk_time))
            elif kind == START:
                starts.extend(moves)
            elif day in pending_days:
                pending_days.remove(day)
                yield search_day(day, moves)
        # Also search days with no hops, since some journeys can be completed on foot.
        yield from (search_day(day, []) for day in pending_days)


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over rows as tuples of their ``BLOCK``, ``PART`` and ``MOVE_COLUMNS`` values."""

    def column_values(name: str) -> list:
        return batch[name].to_numpy(zero_copy_only=False).tolist()

    return zip(
        *(zip(*map(column_values, names)) for names in (BLOCK, PART, MOVE_COLUMNS))
    )


class _ScanState:
    """Tracks the journeys that have not reached each place, and pending departures and arrivals."""

    def __init__(
        self, midnight: int, starts: list[tuple], walks: dict, with_changes: bool
    ) -> None:
        self._walks = walks
        self._trace = _PathTracker() if with_changes else None
        self._unfinished = (1 << len(starts)) - 1
        self._absent = defaultdict(partial(int, self._unfinished))
        self._bound_for = defaultdict(int)
        self._journeys = []
        self._unstarted = deque()
        self._due = []
        self._found = []
        for index, (departure, _, _, source, journey_id, target) in enumerate(starts):
            self._journeys.append((journey_id, midnight + departure))
            self._unstarted.append((midnight + departure, source, index))
            self._bound_for[target] |= 1 << index

    def run(self, hops: Iterable[tuple]) -> list[tuple]:
        """Scan the sorted hops and return (id, duration, transfers) for each completed journey."""
        for instant, hop_group in groupby(
            hops, lambda hop: hop[0] if hop[0] == hop[1] else None
        ):
            if instant is None:
                for hop_batch in batched(hop_group, HOPS_PER_STEP):
                    self._take([[0, hop, None] for hop in hop_batch])
            else:
                self._take_at_once(list(hop_group))
        self._advance(math.inf)
        return self._found

    def _take_at_once(self, hops: Sequence[tuple]) -> None:
        """Process zero-duration hops until a fixed point, since they can chain in any order."""
        seen_riders = [0] * len(hops)
        while self._take(rides := [[0, hop, None] for hop in hops]) and len(hops) > 1:
            for index, ride in enumerate(rides):
                ride[RIDERS], seen_riders[index] = (
                    ride[RIDERS] & ~seen_riders[index],
                    ride[RIDERS],
                )
            self._due = [event for event in self._due if event[2][RIDERS]]

    def _take(self, rides: Sequence[list]) -> bool:
        """Enqueue each ride's departure and arrival events, then advance to the last departure."""
        enqueue, walks = self._due.append, self._walks
        for ride in rides:
            departure, arrival, _, source, _, target = ride[TAKEN]
            enqueue((departure, source, ride, None))
            for place, walk_time in walks.get(target) or [(target, 0)]:
                enqueue((arrival + walk_time, place, ride, walk_time))
        return self._advance(departure)

    def _advance(self, now: float) -> bool:
        """Process all events due by ``now`` and return whether any journey reached a new place."""
        events = sorted(chain(self._set_out(now), self._due), key=itemgetter(0))
        num_due = bisect_right(events, now, key=itemgetter(0))
        unreached = self._absent
        riders_by_target = self._bound_for
        tracker = self._trace
        progressed = False
        for time, place, ride, walk_time in events[:num_due]:
            if walk_time is None:
                ride[RIDERS] = self._unfinished ^ (self._unfinished & unreached[place])
                if tracker and ride[RIDERS]:
                    ride[ABOARD] = tracker.board(ride[TAKEN], self._unfinished)
            elif new_riders := ride[RIDERS] & unreached[place]:
                unreached[place] ^= new_riders
                progressed = True
                if tracker:
                    tracker.recent[place].append((new_riders, ride[ABOARD], walk_time))
                if finished_riders := new_riders & riders_by_target[place]:
                    self._finish(place, finished_riders, time)
        self._due = events[num_due:]
        if tracker:
            tracker.tidy(num_due, self._unfinished)
        return progressed

    def _set_out(self, now: float) -> Iterator[tuple]:
        while self._unstarted and self._unstarted[0][0] <= now:
            departure, origin, index = self._unstarted.popleft()
            initial_ride = [1 << index, None, ([1 << index], None, None)]
            for place, walk_time in self._walks.get(origin) or [(origin, 0)]:
                yield departure + walk_time, place, initial_ride, walk_time

    def _finish(self, place: str, riders: int, time: int) -> None:
        self._unfinished ^= riders
        while riders:
            index = riders.bit_length() - 1
            riders ^= 1 << index
            journey_id, departure = self._journeys[index]
            transfers = self._trace.changes(place, 1 << index) if self._trace else []
            self._found.append((journey_id, time - departure, transfers))


class _PathTracker:
    """Records each unfinished journey's first arrivals and boardings for path reconstruction.

    ``levels[k]`` is the bitmask of riders who have taken k rides. A ``boarding`` is a linked-list
    node: (riders, hop id, place, previous boarding on the line). The ``recent`` arrivals at a place
    are merged into its levels lazily, when a bus departs from it; by then many of their riders have
    finished.
    """

    def __init__(self) -> None:
        self.recent = defaultdict(list)
        self._earlier = defaultdict(list)
        self._levels = defaultdict(list)
        self._until_sweep = EVENTS_PER_SWEEP
        self._aboard: dict[str, tuple] = {}

    def board(self, hop: tuple, unfinished: int) -> tuple:
        """Update the line's boarding state. Riders board at the first place with fewest rides."""
        _, _, line, place, hop_id, _ = hop
        previous_levels, boarding, _ = self._aboard.get(line, ([], None, None))
        levels, boarding_riders = [0], 0
        place_levels = self._levels_at(place, unfinished)
        for on_board, waiting in zip_longest(
            previous_levels[1:], place_levels, fillvalue=0
        ):
            levels.append(riders := (on_board | waiting) & unfinished)
            unfinished ^= riders
            if riders != on_board:
                boarding_riders |= riders ^ (riders & on_board)
        while not levels[-1]:
            levels.pop()
        if boarding_riders:
            boarding = boarding_riders, hop_id, place, boarding
        boarding_state = self._aboard[line] = levels, boarding, hop_id
        return boarding_state

    def tidy(self, num_events: int, unfinished: int) -> None:
        """Periodically prune the arrival records of finished journeys."""
        self._until_sweep -= num_events
        if self._until_sweep < 0:
            for place in list(self.recent):
                self._levels_at(place, unfinished)
            for arrivals in self._earlier.values():
                arrivals[:] = [
                    arrival for arrival in arrivals if arrival[RIDERS] & unfinished
                ]
            self._until_sweep = EVENTS_PER_SWEEP + sum(map(len, self._earlier.values()))

    def changes(self, place: str, rider_mask: int) -> list[tuple]:
        """Return (feeder hop, walk time, onward hop) for each transfer on a rider's path."""
        transfers, onward_hop_id = [], None
        while True:
            for riders, boarding_state, walk_time in reversed(
                self._earlier[place] + self.recent[place]
            ):
                if riders & rider_mask:
                    break
            _, boarding, feeder_hop_id = boarding_state
            if boarding is None:
                return transfers[::-1]
            if onward_hop_id is not None:
                transfers.append((feeder_hop_id, walk_time, onward_hop_id))
            while not boarding[RIDERS] & rider_mask:
                boarding = boarding[-1]
            _, onward_hop_id, place, _ = boarding

    def _levels_at(self, place: str, unfinished: int) -> list[int]:
        place_levels = self._levels[place]
        for arrival in self.recent.pop(place, ()):
            new_riders, (levels, _, _), _ = arrival
            if new_riders := new_riders & unfinished:
                self._earlier[place].append(arrival)
                place_levels += [0] * (len(levels) - len(place_levels))
                for num_rides, riders in enumerate(levels):
                    if riders := riders & new_riders:
                        place_levels[num_rides] |= riders
                        if riders == new_riders:
                            break
        return place_levels
