"""Skew-aware running aggregates over each key's ordered rows.

A plain window sorts all rows of a key in one task. Here the rows of hot keys are range-partitioned into
slices that are processed in parallel. Each slice starts from a single carry row, which holds the aggregate
of the preceding slices. Every other key forms one slice, so the data is still shuffled only once.

Lag and lead, as-of joins, rolling counts, sessionization, ranks and exact percentiles can all be expressed
as running sums, minima or maxima, and are built on this module.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_set,
    desc,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from trunkline.functions.evaluation import pushdown_barrier
from trunkline.functions.time import EXACT_TIME_OPTIONS
from trunkline.operators.skew import find_hot_keys, get_shuffle_partitions

MAX_RANGE_BOUNDARIES = 16_384
_BOUNDARIES_PER_TASK = 8
_SLICE = "_slice"
_IS_DATA = "_is_data"
_POSITION = "_position"
_PASSED = "_passed"
_GROUP = "_group"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate from a key's first row to the current row, including ties.

    `combine` is `F.sum`, `F.min` or `F.max`; applied to a struct, the last two propagate whole records.
    `backward` starts from the key's last row instead. `exclusive` excludes the current row, in which case
    rows that tie with it may or may not be included.
    """

    combine: Callable[[Column | str], Column]
    value: Column
    backward: bool = False
    exclusive: bool = False


class SkewAwareWindow:
    """A per-key window in ascending order (nulls first), with range boundaries that split its hot keys.

    The boundaries are sampled from `df`. They only affect load balancing, so an instance can be reused for
    DataFrames derived from `df`. Input is read more than once: materialize it if it is expensive to compute.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order_by)
        self.hot = find_hot_keys(df, keys)
        self._cuts = self._choose_cuts(df) if self.hot else None

    def running(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per named aggregate to `df`."""
        with_values = df.withColumns(
            {name: aggregate.value for name, aggregate in aggregates.items()}
        )
        if self._cuts is None:
            return _apply_running_aggregates(
                with_values, self.keys, self.order, aggregates
            )

        sliced = self._with_slice(with_values, self._cuts)
        # At most two rows per boundary and one per hot key, regardless of table size.
        slice_totals = (
            sliced.filter(self.hot.matches())
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    aggregate.combine(name).alias(name)
                    for name, aggregate in aggregates.items()
                )
            )
        )
        if not self._cuts.has_ties:
            return self._scan_slices(sliced, slice_totals, aggregates)
        on_boundary = col(_SLICE) % 2 == 1
        interior_results = self._scan_slices(
            sliced.filter(~on_boundary), slice_totals, aggregates
        )
        return interior_results.unionByName(
            self._answer_ties(sliced.filter(on_boundary), slice_totals, aggregates)
        )

    def _scan_slices(
        self,
        sliced: DataFrame,
        slice_totals: DataFrame,
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        """Compute running aggregates per slice, seeded with the total of the preceding slices (following, if backward)."""
        exclusive_aggs = {
            name: replace(aggregate, exclusive=True)
            for name, aggregate in aggregates.items()
        }
        carry_rows = _apply_running_aggregates(
            slice_totals, self.keys, [_SLICE], exclusive_aggs
        ).withColumn(_IS_DATA, lit(False))
        combined = sliced.withColumn(_IS_DATA, lit(True)).unionByName(
            carry_rows, allowMissingColumns=True
        )
        windowed = _apply_running_aggregates(
            combined, [*self.keys, _SLICE], self.order, aggregates, lead=[_IS_DATA]
        )
        return windowed.filter(_IS_DATA).drop(_SLICE, _IS_DATA)

    def _answer_ties(
        self,
        tied_rows: DataFrame,
        slice_totals: DataFrame,
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        """Broadcast one shared result to the rows tied on each boundary, to avoid shuffling and sorting them."""
        join_key = struct(*self.keys, _SLICE)
        slice_results = _apply_running_aggregates(
            slice_totals, self.keys, [_SLICE], aggregates
        ).select(join_key.alias(_GROUP), *aggregates)
        joined = (
            tied_rows.drop(*aggregates)
            .withColumn(_GROUP, join_key)
            .join(broadcast(slice_results), _GROUP)
        )
        return joined.drop(_SLICE, _GROUP)

    def _position(self) -> Column:
        return struct(xxhash64(*self.keys).alias("_key_hash"), *self.order)

    def _choose_cuts(self, df: DataFrame) -> "_Cuts":
        """Sample range boundaries from the rows of hot keys, so that dense ranges get narrow slices."""
        target_count = min(
            _BOUNDARIES_PER_TASK * get_shuffle_partitions(df.sparkSession),
            MAX_RANGE_BOUNDARIES,
        )
        positions = df.filter(self.hot.matches()).select(
            self._position().alias(_POSITION)
        )
        sampled = positions.sample(
            min(0.5, target_count / self.hot.estimated_rows), seed=0
        )
        boundaries = F.slice(collect_set(_POSITION), 1, 2 * MAX_RANGE_BOUNDARIES)
        summary = sampled.agg(
            to_json(boundaries, EXACT_TIME_OPTIONS), size(boundaries), F.count("*")
        )
        boundaries_json, boundary_count, sample_count = summary.first()
        # Using a literal keeps the boundaries identical across plan branches and task retries.
        position_type = positions.schema[_POSITION].dataType.toNullable()
        literal = from_json(
            lit(boundaries_json), ArrayType(position_type), EXACT_TIME_OPTIONS
        )
        return _Cuts(
            sort_array(literal),
            position_type,
            boundary_count,
            has_ties=sample_count > boundary_count,
        )

    def _with_slice(self, df: DataFrame, boundaries: "_Cuts") -> DataFrame:
        """Assign ordered slice ids by binary search: odd for rows on a boundary, even for rows in between.

        Each search step is a separate projection, which, unlike a lambda, supports whole-stage codegen.
        """
        position = col(_POSITION)
        boundary_index = col(_PASSED)
        hot_position = when(
            self.hot.matches(), self._position().cast(boundaries.position_type)
        )
        indexed = df.withColumns({_POSITION: hot_position, _PASSED: lit(0)})
        for step in (
            2**power for power in reversed(range(boundaries.count.bit_length()))
        ):
            should_advance = position >= get(
                boundaries.positions, boundary_index + (step - 1)
            )
            indexed = indexed.withColumn(
                _PASSED, boundary_index + when(should_advance, step).otherwise(0)
            )
        on_boundary = when(
            position == get(boundaries.positions, boundary_index - 1), 1
        ).otherwise(0)
        return indexed.withColumn(
            _SLICE, pushdown_barrier(2 * boundary_index - on_boundary)
        ).drop(_POSITION, _PASSED)


@dataclass(frozen=True)
class _Cuts:
    positions: Column
    position_type: StructType
    count: int
    has_ties: bool


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by `keys` and ordered by `order_by`. See `SkewAwareWindow`."""
    return SkewAwareWindow(df, keys, order_by).running(df, **aggregates)


def previous(*columns: str) -> RunningAggregate:
    """Build a lag aggregate that returns the previous row's `columns` as a struct. Ordering columns must come first."""
    return RunningAggregate(F.max, struct(*columns), exclusive=True)


def as_of_join(
    probes: DataFrame, records: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add `value_col` to each probe row from its key's latest record at or before its `time`, or null if none.

    `time` is an integer column in both DataFrames. Ties on `time` are broken by the smallest `value_col`.
    The DataFrames are unioned and scanned once, which avoids joining each probe to all earlier records.
    """
    is_probe = col("_is_probe")
    combined = probes.withColumn("_is_probe", lit(True)).unionByName(
        records.select(*keys, "time", value_col, lit(False).alias("_is_probe")),
        allowMissingColumns=True,
    )
    latest_first = when(~is_probe, struct((-col("time")).alias("age"), value_col))
    windowed = running(
        combined, keys, ["time"], _latest=RunningAggregate(F.min, latest_first)
    )
    return windowed.filter(is_probe).select(
        *probes.columns, col("_latest")[value_col].alias(value_col)
    )


def _apply_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    lead: Sequence[str] = (),
) -> DataFrame:
    """Replace each named column with its running aggregate. `lead` lists leading sort columns, always ascending."""
    columns = {}
    for name, aggregate in aggregates.items():
        direction = desc if aggregate.backward else asc
        window = Window.partitionBy(*keys).orderBy(*lead, *map(direction, order_by))
        if aggregate.exclusive:
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        columns[name] = aggregate.combine(name).over(window)
    return df.withColumns(columns)
