"""Skew-resistant window operations: row numbers, running aggregates and lookbacks.

A window sends all rows of a group to one task. `GroupOrdering` measures group sizes first. If all groups are
small, its methods use plain windows. Otherwise, large groups are range-partitioned by sort key into
slices. Each slice is windowed independently and then combined with a one-row aggregate of the
preceding slices. Results are exact and do not depend on the slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from copy import copy
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.scratch import materialize

SLICE_ROWS_SETTING = "spark.touchline.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
# Maximum number of slice boundaries. Beyond this, slices get larger, which bounds every broadcast in this module.
MAX_CUTS = 50_000
# Sampled keys per slice. Higher values give more evenly sized slices.
_KEYS_PER_SLICE = 8
# Target partition size for `deal`. Chained windows buffer a copy of these rows for each sort.
ROWS_PER_TASK = 100_000

# Upper bound of the window frame: the previous row, the current row, or the current row and all its ties.
FrameEnd = Literal["previous", "row", "ties"]
_FRAMES = {
    "previous": "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    "row": "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW",
    "ties": "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW",
}
# SQL templates for each running aggregate: the aggregate itself, and its merge with the preceding slices' result.
_FOLDS = {
    "sum": ("sum({})", "coalesce({own}, 0) + coalesce({earlier}, 0)"),
    "min": ("min({})", "least({own}, {earlier})"),
    "last": ("last({}, true)", "coalesce({own}, {earlier})"),
}


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def deal(
    rows: DataFrame, key: Sequence[str], count: int, in_ranges: bool = False
) -> DataFrame:
    """Hash- or range-partition `rows` by `key` into enough partitions for `count` rows.

    Spark sizes partitions by compressed bytes, a poor estimate for rows that are later exploded and sorted.
    """
    repartition = rows.repartitionByRange if in_ranges else rows.repartition
    if count <= ROWS_PER_TASK:
        return repartition(*key)
    return repartition(
        max(
            -(-count // ROWS_PER_TASK),
            rows.sparkSession.sparkContext.defaultParallelism,
        ),
        *key,
    )


def _with_sql_columns(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def count_below(
    rows: DataFrame, ascending: str, value: str, max_length: int, name: str
) -> DataFrame:
    """Add the number of elements less than `value` in the sorted array `ascending`, using binary search.

    `max_length` is an upper bound on the array's length. A null array is treated as empty.
    """
    rows = rows.withColumn(name, F.lit(0))
    for power in reversed(range(max_length.bit_length())):
        probe = f"{name} + {1 << power}"
        rows = _with_sql_columns(
            rows,
            {
                name: f"IF(try_element_at({ascending}, {probe}) < {value}, {probe}, {name})"
            },
        )
    return rows


class GroupOrdering:
    """Window operations over ordered groups, with oversized groups split across tasks.

    Args:
        rows: the DataFrame, scanned on construction to measure group sizes. The methods accept any
            DataFrame with these rows or a subset of them, and scan it twice if a group was split.
        group_cols: non-null grouping columns.
        order_by: SQL expressions that sort each group. Tied rows stay in the same slice.
        descending: whether to reverse the entire sort order.
        bounded: skip measuring group sizes because the caller has verified that every group fits in one task.
        in_ranges: range-partition groups and slices so the output can be written without another shuffle.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        order_by: Sequence[str],
        *,
        descending: bool = False,
        bounded: bool = False,
        in_ranges: bool = False,
    ):
        self._group = list(group_cols)
        self._order = list(order_by)
        self._descending = descending
        self._in_ranges = in_ranges
        self._sort_key = (
            "struct("
            + ", ".join(f"{expr} AS k{n}" for n, expr in enumerate(order_by))
            + ")"
        )
        self._cuts: DataFrame | None = None
        self._most_cuts = 0
        self._count = 0
        if not bounded:
            self._cut_large_groups(rows)

    @property
    def is_cut(self) -> bool:
        """Whether any group is split across tasks."""
        return self._cuts is not None

    @property
    def most_slices(self) -> int:
        """The maximum number of slices in any group."""
        return self._most_cuts + 1

    def with_slice(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's slice index. Indices are consecutive in sort order and start at 0 unless descending."""
        return (
            self._sliced(rows).withColumnRenamed("_slice", name)
            if self.is_cut
            else rows.withColumn(name, F.lit(0))
        )

    def deal(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Repartition by the grouping columns and `extra_cols`, sizing partitions from the measured row count."""
        return deal(rows, [*self._group, *extra_cols], self._count, self._in_ranges)

    def sort(self, rows: DataFrame) -> DataFrame:
        """Sort within partitions so later windows can skip their sort. Each group must be in a single partition."""
        sort_cols = (
            F.expr(expr).desc() if self._descending else F.expr(expr)
            for expr in self._order
        )
        return rows.sortWithinPartitions(*self._group, *sort_cols)

    def split_by(self, column: str) -> GroupOrdering:
        """Return a copy of this ordering with the non-null `column` added to the grouping columns."""
        subgroup_ordering = copy(self)
        subgroup_ordering._group = [*self._group, column]
        return subgroup_ordering

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` if any group is split, since the window methods then scan their input twice."""
        return materialize(rows, "sliced") if self.is_cut else rows

    def number(self, rows: DataFrame, name: str, data_type: str = "int") -> DataFrame:
        """Add a 1-based row number within each group."""
        if not self.is_cut:
            rows = self.deal(rows) if self._in_ranges else rows
            return _with_sql_columns(
                rows,
                {name: f"cast(row_number() OVER ({self._window()}) AS {data_type})"},
            )
        return _with_sql_columns(
            self.running_sum(rows, {name: "1"}), {name: f"cast({name} AS {data_type})"}
        )

    def overall(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, str],
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Add SQL aggregates over each row's entire group. `source` is an optional cheaper source of the same rows."""
        if not self.is_cut:
            window_spec = f"PARTITION BY {', '.join(self._group)}"
            return _with_sql_columns(
                rows,
                {
                    name: f"{sql} OVER ({window_spec})"
                    for name, sql in aggregates.items()
                },
            )
        groups = (rows if source is None else source).groupBy(*self._group)
        totals = groups.agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        )
        return rows.join(materialize(totals, "totals"), self._group)

    def running_sum(
        self, rows: DataFrame, exprs: Mapping[str, str], up_to: FrameEnd = "row"
    ) -> DataFrame:
        """Add the running sum of each expression, or 0 if the frame has no values."""
        return self._running(rows, "sum", exprs, up_to)

    def running_min(
        self, rows: DataFrame, exprs: Mapping[str, str], up_to: FrameEnd = "row"
    ) -> DataFrame:
        """Add the running minimum of each expression, or null if the frame has no values."""
        return self._running(rows, "min", exprs, up_to)

    def carry_forward(
        self, rows: DataFrame, exprs: Mapping[str, str], up_to: FrameEnd = "row"
    ) -> DataFrame:
        """Forward-fill each expression with its last non-null value, or null if there is none."""
        return self._running(rows, "last", exprs, up_to)

    def look_back(
        self, rows: DataFrame, max_lag: int, columns: Mapping[str, str]
    ) -> DataFrame:
        """Add window expressions that read at most `max_lag` preceding rows, such as `lag(x) OVER ({window})`."""
        columns = {
            name: sql.format(window=self._window()) for name, sql in columns.items()
        }
        if not self.is_cut:
            return _with_sql_columns(rows, columns)
        slice_rows = self._sliced(rows).selectExpr("*", "false AS _borrowed")
        with_overlap = slice_rows.unionByName(
            self._slice_tails(rows, max_lag).selectExpr("*", "true AS _borrowed")
        )
        windowed = _with_sql_columns(self.deal(with_overlap, "_slice"), columns)
        return windowed.filter("NOT _borrowed").drop("_borrowed", "_slice")

    def _window(self, reverse: bool = False) -> str:
        direction = "DESC" if self._descending != reverse else "ASC"
        partition = ", ".join([*self._group, "_slice"] if self.is_cut else self._group)
        return f"PARTITION BY {partition} ORDER BY {', '.join(f'{expr} {direction}' for expr in self._order)}"

    def _running(
        self, rows: DataFrame, kind: str, exprs: Mapping[str, str], up_to: FrameEnd
    ) -> DataFrame:
        agg_template, merge_template = _FOLDS[kind]
        over_clause = f"OVER ({self._window()} {_FRAMES[up_to]})"
        local_exprs = {
            name: f"{agg_template.format(expr)} {over_clause}"
            for name, expr in exprs.items()
        }
        if not self.is_cut:
            return _with_sql_columns(
                rows,
                {
                    name: merge_template.format(own=local_exprs[name], earlier="NULL")
                    for name in exprs
                },
            )
        # Repartition by slice explicitly: partitioning by group alone would satisfy the window's required distribution.
        key = [*self._group, "_slice"]
        windowed = _with_sql_columns(
            self.deal(self._sliced(rows), "_slice"), local_exprs
        )
        joined = windowed.join(
            F.broadcast(self._earlier_slices(rows, kind, exprs)), key, "left"
        )
        merged_exprs = {
            name: merge_template.format(own=name, earlier=f"_earlier.{name}")
            for name in exprs
        }
        return _with_sql_columns(joined, merged_exprs).selectExpr(
            *dict.fromkeys([*rows.columns, *exprs])
        )

    def _earlier_slices(
        self, rows: DataFrame, kind: str, exprs: Mapping[str, str]
    ) -> DataFrame:
        """Aggregate all rows preceding each slice of a split group. Returns at most two rows per slice boundary."""
        agg_template = summary_template = _FOLDS[kind][0]
        if kind == "last":
            agg_func = "min_by" if self._descending else "max_by"
            summary_template = (
                f"{agg_func}({{0}}, IF({{0}} IS NULL, NULL, {self._sort_key}))"
            )
        slices = self._sliced(rows, "inner").groupBy(*self._group, "_slice")
        summaries = slices.agg(
            *(
                F.expr(f"{summary_template.format(expr)} AS {name}")
                for name, expr in exprs.items()
            )
        )
        over_clause = f"OVER (PARTITION BY {', '.join(self._group)} ORDER BY _slice {_FRAMES['previous']})"
        prefix_aggs = ", ".join(
            f"{agg_template.format(name)} {over_clause} AS {name}" for name in exprs
        )
        return summaries.selectExpr(
            *self._group, "_slice", f"struct({prefix_aggs}) AS _earlier"
        )

    def _slice_tails(self, rows: DataFrame, max_lag: int) -> DataFrame:
        """Replicate each slice's last rows to the next `max_lag` slices, as a slice may be shorter than the lookback."""
        reverse_numbered = _with_sql_columns(
            self._sliced(rows, "inner"),
            {"_step": f"row_number() OVER ({self._window(True)})"},
        )
        partition_clause = f"PARTITION BY {', '.join(self._group)}"
        tails = reverse_numbered.filter(f"_step <= {max_lag}")
        tails = _with_sql_columns(
            tails, {"_step": f"dense_rank() OVER ({partition_clause} ORDER BY _slice)"}
        )
        following_window = f"{partition_clause} ORDER BY _step RANGE BETWEEN 1 FOLLOWING AND {max(max_lag, 1)} FOLLOWING"
        with_target_slices = _with_sql_columns(
            tails, {"_next": f"collect_set(_slice) OVER ({following_window})"}
        )
        return with_target_slices.selectExpr(*rows.columns, "explode(_next) AS _slice")

    def _sliced(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Add a `_slice` index that increases in sort order. An inner join keeps only the split groups."""
        keyed = rows.selectExpr("*", f"{self._sort_key} AS _key")
        with_boundaries = keyed.join(
            F.broadcast(self._cuts), self._cuts.columns[:-1], how
        )
        indexed = count_below(
            with_boundaries, "_cuts", "_key", self._most_cuts, "_slice"
        )
        return indexed.selectExpr(
            *rows.columns, "-_slice AS _slice" if self._descending else "_slice"
        )

    def _cut_large_groups(self, rows: DataFrame) -> None:
        """Use every nth key of a sorted sample as a slice boundary. Groups with too few sampled keys are not split."""
        max_rows = get_max_rows_per_task(rows.sparkSession)
        group_sizes = rows.groupBy(*self._group).count()
        max_group_size, self._count = group_sizes.selectExpr(
            "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
        ).first()
        if max_group_size <= max_rows:
            return
        rows_per_slice = max(max_rows // 2, 2 * self._count // MAX_CUTS, 1)
        keys_per_slice = min(_KEYS_PER_SLICE, rows_per_slice)
        keys = rows.selectExpr(*self._group, f"{self._sort_key} AS _key")
        sample = keys.filter(
            f"pmod(xxhash64(*), {rows_per_slice // keys_per_slice}) = 0"
        ).selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(self._group)} ORDER BY _key) AS _place",
        )
        boundary_keys = sample.filter(f"_place % {keys_per_slice} = 0").limit(MAX_CUTS)
        boundaries = materialize(
            boundary_keys.groupBy(*self._group).agg(
                F.expr("sort_array(collect_list(_key)) AS _cuts")
            ),
            "cuts",
        )
        self._most_cuts = boundaries.selectExpr(
            "coalesce(max(size(_cuts)), 0)"
        ).first()[0]
        self._cuts = boundaries if self._most_cuts else None


def number_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    name: str,
    *,
    bounded: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group, evaluating `rows` only once."""
    if not bounded:
        rows = materialize(rows, name)
    return GroupOrdering(rows, group_cols, order_by, bounded=bounded).number(rows, name)
