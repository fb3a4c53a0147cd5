"""A competitor's rank at a point in time, without building the table for every such point.

Each row is a state that one competitor holds after the moment `since`, up to and including the
moment `until`. Its rank is one more than the number of better states that are held at `until`.
Joining moments to competitors would be quadratic in the size of a league. Instead:

1. All states of a group are numbered once, from best to worst.
2. These places are the leaves of a tree with 16 branches per node. A sweep through time keeps, for
   every node, a running count of the held states under each branch.
3. A state adds up, on its way from leaf to root, the counts of the branches before its own.

At the lowest level a branch is a bitmap of 60 places, so one node covers 960 states. That is a
whole season of an ordinary league; a league 16 times as large needs one more level.

A group that is too large for one task is cut into bands of neighbouring places, each swept as above.
A second sweep, cut into periods of time, counts the states held in better bands. So a state is shuffled
a fixed number of times however large its group, and the levels of both trees stay inside the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.ordering import GroupOrdering, FrameEnd
from touchline.sources.scratch import materialize

_BRANCH_BITS = 4
_BRANCHES = 1 << _BRANCH_BITS
# Bitmaps are summed as signed 64-bit numbers, so they stay clear of the top bits.
_BITMAP_SIZE = 60
_BRANCH_WEIGHT_EXPRS = {
    f"held_{n}": f"IF(branch = {n}, weight, 0L)" for n in range(_BRANCHES)
}
_PRECEDING_BRANCH_EXPRS = [
    f"IF(branch > {n}, held_{n}, 0L)" for n in range(_BRANCHES - 1)
]


def compute_rank_terms(
    states: DataFrame,
    group: Sequence[str],
    best_first: Sequence[str],
    identity: Sequence[str],
    bounded: bool = False,
) -> DataFrame:
    """One or more rows per state whose `rank` column sums to the state's rank at its `until`.

    Args:
        states: rows with comparable `since` and `until` columns. A null `since` is the beginning.
        best_first: SQL expressions that order a group's states.
        identity: the columns that tell a group's states apart, and break the remaining ties. Other
            columns are returned too, but are null on all of a state's rows but one.
        bounded: the caller has checked that every group suits one task.
    """
    if bounded:
        return _rank_within_groups(states, group, best_first, identity)
    states = materialize(states, "states")
    table = GroupOrdering(states, group, [*best_first, *identity])
    banded = table.with_slice(states, "band")
    terms = _rank_within_groups(
        table.deal(banded, "band"), [*group, "band"], best_first, identity
    ).drop("band")
    if not table.is_cut:
        return terms
    return terms.unionByName(
        _rank_offsets_across_bands(banded, group, identity, table.most_slices),
        allowMissingColumns=True,
    )


def _rank_within_groups(
    states: DataFrame,
    group: Sequence[str],
    best_first: Sequence[str],
    identity: Sequence[str],
) -> DataFrame:
    """The rank within groups that suit one task. Time runs backwards: a state comes on at `until`, off at `since`.

    The switches of a moment tie, so a state sees them all as it comes on.
    """
    key = [*group, *identity]
    others = [name for name in states.columns if name not in key]
    table = GroupOrdering(states, group, [*best_first, *identity], bounded=True)
    placed = table.overall(
        table.number(states, "place", "bigint"), {"places": "count(*)"}
    )
    nodes = _explode_tree_path(
        placed, f"(place - 1) DIV {_BITMAP_SIZE}", f"(places - 1) DIV {_BITMAP_SIZE}"
    )
    events = nodes.selectExpr("*", "explode(array(true, false)) AS asks").selectExpr(
        *(*key, "level", "node", "branch", "asks"),
        f"IF(asks, 1, -1) * IF(level = 0, 1L << int((place - 1) % {_BITMAP_SIZE}), 1L) AS weight",
        "IF(asks, until, since) AS moment",
        *(f"IF(asks AND level = 0, {name}, NULL) AS {name}" for name in others),
    )
    answers = _accumulate_branch_weights(
        events.filter("moment IS NOT NULL"), group, ["moment"], "ties"
    )
    own_bitmap = f"array({', '.join(_BRANCH_WEIGHT_EXPRS)})[branch] & (weight - 1)"
    lowest = " + ".join(
        f"bit_count({bitmap})" for bitmap in [own_bitmap, *_PRECEDING_BRANCH_EXPRS]
    )
    return answers.selectExpr(
        *states.columns,
        f"IF(level = 0, 1 + {lowest}, {' + '.join(_PRECEDING_BRANCH_EXPRS)}) AS rank",
    )


def _rank_offsets_across_bands(
    banded: DataFrame, group: Sequence[str], identity: Sequence[str], bands: int
) -> DataFrame:
    """The number of states that better bands hold at each state's `until`.

    Within a moment the better bands switch first, so even one moment may be cut into several periods.
    """
    switches = banded.selectExpr("*", "explode(array(true, false)) AS asks").selectExpr(
        *group,
        *identity,
        "band",
        "asks",
        "IF(asks, 1L, -1L) AS weight",
        "IF(asks, until, since) AS moment",
    )
    timeline = GroupOrdering(
        switches, group, ["moment", "-band", *identity], descending=True
    )
    switches = timeline.with_slice(switches, "period").selectExpr(
        *(*group, "period", "band", "asks", "weight", "moment"),
        *(f"IF(asks, {name}, NULL) AS {name}" for name in identity),
    )
    # Each period opens with one row per band for all that the periods before it have left switched on.
    so_far = f"OVER (PARTITION BY {', '.join(group)}, band ORDER BY period)"
    gains = switches.groupBy(*group, "band", "period").agg(
        F.expr("sum(weight) AS gain")
    )
    held = gains.selectExpr(
        "*", f"sum(gain) {so_far} AS weight", f"lead(period) {so_far} AS next_period"
    )
    openings = held.filter("weight <> 0").selectExpr(
        *group, "band", "weight", "explode(sequence(period + 1, next_period)) AS period"
    )
    dealt = timeline.deal(
        switches.unionByName(openings, allowMissingColumns=True), "period"
    )
    events = _explode_tree_path(dealt, "band", f"{bands - 1}")
    answers = _accumulate_branch_weights(
        events, [*group, "period"], ["asks IS NULL", "moment", "-band"], "row"
    )
    return answers.selectExpr(
        *group, *identity, f"{' + '.join(_PRECEDING_BRANCH_EXPRS)} AS rank"
    )


def _accumulate_branch_weights(
    events: DataFrame,
    group: Sequence[str],
    latest_first: Sequence[str],
    up_to: FrameEnd,
) -> DataFrame:
    """The events that ask, with what each branch of their node holds by then. A group lies in one task already."""
    timeline = GroupOrdering(
        events, [*group, "level", "node"], latest_first, descending=True, bounded=True
    )
    # Left to itself, the window would add a column per branch first, and hold them all in its sort.
    return timeline.running_sum(
        timeline.sort(events), _BRANCH_WEIGHT_EXPRS, up_to
    ).filter("asks")


def _explode_tree_path(rows: DataFrame, leaf: str, last_leaf: str) -> DataFrame:
    """Each row once per `level` of the tree, with the `node` above its leaf and the `branch` that leads there."""
    top_level = f"int((length(bin({last_leaf})) - 1) DIV {_BRANCH_BITS})"
    path = f"(({leaf}) >> ({_BRANCH_BITS} * level))"
    return rows.selectExpr(
        "*", f"explode(sequence(0, {top_level})) AS level"
    ).selectExpr(
        "*", f"{path} >> {_BRANCH_BITS} AS node", f"int({path} % {_BRANCHES}) AS branch"
    )
