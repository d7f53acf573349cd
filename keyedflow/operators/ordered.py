"""Order-aware computations that stay parallel on hot keys.

Several operators depend on record order within a group: the running stream
time of a source partition, the balance fold of a customer, a running count.
The obvious plan, ``Window.partitionBy(group).orderBy(order)``, puts a whole
group into one task; a key holding a third of the data would then run on one
core.  Here every such computation is done in two levels:

1. Rows are cut into *segments*: contiguous ranges of the leading order
   column (``floor((lead - origin) / width)``).  Each (group, segment) is
   small, so the per-row window work runs in parallel across segments.
2. One summary row per (group, segment) is combined across segments in
   order.  There are at most ``rows / rows_per_segment`` segments per group,
   so this level stays small however large the data grows.

Only associative summaries are combined: a maximum, a count, and the balance
fold, whose segment summary ``(first, last, deposited, withdrawn)`` combines
by adding the step between one segment's last balance and the next one's
first.  The cuts come from a cheap scan of the lead column
(``SegmentPlan.of``); they only affect speed, never results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SEG = "_segment"

# Marks the first row of each group where a function gets many groups at once.
BEGINS = "_begins"

# Rows per segment, summed over all groups.  A (group, segment) never holds
# more, which bounds the per-task sort of the first level.
DEFAULT_ROWS_PER_SEGMENT = 4_000_000

# Quantiles taken of the lead column at most.  Ranges between them are cut
# further by arithmetic, so planning costs the same however large the data is.
MAX_RANGES = 1_000


@dataclass(frozen=True)
class SegmentPlan:
    """How to cut the leading order column into contiguous segments.

    Either equal-width (``origin``, ``width``) or, when ``edges`` is set,
    equal-frequency: approximate quantiles bound ranges with about the same
    number of rows however unevenly the order column is spread, and each
    range is cut into ``parts`` segments of equal width.
    """

    lead: str
    origin: int = 0
    width: int = 1 << 62
    segments: int = 1
    edges: tuple[float, ...] = ()
    parts: int = 1

    @staticmethod
    def of(df: DataFrame, lead: str, rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT) -> "SegmentPlan":
        """Size segments from the row count and the lead column's distribution.

        ``lead`` is a numeric column, or a timestamp (cut on epoch
        milliseconds).  Run it on the source table, before costly steps: the
        count reads only file metadata, and the quantiles (needed only when
        there is more than one segment) read only the lead column.  At most
        ``MAX_RANGES`` quantiles are taken, whatever the number of rows.
        """
        n = df.count()
        segments = max(1, math.ceil(n / rows_per_segment))
        if segments == 1:
            return SegmentPlan(lead)
        ranges = min(segments, MAX_RANGES)
        lead_values = df.select(_lead_expr(df, lead).cast("double").alias("_lead"))
        low, *inner, high = lead_values.approxQuantile("_lead", [i / ranges for i in range(ranges + 1)], 1.0 / (4 * ranges))
        return SegmentPlan(lead, segments=segments, edges=(low, *sorted(set(inner)), high), parts=math.ceil(segments / ranges))

    @property
    def single(self) -> bool:
        """All rows fit one segment: one level suffices (no cross-segment step)."""
        return self.segments <= 1

    def backwards(self, lead: str) -> "SegmentPlan":
        """The same cuts for a column ``lead`` that holds the negated values."""
        return replace(self, lead=lead, origin=-self.origin, edges=tuple(-e for e in reversed(self.edges)))

    def assign(self, df: DataFrame) -> DataFrame:
        """``df`` with its segment number in column ``_segment``."""
        if not self.edges:
            lead = _lead_expr(df, self.lead)
            return df.withColumn(SEG, F.floor((lead - F.lit(self.origin)) / F.lit(self.width)).cast("bigint"))
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.edges[1:-1], math.inf], inputCol="_lead", outputCol=SEG, handleInvalid="keep"
        )
        with_lead = df.withColumn("_lead", _lead_expr(df, self.lead).cast("double"))
        found = bucketizer.transform(with_lead).withColumn(SEG, F.col(SEG).cast("bigint"))
        if self.parts > 1:
            edges = F.array(*[F.lit(e) for e in self.edges])
            start, end = F.get(edges, F.col(SEG).cast("int")), F.get(edges, F.col(SEG).cast("int") + 1)
            part = F.floor(F.try_divide(F.col("_lead") - start, end - start) * self.parts)
            part = F.greatest(F.lit(0), F.least(F.lit(self.parts - 1), F.coalesce(part, F.lit(0))))
            found = found.withColumn(SEG, F.col(SEG) * self.parts + part)
        return found.drop("_lead")


def _lead_expr(df: DataFrame, lead: str) -> Column:
    dtype = dict(df.dtypes)[lead]
    col = F.col(lead)
    return F.unix_millis(col) if dtype.startswith("timestamp") else col


def _order(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc() for c in cols]


def _order_struct(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def running_max(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    plan: SegmentPlan,
) -> DataFrame:
    """Add ``out``: the largest ``value`` of the group up to and including
    each row, in ``order``.  The order must be unique within a group and the
    group columns non-null."""
    if plan.single:
        inner = Window.partitionBy(*group).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(out, F.max(value).over(inner))
    seg = plan.assign(df)
    before = Window.partitionBy(*group).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        seg.groupBy(*group, SEG)
        .agg(F.max(value).alias("_seg_max"))
        .select(*group, SEG, F.max("_seg_max").over(before).alias(value), F.lit(False).alias("_own"))
    )
    # The maximum of the earlier segments enters each segment as a row before its own.
    # A join would filter one side for null keys, and Spark would compute df once for each side.
    rows = seg.withColumn("_own", F.lit(True)).unionByName(carried, allowMissingColumns=True)
    inner = Window.partitionBy(*group, SEG).orderBy("_own", *_order(order)).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(out, F.max(value).over(inner)).filter("_own").drop("_own", SEG)


def _segment_steps(df: DataFrame, group: Sequence[str], order: Sequence[str], balance: str, plan: SegmentPlan) -> DataFrame:
    """Rows with their segment and the balance step from the previous row of
    the same (group, segment); the first row of a segment has a null step."""
    seg = plan.assign(df)
    keys = list(group) if plan.single else [*group, SEG]
    inner = Window.partitionBy(*keys).orderBy(*_order(order))
    return seg.withColumn("_step", F.col(balance) - F.lag(balance).over(inner))


def _folded_steps(steps: DataFrame, group: Sequence[str], order: Sequence[str], balance: str) -> DataFrame:
    """One row per (group, segment): first and last balance, and the deposits
    and withdrawals between them."""
    ordkey = _order_struct(order)
    return steps.groupBy(*group, SEG).agg(
        F.min_by(F.col(balance), ordkey).alias("_first"),
        F.max_by(F.col(balance), ordkey).alias("_last"),
        F.coalesce(F.sum(F.greatest(F.col("_step"), F.lit(0.0))), F.lit(0.0)).alias("_dep_in"),
        F.coalesce(F.sum(F.greatest(-F.col("_step"), F.lit(0.0))), F.lit(0.0)).alias("_wd_in"),
    )


def _segment_summaries(steps: DataFrame, group: Sequence[str], order: Sequence[str], balance: str) -> DataFrame:
    """The folds of all segments with ``_cross``, the step into each segment
    from the previous one (from zero for the first segment)."""
    across = Window.partitionBy(*group).orderBy(SEG)
    return _folded_steps(steps, group, order, balance).withColumn(
        "_cross", F.col("_first") - F.coalesce(F.lag("_last").over(across), F.lit(0.0))
    )


def segment_folds(df: DataFrame, group: Sequence[str], order: Sequence[str], balance: str, plan: SegmentPlan) -> DataFrame:
    """Fold each (group, segment) on its own: ``_first``, ``_last``, ``_dep_in``
    and ``_wd_in``.  The results can be stored and combined later with
    ``combine_segments``."""
    rows = df.filter(F.col(balance).isNotNull())
    return _folded_steps(_segment_steps(rows, group, order, balance, plan), group, order, balance)


def combine_segments(folds: DataFrame, group: Sequence[str]) -> DataFrame:
    """One summary per group (``_first``, ``_last``, ``_dep``, ``_wd``) from the
    folds of its segments."""
    into = F.col("_first") - F.lag("_last").over(Window.partitionBy(*group).orderBy(SEG))
    return folds.withColumn("_into", into).groupBy(*group).agg(
        F.min_by("_first", SEG).alias("_first"),
        F.max_by("_last", SEG).alias("_last"),
        F.sum(F.col("_dep_in") + F.greatest(F.col("_into"), F.lit(0.0))).alias("_dep"),
        F.sum(F.col("_wd_in") + F.greatest(-F.col("_into"), F.lit(0.0))).alias("_wd"),
    )


def fold_summaries(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    balance: str,
    plan: SegmentPlan,
) -> DataFrame:
    """Summarize each group's non-null balances in ``order``: the first and
    last balance, and the deposits and withdrawals between consecutive
    balances (``_first``, ``_last``, ``_dep``, ``_wd``).

    A summary can be continued from any earlier state with
    ``continue_fold``; starting from zero gives ``balance_fold``.
    """
    return combine_segments(segment_folds(df, group, order, balance, plan), group)


def continue_fold(summaries: DataFrame, previous: Column, withdrawn: Column, deposited: Column) -> DataFrame:
    """Movement state after folding a summary onto an earlier state
    ``(previousBalance, amountWithdrawn, amountDeposited)``; pass zeros to
    fold from the start."""
    step = F.col("_first") - previous
    return summaries.select(
        "*",
        F.col("_last").alias("previousBalance"),
        (withdrawn + F.col("_wd") + F.greatest(-step, F.lit(0.0))).alias("amountWithdrawn"),
        (deposited + F.col("_dep") + F.greatest(step, F.lit(0.0))).alias("amountDeposited"),
    ).drop("_first", "_last", "_dep", "_wd")


def balance_fold(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    balance: str,
    plan: SegmentPlan,
) -> DataFrame:
    """Deposits and withdrawals from successive balances, one row per group.

    Folds the group's non-null balances in ``order`` from a zero state: a
    rise adds to ``amountDeposited``, a fall to ``amountWithdrawn``, and
    ``previousBalance`` ends as the last balance.  So a positive first
    balance counts as a deposit, and deposited - withdrawn = previousBalance.
    """
    zero = F.lit(0.0)
    return continue_fold(fold_summaries(df, group, order, balance, plan), zero, zero, zero)


def balance_changelog(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    balance: str,
    plan: SegmentPlan,
) -> DataFrame:
    """The fold state of ``balance_fold`` just after every row.

    Each row keeps its columns and gains ``previousBalance``,
    ``amountWithdrawn`` and ``amountDeposited``; the last row of a group
    equals ``balance_fold``.
    """
    rows = df.filter(F.col(balance).isNotNull())
    if plan.single:
        ordered_rows = Window.partitionBy(*group).orderBy(*_order(order))
        upto = ordered_rows.rowsBetween(Window.unboundedPreceding, 0)
        step = F.col(balance) - F.coalesce(F.lag(balance).over(ordered_rows), F.lit(0.0))
        with_step = rows.withColumn("_step", step)
        return (
            with_step.withColumn("previousBalance", F.col(balance))
            .withColumn("amountWithdrawn", F.sum(F.greatest(-F.col("_step"), F.lit(0.0))).over(upto))
            .withColumn("amountDeposited", F.sum(F.greatest(F.col("_step"), F.lit(0.0))).over(upto))
            .drop("_step")
        )
    steps = _segment_steps(rows, group, order, balance, plan)
    summaries = _segment_summaries(steps, group, order, balance)
    before = Window.partitionBy(*group).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    carried = summaries.select(
        *group,
        SEG,
        F.greatest(F.col("_cross"), F.lit(0.0)).alias("_cross_dep"),
        F.greatest(-F.col("_cross"), F.lit(0.0)).alias("_cross_wd"),
        F.coalesce(
            F.sum(F.col("_dep_in") + F.greatest(F.col("_cross"), F.lit(0.0))).over(before), F.lit(0.0)
        ).alias("_dep_before"),
        F.coalesce(
            F.sum(F.col("_wd_in") + F.greatest(-F.col("_cross"), F.lit(0.0))).over(before), F.lit(0.0)
        ).alias("_wd_before"),
    )
    running = Window.partitionBy(*group, SEG).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, 0)
    local = steps.withColumn(
        "_dep_run", F.coalesce(F.sum(F.greatest(F.col("_step"), F.lit(0.0))).over(running), F.lit(0.0))
    ).withColumn("_wd_run", F.coalesce(F.sum(F.greatest(-F.col("_step"), F.lit(0.0))).over(running), F.lit(0.0)))
    return (
        local.join(carried, on=[*group, SEG], how="left")
        .withColumn("previousBalance", F.col(balance))
        .withColumn("amountWithdrawn", F.col("_wd_before") + F.col("_cross_wd") + F.col("_wd_run"))
        .withColumn("amountDeposited", F.col("_dep_before") + F.col("_cross_dep") + F.col("_dep_run"))
        .drop("_step", "_dep_run", "_wd_run", "_cross_dep", "_cross_wd", "_dep_before", "_wd_before", SEG)
    )


def running_count(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    out: str,
    plan: SegmentPlan,
) -> DataFrame:
    """Add ``out``: the number of rows of the group up to and including each
    row, in ``order``."""
    if plan.single:
        return df.withColumn(out, F.row_number().over(Window.partitionBy(*group).orderBy(*_order(order))).cast("bigint"))
    seg = plan.assign(df)
    inner = Window.partitionBy(*group, SEG).orderBy(*_order(order))
    local = seg.withColumn("_local_n", F.row_number().over(inner))
    before = Window.partitionBy(*group).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        seg.groupBy(*group, SEG)
        .agg(F.count(F.lit(1)).alias("_seg_n"))
        .withColumn("_carry", F.coalesce(F.sum("_seg_n").over(before), F.lit(0)))
        .drop("_seg_n")
    )
    return (
        local.join(carried, on=[*group, SEG], how="left")
        .withColumn(out, (F.col("_local_n") + F.col("_carry")).cast("bigint"))
        .drop("_local_n", "_carry", SEG)
    )


def _map_whole_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    function: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Call ``function`` with the rows of many whole groups at a time, each
    group's rows together, in ``order`` and the first one marked in ``_begins``."""
    # The rows of a group leave the window one after the other, in its order.
    within = Window.partitionBy(*group).orderBy(*_order(order))
    marked = rows.withColumn(BEGINS, F.row_number().over(within) == 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in batches:
            begins = np.flatnonzero(batch[BEGINS])
            if len(begins):
                # The last group may go on in the next batch.
                whole = pd.concat([*held, batch.iloc[: begins[-1]]], ignore_index=True)
                if len(whole):
                    yield function(whole)
                held, batch = [], batch.iloc[begins[-1] :]
            held.append(batch)
        if held:
            yield function(pd.concat(held, ignore_index=True))

    return marked.mapInPandas(run, schema)


def ordered_fold(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    plan: SegmentPlan,
    summarize,
    summary_schema: str,
    combine,
    result_schema: str,
    together: bool = False,
) -> DataFrame:
    """A user-defined fold in ``order`` per group, written as two pandas
    functions so that no group is ever handled whole by one task:

    - ``summarize(rows)`` gets the rows of one (group, segment), sorted by
      ``order``, and returns that stretch's summary rows (``summary_schema``,
      which must carry the group columns and ``_segment``);
    - ``combine(summaries)`` gets one group's summaries sorted by segment and
      returns the group's result rows (``result_schema``).

    Any fold whose effect over a stretch of rows can be summarized this way
    (counts, sums, first/last, the balance fold, state machines with small
    state) runs in parallel over a hot key.  Each call sees at most one
    segment's rows or one group's segment summaries.

    A call for each group is slow when there are many small groups.  With
    ``together``, both functions get many groups in one call and return the
    rows of all of them.  Each group is whole and sorted as above, and the
    boolean column ``_begins`` marks its first row.
    """
    seg = plan.assign(df)
    if together:
        summaries = _map_whole_groups(seg, [*group, SEG], order, summarize, summary_schema)
        return _map_whole_groups(summaries, group, [SEG], combine, result_schema)
    order_cols = list(order)

    def per_segment(pdf):
        return summarize(pdf.sort_values(order_cols, kind="mergesort").reset_index(drop=True))

    def per_group(pdf):
        return combine(pdf.sort_values(SEG, kind="mergesort").reset_index(drop=True))

    summaries = seg.groupBy(*group, SEG).applyInPandas(per_segment, summary_schema)
    return summaries.groupBy(*group).applyInPandas(per_group, result_schema)


def _last_of_segments(seg: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str) -> DataFrame:
    """For each (group, segment), the last non-null ``value`` of the earlier segments."""
    before = Window.partitionBy(*group).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    last = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), _order_struct(order)))
    return seg.groupBy(*group, SEG).agg(last.alias("_last")).withColumn(out, F.last("_last", ignorenulls=True).over(before)).drop("_last")


def last_known(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str, plan: SegmentPlan, own: bool = True) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the group up to each row in
    ``order``; with ``own`` false, the row's own value doesn't count.  The
    order must be unique within a group and the group columns non-null."""
    end = 0 if own else -1
    if plan.single:
        rows = Window.partitionBy(*group).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, end)
        return df.withColumn(out, F.last(value, ignorenulls=True).over(rows))
    seg = plan.assign(df)
    rows = Window.partitionBy(*group, SEG).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, end)
    local = seg.withColumn("_local_last", F.last(value, ignorenulls=True).over(rows))
    carried = _last_of_segments(seg, group, order, value, "_carry")
    return local.join(carried, on=[*group, SEG], how="left").withColumn(out, F.coalesce("_local_last", "_carry")).drop("_local_last", "_carry", SEG)


def flat_map_changes(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    rule: Callable[[Column, Column], Column],
    plan: SegmentPlan,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Turn each record into any number of rows by comparing it with the
    previous record of its group.

    ``rule`` gets both records as structs of the columns of ``df`` (the first
    record of a group has a null one before it) and returns an array of
    structs: the rows, none if it is empty.  They come with the columns
    ``keep`` of the record.
    """
    packed = df.withColumn("_record", F.struct(*df.columns))
    seen = last_known(packed, group, order, "_record", "_previous", plan, own=False)
    return seen.select(*keep, F.inline(rule(F.col("_record"), F.col("_previous"))))


def steady_states(df: DataFrame, group: Sequence[str], at: str, state: Sequence[str], plan: SegmentPlan) -> DataFrame:
    """Per group, the longest runs of successive rows that agree in all columns of
    ``state``, nulls included: the time of a run's first row as ``since`` and that of
    the row after the run as ``until`` (null for the last run).  Times are unique
    within a group, and ``plan`` cuts them."""
    packed = df.select(*group, at, F.struct(*state).alias("_state"))
    seen = last_known(packed, group, [at], "_state", "_before", plan, own=False)
    starts = seen.filter(~F.col("_state").eqNullSafe(F.col("_before"))).select(*group, F.col(at).alias("since"), "_state")
    # Read backwards in time, the start of the next run is the last one known.
    turned = starts.withColumns({"_back": -F.unix_micros("since"), "_lead_back": -F.unix_millis("since")})
    ended = last_known(turned, group, ["_back"], "since", "until", plan.backwards("_lead_back"), own=False)
    return ended.select(*group, "since", "until", "_state.*")


def _sorted_pass(rows: DataFrame, group: list[str], order: str, state: str, start: tuple | None, update: Callable) -> DataFrame:
    """Carry a state from row to row of each group in one pass over sorted
    partitions.  ``rows`` has the group, the column ``order`` and the record;
    without a ``start``, the first record of a group is its first state."""
    record = [c for c in rows.columns if c not in group and c != order]
    schema = T.StructType([*[rows.schema[g] for g in group], *T.StructType.fromDDL(state).fields])
    width, arrow = len(group), to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current, value = [], None, start
        for batch in batches:
            keys = zip(*[batch.column(i).to_pylist() for i in range(width)], strict=True)
            rows_of_batch = zip(*[batch.column(width + i).to_pylist() for i in range(len(record))], strict=True)
            for key, values in zip(keys, rows_of_batch, strict=True):
                if key != current:
                    if current is not None:
                        done.append((*current, *value))
                    current, value = key, start
                value = values if value is None else update(value, values)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), arrow, strict=True)], schema=arrow)
                done = []
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip((*current, *value), arrow, strict=True)], schema=arrow)

    ready = rows.repartition(*group).sortWithinPartitions(*group, order)
    return ready.select(*group, *record).mapInArrow(run, schema)


def ordered_aggregate(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    record: Sequence[str],
    state: str,
    start: tuple,
    update: Callable[[tuple, tuple], tuple],
    merge: Callable[[tuple, tuple], tuple] | None = None,
    plan: SegmentPlan | None = None,
) -> DataFrame:
    """A caller's own aggregate over each group's records in ``order``.

    The state is a tuple with the fields of the DDL string ``state``.  It
    begins as ``start``; ``update(state, record)`` returns the next one, the
    record being a tuple of the columns ``record``.  The result has one row
    per group with its last state; further steps are ordinary expressions on
    those columns.

    One task folds a group unless ``merge(earlier, later)`` says how the
    states of two successive stretches of records combine, each begun from
    ``start``.  Then ``plan`` cuts large groups into segments that are folded
    apart.  Groups are told apart by Python equality, nulls included.
    """
    keys = list(group)
    cut = merge is not None and plan is not None and not plan.single
    rows = plan.assign(df) if cut else df
    within = [*keys, SEG] if cut else keys
    place = F.struct(*[F.col(c) for c in order]).alias("_place")
    packed = rows.select(*within, place, *[F.col(c).alias(f"_value{i}") for i, c in enumerate(record)])
    folds = _sorted_pass(packed, within, "_place", state, start, update)
    return _sorted_pass(folds, keys, SEG, state, None, merge) if cut else folds
