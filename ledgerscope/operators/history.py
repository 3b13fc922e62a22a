"""Frames over an account's history.

A history is one key's rows (usually the sender account) in time order, ties
broken by ``txn_id``. Every behavioural feature is a window over such a
history. The helpers here name the three frame kinds the features use:

* ``last(n)``  - this row and the ``n - 1`` rows before it;
* ``prior(n)`` - the ``n`` rows just before this row, this row excluded;
* ``trailing_time(d)`` - rows with ``ts`` in ``(t - d, t]``, ties included,
  usually read at the previous row with ``lag``.

Statistics over ``last``/``prior`` frames exist only when the frame holds ``n``
non-NULL values (``min_periods = n``), matching how the features are defined.
Frames of many rows are never read again for each row: :func:`row_stats` merges
short frames into long ones and :func:`row_totals` subtracts running totals of
whole numbers.

``prepare`` hash-partitions the rows on the history key once, so that windows
on the key and on finer keys (key plus receiver) reuse one exchange; each
history is one task. ``prepare_rows`` is the layout for histories of any
size: long histories are cut into blocks that carry the context rows their
frames reach, and whole-history totals come from :func:`owner_totals`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions.columns import epoch_micros, norm_account
from ..session import store

TS_US = "_ts_us"
SENDER = "_sender"
OWNER = "_owner"
CTX = "_ctx"
FIRST = "_first"
CUT = "_cut"
HOUR_US = 3_600_000_000
# long histories are cut between slots of ten minutes
SLOT_US = 600_000_000
ROWS_PER_BLOCK = 50_000
_SLOT, _CUT = "_slot", "\u0002"
# time order as microseconds, then txn_id: row frames and time-range frames
# (ordered by the microseconds alone) share one sort
ORDER = (TS_US, "txn_id")

MICROS = {"s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000,
          "d": 86_400_000_000}


def duration_micros(spec: str | int) -> int:
    """'1h', '24h', '7d', '28d', '60s' or a number of microseconds."""
    if isinstance(spec, int):
        return spec
    return int(float(spec[:-1]) * MICROS[spec[-1]])


def prepare(df: DataFrame, key: str | Sequence[str] = "account",
            normalize: bool = True, restart_by: Sequence[str] = (),
            dedup: bool = False) -> DataFrame:
    """Add the history key ``_sender`` and ``_ts_us``; partition by the key.

    ``restart_by`` columns (such as the split) start a new history for each
    of their values. With ``dedup``, re-delivered copies (same ``txn_id``,
    so the same sender) are dropped inside the history partitioning, saving
    the separate ``txn_id`` exchange."""
    if isinstance(key, str):
        key_col = norm_account(key) if normalize else F.col(key)
    else:
        key_col = F.concat_ws("\u0001", *[F.col(k) for k in key])
    if restart_by:
        key_col = F.concat_ws("\u0001", key_col, *[F.col(c).cast("string") for c in restart_by])
    out = (df.withColumn(SENDER, key_col)
             .withColumn(TS_US, epoch_micros("ts"))
             .repartition(SENDER))
    return out.dropDuplicates([SENDER, "txn_id"]) if dedup else out


def finish(df: DataFrame) -> DataFrame:
    return _without_stats(df.drop(SENDER, TS_US))


def history(*extra_keys: str) -> WindowSpec:
    """Rows of one history (optionally refined by more keys) in order."""
    return Window.partitionBy(SENDER, *extra_keys).orderBy(*ORDER)


def whole(*extra_keys: str) -> WindowSpec:
    """All rows of one history, unordered (group totals on every row)."""
    return Window.partitionBy(SENDER, *extra_keys)


def last(n: int, *extra_keys: str) -> WindowSpec:
    return history(*extra_keys).rowsBetween(-(n - 1), 0)


def prior(n: int, *extra_keys: str) -> WindowSpec:
    return history(*extra_keys).rowsBetween(-n, -1)


def trailing_time(d: str | int, *extra_keys: str) -> WindowSpec:
    """Rows with ``ts`` in ``(t - d, t]`` of the history, ties included."""
    width = duration_micros(d)
    return (Window.partitionBy(SENDER, *extra_keys).orderBy(TS_US)
            .rangeBetween(-(width - 1), 0))


def trailing_time_strict(d: str | int, *extra_keys: str) -> WindowSpec:
    """Rows with ``ts`` in ``[t - d, t)``."""
    width = duration_micros(d)
    return (Window.partitionBy(SENDER, *extra_keys).orderBy(TS_US)
            .rangeBetween(-width, -1))


def full(agg: Column, x: Column | str, frame: WindowSpec, n: int) -> Column:
    """``agg`` over ``frame`` when ``n`` non-NULL values of ``x`` are there."""
    x = F.col(x) if isinstance(x, str) else x
    return F.when(F.count(x).over(frame) >= n, agg.over(frame))


def count_if_full(n: int) -> Column:
    """``n`` when that many rows lie before this one in its history, else 0."""
    return F.when(F.row_number().over(history()) > n, F.lit(n)).otherwise(F.lit(0)).cast("bigint")


_STAT = "_stat"
_KINDS = ("sum", "squares", "max", "min")


def _stat(kind: str, x: str, n: int) -> str:
    return f"{_STAT}_{kind}_{x}_{n}"


def _without_stats(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(_STAT)])


def _factors(n: int) -> list[int]:
    """Small numbers whose product is ``n``, with any larger prime part as the last."""
    for small in (5, 4, 3, 2):
        if n > small and n % small == 0:
            return [small, *_factors(n // small)]
    return [n]


def row_stats(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Statistics of each column over ``last(n)``, for :func:`last_stat` and
    :func:`prior_stat`; later features over the same frame use them again.

    Frames of a few rows come first, and a few of them side by side make a longer
    one, up to the whole: 500 rows take 15 steps. Nothing is subtracted, so a huge
    payment leaves no error behind it."""
    columns = [x for x in columns if _stat("sum", x, n) not in df.columns]
    if not columns:
        return df
    df = df.withColumns({_stat(kind, x, n): F.col(x).cast("double") for x in columns for kind in _KINDS})
    size = 1
    for times in _factors(n):
        # of single rows, the value says all
        kinds = _KINDS if size > 1 else _KINDS[:1]
        before = {f"{_stat(kind, x, n)}_{k}": F.lag(_stat(kind, x, n), k * size).over(history())
                  for x in columns for kind in kinds for k in range(1, times)}
        df = df.withColumns(before)

        def parts(kind: str, x: str) -> list[Column]:
            name = _stat(kind if size > 1 else "sum", x, n)
            return [F.col(name), *[F.col(f"{name}_{k}") for k in range(1, times)]]

        df = df.withColumns({f"{_STAT}_all_{x}": reduce(add, parts("sum", x)) for x in columns})
        merged = {}
        for x in columns:
            total = F.col(f"{_STAT}_all_{x}")
            apart = [size * (part / size - total / (size * times)) ** 2 for part in parts("sum", x)]
            merged |= {_stat("sum", x, n): total,
                       _stat("squares", x, n): reduce(add, apart + (parts("squares", x) if size > 1 else []))}
            if times > 1:  # of one row, they are the value already there
                merged |= {_stat("max", x, n): F.when(total.isNotNull(), F.greatest(*parts("max", x))),
                           _stat("min", x, n): F.when(total.isNotNull(), F.least(*parts("min", x)))}
        df = df.withColumns(merged).drop(*before, *[f"{_STAT}_all_{x}" for x in columns])
        size *= times
    return df


def last_stat(kind: str, x: str, n: int) -> Column:
    """``sum``, ``mean``, ``std`` (of a sample), ``max`` or ``min`` over ``last(n)`` from
    :func:`row_stats`; NULL unless ``n`` non-NULL values are there."""
    if kind == "mean":
        return F.col(_stat("sum", x, n)) / n
    if kind == "std":
        return F.sqrt(F.col(_stat("squares", x, n)) / (n - 1))
    return F.col(_stat(kind, x, n))


def prior_stat(kind: str, x: str, n: int) -> Column:
    """Like :func:`last_stat` over ``prior(n)``, and 0 instead of NULL."""
    return F.coalesce(F.lag(last_stat(kind, x, n), 1).over(history()), F.lit(0.0))


def row_totals(df: DataFrame, frames: dict[str, tuple[str, int]], back: int = 0,
               keys: Sequence[str] = ()) -> DataFrame:
    """Sums of whole-number columns over ``last(n)`` as seen ``back`` rows ago, per new
    column its ``(column, n)``; NULL unless ``n`` non-NULL values are there.

    They are differences of running totals, which are exact for whole numbers."""
    w = history(*keys)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    flags = {flag for flag, _ in frames.values()}
    df = df.withColumns({f"_sum{c}": F.sum(F.coalesce(F.col(c), F.lit(0)).cast("bigint")).over(upto) for c in flags}
                        | {f"_seen{c}": F.count(c).over(upto) for c in flags})

    def within(total: str, n: int) -> Column:
        end = F.lag(total, back, 0).over(w) if back else F.col(total)
        return end - F.lag(total, back + n, 0).over(w)

    return df.withColumns({name: F.when(within(f"_seen{c}", n) == n, within(f"_sum{c}", n))
                           for name, (c, n) in frames.items()}).drop(
        *[f"{total}{c}" for total in ("_sum", "_seen") for c in flags])


def at_previous(value: Column, default=None, *extra_keys: str) -> Column:
    """The value a window gave at the previous row of the history."""
    out = F.lag(value, 1).over(history(*extra_keys))
    return out if default is None else F.coalesce(out, F.lit(default))


def changed(c: Column | str, *extra_keys: str) -> Column:
    """1 when the column differs from the previous row's; 0 on the first row
    and whenever either side is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    prev = F.lag(c, 1).over(history(*extra_keys))
    return F.coalesce((c != prev).cast("tinyint"), F.lit(0).cast("tinyint"))


def repeated(c: Column | str, *extra_keys: str) -> Column:
    """1 when the column equals the previous row's; 0 otherwise or on NULL."""
    c = F.col(c) if isinstance(c, str) else c
    prev = F.lag(c, 1).over(history(*extra_keys))
    return F.coalesce((c == prev).cast("tinyint"), F.lit(0).cast("tinyint"))


def long_histories(df: DataFrame, key: str, rows: int = ROWS_PER_BLOCK) -> DataFrame | None:
    """The keys with more than ``rows`` rows, of which there are few, or None."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows)
    found = store(counted.select(key), "long-histories")
    return None if found.isEmpty() else found


def _blocks(rows: DataFrame, rows_per_block: int, lookback: int, lookahead: int) -> DataFrame:
    """Which blocks each time slot of a long history belongs to, as their own rows or
    as context (``_ctx``), and how many rows of the history lie before each block's
    first row (``_first``). Only counts per slot are compared, never rows."""
    counts = (rows.select(OWNER, _SLOT, "txn_id").distinct()
              .groupBy(OWNER, _SLOT).agg(F.count(F.lit(1)).alias("_n")))
    end = F.sum("_n").over(Window.partitionBy(OWNER).orderBy(_SLOT))
    slots = store(counts.withColumn("_end", end).withColumn("_start", F.col("_end") - F.col("_n"))
                  .withColumn("_own", F.floor(F.col("_start") / rows_per_block)), "history-slots")
    blocks = slots.groupBy(OWNER, F.col("_own").alias("_block")).agg(
        F.min("_start").alias("_from"), F.max("_end").alias("_to"))
    near = ((F.col("_end") > F.col("_from") - lookback) & (F.col("_start") < F.col("_to") + lookahead))
    places = slots.join(blocks, OWNER).where(near).select(
        OWNER, _SLOT, "_block", (F.col("_own") != F.col("_block")).alias(CTX),
        F.min("_start").over(Window.partitionBy(OWNER, "_block")).alias(FIRST))
    return store(places, "history-blocks")


def prepare_rows(df: DataFrame, key: str | Column = "account", normalize: bool = True,
                 rows_per_block: int = ROWS_PER_BLOCK, lookback: int = 1024,
                 lookahead: int = 0) -> DataFrame:
    """History layout for features whose frames reach at most ``lookback``
    rows back and ``lookahead`` rows ahead (row frames, ``lag``, ``lead``),
    safe for histories of any size. ``key`` is an account column (normalized
    with ``normalize``) or any key expression, such as a sender-receiver pair.

    Rows are exchanged once, on the key, and copies are dropped where they meet.
    Histories of more than ``rows_per_block`` rows are cut between time slots
    into blocks of about that many rows, and each block also receives the
    slots with the ``lookback`` rows before it and the ``lookahead`` rows after it
    as context rows (``_ctx``). Windows then run per block, so a key holding a
    third of the feed is spread over many tasks; :func:`finish_rows` drops the
    context rows. Whole-history totals come from :func:`owner_totals`.
    """
    if isinstance(key, str):
        key_col = norm_account(key) if normalize else F.col(key)
    else:
        key_col = key
    rows = (df.withColumn(OWNER, key_col).withColumn(TS_US, epoch_micros("ts"))
            .withColumn(_SLOT, F.floor(F.col(TS_US) / SLOT_US)))
    long = long_histories(rows, OWNER, rows_per_block)
    if long is None:
        rows = rows.withColumns({SENDER: F.col(OWNER), CTX: F.lit(False), FIRST: F.lit(0)})
    else:
        blocks = _blocks(rows.join(long, OWNER, "left_semi"), rows_per_block, lookback, lookahead)
        block = F.concat(OWNER, F.lit(_CUT), F.col("_block").cast("string"))
        rows = rows.join(blocks, [OWNER, _SLOT], "left").withColumns({
            SENDER: F.coalesce(block, OWNER), CTX: F.coalesce(CTX, F.lit(False)),
            FIRST: F.coalesce(FIRST, F.lit(0)), CUT: F.col("_block").isNotNull()}).drop("_block")
    laid = rows.drop(_SLOT).repartition(SENDER).sortWithinPartitions(SENDER, *ORDER)
    # copies are equal, so they are neighbours in a history's order
    return (laid.withColumn("_before", F.lag("txn_id").over(history()))
            .where(~F.col("txn_id").eqNullSafe(F.col("_before"))).drop("_before"))


def finish_rows(df: DataFrame) -> DataFrame:
    """Drop context rows and layout columns added by :func:`prepare_rows`."""
    return _without_stats(df.where(~F.col(CTX)).drop(CTX, SENDER, OWNER, TS_US, FIRST, CUT))


def owner_totals(df: DataFrame, aggs: dict[str, Column], by: Sequence[str] = (),
                 over_blocks: dict[str, Column] | None = None) -> DataFrame:
    """Attach whole-history totals per owner (and ``by`` columns).

    A history in one piece is totalled where it lies. Those cut into blocks are
    few; their totals are grouped aggregates over the non-context rows, joined
    back on the owner. ``over_blocks`` replaces aggregates that do not add up over blocks."""
    whole_rows = df.withColumns({name: agg.over(whole(*by)) for name, agg in aggs.items()})
    if CUT not in df.columns:
        return whole_rows
    # the first test can be made before rows are exchanged
    cut = df.where(F.contains(F.col(SENDER), F.lit(_CUT)) & F.col(CUT) & ~F.col(CTX))
    totals = store(cut.groupBy(OWNER, *by).agg(*[
        agg.alias(f"_cut_{name}") for name, agg in (aggs | (over_blocks or {})).items()]), "history-totals")
    return whole_rows.join(totals, [OWNER, *by], "left").withColumns({
        name: F.when(F.col(CUT), F.col(f"_cut_{name}")).otherwise(F.col(name)) for name in aggs}).drop(
        *[f"_cut_{name}" for name in aggs])


def owner_total(df: DataFrame, name: str, agg: Column | None = None) -> DataFrame:
    """One whole-history total per owner (row count by default)."""
    return owner_totals(df, {name: F.count(F.lit(1)) if agg is None else agg})


def is_block_layout(df: DataFrame) -> bool:
    """Whether rows come from :func:`prepare_rows` (context rows possible)."""
    return CTX in df.columns
