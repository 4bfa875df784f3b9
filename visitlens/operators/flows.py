"""Page flows: session transitions, jump and visit counts, conversion and funnels.

Pairing each action with the next one of its session is a window over the
session.  A plain ``Window.partitionBy("session_id")`` would put a crawler
session (a tenth of all rows, or more) into one task, so sessions are cut
into ordered chunks: hour buckets of the action time (cut further where an
hour of one session is crowded), or day and action-id ranges for arrival order.

1. One hash shuffle on (session, chunk) deduplicates redelivered rows and
   feeds a window that pairs rows inside each chunk.
2. The last row of every chunk forms a per-chunk table (first page, last
   page, row count), windowed per session to find each chunk's successor
   and its position offset; it has as many rows as chunks.
3. Counts (conversion, jumps, exits) add the transitions inside chunks to
   the ones leaving each chunk, so no action row is joined back; per-row
   output (transitions, positions) joins the chunk table on the keys the
   action side is already partitioned by.

Chunks keep the session order because the chunk key is monotone in the
sort key.  Pages are never filtered before pairing, so 3, 9, 4 never
becomes a 3 -> 4 jump.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.operators.filters import dedupe_actions, filter_flow_pages, flow_sources
from visitlens.session import checkpointed, shuffle_partitions

TIME_ORDER = "time"
ARRIVAL_ORDER = "arrival"

_LOWEST = -(2**63)


def flow_pairs(flow: Sequence[int]) -> list[tuple[int, int, int]]:
    """Adjacent pairs of a flow as (step, from_page, to_page); one page gives none."""
    pages = [int(p) for p in flow]
    return [(i + 1, a, b) for i, (a, b) in enumerate(zip(pages, pages[1:]))]


_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("from_page", T.LongType()),
        T.StructField("to_page", T.LongType()),
    ]
)


def flow_pairs_frame(spark, flow: Sequence[int]) -> DataFrame:
    """The flow's distinct adjacent pairs; bounded by the flow's length."""
    return spark.createDataFrame(flow_pairs(flow), _PAIR_SCHEMA).select("from_page", "to_page").distinct()


CROWDED_CHUNK_ROWS = 200_000
CHUNK_TARGET_ROWS = 100_000
BROADCAST_CROWDED_LIMIT = 100_000


def _crowded_chunk_steps(actions: DataFrame, hot_rows: int, target_rows: int) -> DataFrame | None:
    """Lengths (seconds) of the parts into which chunks with more than ``hot_rows`` actions are cut.

    ``actions`` have their chunk in ``_ca``.  A crowded chunk is cut into parts
    of about ``target_rows`` actions, assuming an even rate between its first
    and last action.  The sizes come from a two-phase aggregate, so a crowded
    chunk never meets in one task.  The result is checkpointed (it is small: at
    most total rows / ``hot_rows`` chunks) and broadcast only when its counted
    size allows; otherwise it is joined normally and AQE splits skewed partitions.
    """
    t = F.unix_seconds(F.col("action_time"))
    stats = actions.groupBy("session_id", "_ca").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(t).alias("_t0"), F.max(t).alias("_t1")
    )
    crowded = checkpointed(
        stats.where(F.col("_rows") > hot_rows).select(
            "session_id",
            "_ca",
            F.greatest(
                F.lit(1), F.floor((F.col("_t1") - F.col("_t0") + 1) * F.lit(target_rows) / F.col("_rows"))
            ).cast("bigint").alias("_step"),
        )
    )
    n = crowded.count()
    if n == 0:
        return None
    return F.broadcast(crowded) if n <= BROADCAST_CROWDED_LIMIT else crowded


def _chunked(
    actions: DataFrame,
    order: str,
    chunk_seconds: int,
    id_chunk_bits: int,
    hot_rows: int | None = CROWDED_CHUNK_ROWS,
    target_rows: int = CHUNK_TARGET_ROWS,
) -> tuple[DataFrame, list[str]]:
    """Distinct actions with sort keys ``_o1, _o2`` and chunk keys, one shuffle on (session, chunk).

    Time order cuts sessions into ``chunk_seconds`` buckets, and buckets
    above ``hot_rows`` actions into parts of about ``target_rows`` actions;
    arrival order cuts by day and ``2**id_chunk_bits`` action ids.
    The deduplication and the window that follows both cluster on keys that
    contain the shuffle keys, so neither adds an exchange.
    """
    if order == TIME_ORDER:
        o1, o2 = F.col("action_time"), F.col("action_id")
        t = F.unix_seconds(F.col("action_time"))
        actions = actions.withColumn("_ca", F.floor(t / chunk_seconds).cast("bigint"))
        chunks = {"_ca": F.col("_ca")}
        if hot_rows is not None:
            crowded = _crowded_chunk_steps(actions, hot_rows, target_rows)
            if crowded is not None:
                actions = actions.join(crowded, ["session_id", "_ca"], "left")
                chunks["_cb"] = F.floor(t / F.col("_step")).cast("bigint")
    elif order == ARRIVAL_ORDER:
        o1, o2 = F.col("date"), F.col("action_id")
        chunks = {
            "_ca": F.datediff(F.col("date"), F.lit("1970-01-01").cast("date")).cast("bigint"),
            "_cb": F.shiftright(F.col("action_id"), id_chunk_bits),
        }
    else:
        raise ValueError(f"unknown order {order!r}")
    keys = ["session_id", *chunks]
    rows = (
        actions.select(
            "session_id",
            "action_id",
            "page_id",
            "date",
            o1.alias("_o1"),
            o2.alias("_o2"),
            *[F.coalesce(c, F.lit(_LOWEST)).alias(n) for n, c in chunks.items()],
        )
        .repartition(shuffle_partitions(actions.sparkSession), *keys)
        .dropDuplicates([*keys, "action_id"])
    )
    inside = Window.partitionBy(*keys).orderBy("_o1", "_o2")
    paired = rows.withColumns(
        {
            "_next": F.lead("page_id").over(inside),
            "_rn": F.row_number().over(inside),
            "_first": F.first("page_id").over(inside),
        }
    )
    return paired, keys


def _chunk_links(paired: DataFrame, keys: list[str]) -> DataFrame:
    """One row per chunk: its last page, the next chunk's first page and its position offset.

    Built from the last row of each chunk, so it has as many rows as chunks;
    the window per session runs over chunks, never over actions.
    """
    across = Window.partitionBy("session_id").orderBy(*keys[1:])
    return (
        paired.where(F.col("_next").isNull())
        .select(*keys, "date", F.col("page_id").alias("_last"), "_first", F.col("_rn").alias("_n"))
        .withColumns(
            {
                "_next_first": F.lead("_first").over(across),
                "_offset": F.coalesce(
                    F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
                ),
            }
        )
    )


def sequence_sessions(
    actions: DataFrame,
    order: str = TIME_ORDER,
    chunk_seconds: int = 3600,
    id_chunk_bits: int = 20,
    hot_rows: int | None = CROWDED_CHUNK_ROWS,
    target_rows: int = CHUNK_TARGET_ROWS,
) -> DataFrame:
    """Distinct actions with their next page and 1-based position in the session.

    ``order="time"`` sorts a session by (action_time, action_id);
    ``order="arrival"`` by (date, action_id), ignoring action_time.
    Returns ``action_id, session_id, date, from_page, to_page, pos``;
    ``to_page`` is NULL for a session's last action.  The per-chunk links
    are joined back on (session, chunk), which the action side is already
    partitioned by, so only the small chunk table moves.
    """
    paired, keys = _chunked(actions, order, chunk_seconds, id_chunk_bits, hot_rows, target_rows)
    links = _chunk_links(paired, keys).select(*keys, "_next_first", "_offset")
    return paired.join(links, keys, "inner").select(
        "action_id",
        "session_id",
        "date",
        F.col("page_id").alias("from_page"),
        F.coalesce("_next", "_next_first").alias("to_page"),
        (F.col("_offset") + F.col("_rn")).alias("pos"),
    )


def transition_counts_of(
    actions: DataFrame,
    sources: Sequence[int] | None = None,
    order: str = TIME_ORDER,
    by_date: bool = False,
    chunk_seconds: int = 3600,
    id_chunk_bits: int = 20,
    hot_rows: int | None = CROWDED_CHUNK_ROWS,
    target_rows: int = CHUNK_TARGET_ROWS,
) -> DataFrame:
    """Transitions counted per (from_page, to_page), ``to_page`` NULL at a session end.

    Aggregates only: transitions inside a chunk are counted where the window
    produced them, and the one transition leaving each chunk is counted from
    the chunk table, so no per-action row is joined back.  ``sources``
    restricts the source pages; ``by_date`` keeps the source action's date.
    """
    paired, keys = _chunked(actions, order, chunk_seconds, id_chunk_bits, hot_rows, target_rows)
    dkey = ["date"] if by_date else []
    within = paired.where(F.col("_next").isNotNull()).select(
        *dkey, F.col("page_id").alias("from_page"), F.col("_next").alias("to_page")
    )
    leaving = _chunk_links(paired, keys).select(
        *dkey, F.col("_last").alias("from_page"), F.col("_next_first").alias("to_page")
    )
    if sources is not None:
        keep = sorted({int(p) for p in sources}) or [None]
        within = within.where(F.col("from_page").isin(keep))
        leaving = leaving.where(F.col("from_page").isin(keep))
    return (
        within.unionByName(leaving)
        .groupBy(*dkey, "from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def page_transitions(actions: DataFrame, order: str = TIME_ORDER) -> DataFrame:
    """Every distinct action with the page of the next action in its session."""
    return sequence_sessions(actions, order).select("action_id", "session_id", "from_page", "to_page")


def jumps_in_flow(transitions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Transitions that are adjacent steps of the flow (pairing happened first)."""
    pairs = F.broadcast(flow_pairs_frame(transitions.sparkSession, flow))
    return transitions.join(pairs, ["from_page", "to_page"], "left_semi")


def transition_counts(transitions: DataFrame, *keys: str) -> DataFrame:
    """Transitions counted per (keys, from_page, to_page); ``to_page`` NULL = session end.

    At most pages x (pages + 1) rows per key, whatever the data size.
    """
    return transitions.groupBy(*keys, "from_page", "to_page").agg(F.count(F.lit(1)).alias("n"))


def page_jump_counts(actions: DataFrame, flow: Sequence[int], order: str = TIME_ORDER) -> DataFrame:
    """Occurrences of each flow pair as a direct transition (not distinct sessions)."""
    counts = transition_counts_of(actions, flow_sources(flow), order)
    pairs = F.broadcast(flow_pairs_frame(actions.sparkSession, flow))
    return counts.join(pairs, ["from_page", "to_page"], "inner").select(
        "from_page", "to_page", F.col("n").alias("jump_count")
    )


def page_visit_counts(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Distinct actions on each source page of the flow, of any kind.

    The page filter runs before deduplication, so only source-page rows are
    shuffled.
    """
    return (
        dedupe_actions(filter_flow_pages(actions, flow), "page_id")
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("visit_count"))
    )


def conversion_from_counts(counts: DataFrame, pairs: DataFrame, *keys: str) -> DataFrame:
    """Ratios of jumps to visits from per-transition counts.

    ``counts`` has ``keys, from_page, to_page, n`` (session ends included, so
    that the sum over ``to_page`` is the visit count); ``pairs`` has
    ``from_page, to_page`` and possibly some of ``keys`` (such as a task id).
    Both are small, so this stays cheap however large the action table is.
    """
    visits = F.sum("n").over(Window.partitionBy(*keys, "from_page"))
    on = ["from_page", "to_page"] + [k for k in pairs.columns if k in keys]
    extra = [c for c in pairs.columns if c not in on]
    return (
        counts.withColumn("visits", visits)
        .join(pairs, on, "inner")
        .select(
            *keys,
            *extra,
            F.concat_ws("-", F.col("from_page").cast("string"), F.col("to_page").cast("string")).alias("page_jump"),
            "from_page",
            "to_page",
            F.col("n").alias("jumps"),
            "visits",
            (F.col("n") / F.col("visits")).alias("ratio"),
        )
    )


def page_conversion(actions: DataFrame, flow: Sequence[int], order: str = TIME_ORDER) -> DataFrame:
    """For each flow pair (a, b): jumps(a -> b) / visits(a), unrounded; no row without jumps.

    One pass: after pairing, the source-page transitions (session ends
    included) give both the denominators and the numerators.
    """
    counts = transition_counts_of(actions, flow_sources(flow), order)
    return conversion_from_counts(counts, F.broadcast(flow_pairs_frame(actions.sparkSession, flow)))


def page_exit_rates(actions: DataFrame, order: str = TIME_ORDER) -> DataFrame:
    """Per page: visits, visits that end their session, and the exit rate.

    Read off the same transition counts as conversion (a session end is a
    transition to NULL), so it costs one pass and no join of action rows.
    """
    counts = transition_counts_of(actions, None, order)
    return counts.groupBy(F.col("from_page").alias("page_id")).agg(
        F.sum("n").alias("visits"),
        F.sum(F.when(F.col("to_page").isNull(), F.col("n")).otherwise(0)).alias("exits"),
    ).withColumn("exit_rate", F.col("exits") / F.col("visits"))


def page_conversion_by_day(actions: DataFrame, flow: Sequence[int], order: str = TIME_ORDER) -> DataFrame:
    """Conversion per date of the source visit; the next action may fall on the next day."""
    counts = transition_counts_of(actions, flow_sources(flow), order, by_date=True)
    out = conversion_from_counts(counts, F.broadcast(flow_pairs_frame(actions.sparkSession, flow)), "date")
    return out.select("date", "from_page", "to_page", "jumps", "visits", "ratio")


def flow_funnel(actions: DataFrame, flow: Sequence[int], order: str = TIME_ORDER) -> DataFrame:
    """Sessions reaching each step of the flow without detour, as a cumulative funnel.

    A session reaches step i when i consecutive actions visit flow[1..i].
    Each action on a flow page votes for the start position it would have at
    that step; per (session, start) the votes are a set of steps, at most as
    long as the flow, whose unbroken run from 1 is the reached depth.  All groups are keyed by start
    position, so no session is ever gathered in one task.
    """
    spark = actions.sparkSession
    pages = [int(p) for p in flow]
    n = len(pages)
    steps = spark.createDataFrame(
        [(i + 1, p) for i, p in enumerate(pages)], "step int, page_id bigint"
    )
    flow_arr = F.array(*[F.lit(p).cast("bigint") for p in pages]) if pages else F.array().cast("array<bigint>")
    seq = sequence_sessions(actions, order).where(F.col("from_page").isin(sorted(set(pages)) or [None]))
    votes = seq.select(
        "session_id",
        "pos",
        F.explode(
            F.filter(F.sequence(F.lit(1), F.lit(max(n, 1))), lambda j: F.element_at(flow_arr, j) == F.col("from_page"))
        ).alias("j"),
    )
    depth = (
        votes.groupBy("session_id", (F.col("pos") - F.col("j")).alias("start"))
        .agg(F.array_sort(F.collect_set("j")).alias("steps"))
        .select("session_id", F.size(F.filter("steps", lambda j, i: j == i + 1)).alias("depth"))
        .groupBy("session_id")
        .agg(F.max("depth").alias("depth"))
        .where(F.col("depth") >= 1)
    )
    reached = (
        depth.select(F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("step"))
        .groupBy("step")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    out = steps.join(reached, "step", "left").select("step", "page_id", F.coalesce("sessions", F.lit(0)).alias("sessions"))
    # The funnel has one row per flow step, so a global window here is bounded by the flow length.
    whole = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first("sessions").over(whole)
    return out.select(
        "step", "page_id", "sessions", F.when(first > 0, F.col("sessions") / first).alias("share")
    )
