"""Interleaving sources to target weights by proportionate-fair scheduling.

Time runs in slots of one block.  With ``w`` its share of the mix, block ``k`` of
a source is released at slot ``floor(k / w)`` and due by slot ``ceil((k + 1) / w)``.
Each slot goes to the released block that is due first.  Every prefix of the
mix then holds less than one block more or less of each source than its weight
asks for.  Weights are whole blocks per cycle, so one cycle is scheduled and
repeated, and each document's place follows from its number within its source.
Where sources are to last equally long, the cycle is the whole mix, which makes
the weights exact however rare a source is.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.llm.components import materialize

# Slots of a whole mix, by which the size of a block is chosen.
SLOTS = 100_000
# Exponent of the sources' sizes that gives small sources more weight in training data.
SMOOTHED = 0.7
# Documents of a source are numbered in so many parallel parts.
PARTS = 1024


def _schedule(weights: DataFrame, stretch: int) -> DataFrame:
    """One cycle: ``source_key``, ``turn`` (block of the source in the cycle), ``slot``.

    ``weights`` has ``source_key`` and ``weight``, whole blocks per cycle.  The
    schedule is a fold over the slots with the number of blocks served so far
    of each source as its state.  A first fold keeps only the state before each
    stretch of slots; the stretches are then listed in parallel.
    """
    cycle = weights.agg(F.array_sort(F.collect_list(F.struct("source_key", "weight"))).alias("sources"), F.sum("weight").alias("slots")).where("slots > 0")

    def turn(served: str, slot: str, result: str) -> str:
        """``result`` for the source ``next.i`` whose released block is due first."""
        return f"""transform(
            array(array_min(transform(sources, (s, i) ->
                if({served}[i] < s.weight and {served}[i] * slots div s.weight <= {slot},
                   named_struct('due', (({served}[i] + 1) * slots + s.weight - 1) div s.weight, 'i', i),
                   null)))),
            next -> {result})[0]"""

    def serve(served: str) -> str:
        return f"transform({served}, (n, i) -> if(i = next.i, n + 1L, n))"

    def slots_from(first: str) -> str:
        return f"sequence({first}, least({first} + {stretch}, slots) - 1)"

    states = f"""
        aggregate(
            sequence(0L, (slots - 1) div {stretch}),
            named_struct('served', transform(sources, s -> 0L), 'before', cast(array() as array<array<bigint>>)),
            (state, part) -> named_struct(
                'served', aggregate({slots_from(f"part * {stretch}")}, state.served, (served, slot) -> {turn("served", "slot", serve("served"))}),
                'before', array_append(state.before, state.served)),
            state -> state.before)
    """
    order = f"""
        aggregate(
            {slots_from("first")},
            named_struct('served', before, 'order', cast(array() as array<struct<i: int, turn: bigint>>)),
            (state, slot) -> {turn("state.served", "slot", f"named_struct('served', {serve('state.served')}, 'order', array_append(state.order, named_struct('i', next.i, 'turn', state.served[next.i])))")},
            state -> state.order)
    """
    stretches = materialize(cycle.select("sources", "slots", F.posexplode(F.expr(states)).alias("part", "before")), "mix-stretches")
    # With a stated number, adaptive execution does not join these small but slow partitions.
    tasks = int(weights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = stretches.repartition(tasks, "part").withColumn("first", F.expr(f"part * {stretch}L")).select("sources", "first", F.posexplode(F.expr(order)).alias("at", "block"))
    return listed.select(F.expr("sources[block.i].source_key").alias("source_key"), "block.turn", (F.col("first") + F.col("at")).alias("slot"))


def mix_sources(docs: DataFrame, weights: Mapping[str, int] | None = None, block_rows: int | None = None, cycle: int = 1000, exponent: float = 1.0) -> DataFrame:
    """Give every document its place in a mix of all sources.

    ``weights`` gives whole blocks per cycle for each source; sources it does not
    name get one.  Without it, the weights are the sources' numbers of blocks, so
    that all sources last equally long; an ``exponent`` below 1 is applied to these numbers,
    so that small sources get more than their share of the rows until they run out.  Blocks hold ``block_rows`` documents; a source's
    last block may hold fewer.  By default they are so large that the whole mix has about
    ``SLOTS`` of them, so the schedule's length does not grow with the table.  Tasks list the schedule in stretches of ``cycle`` slots.

    Adds to the columns of ``docs``: ``mix_position`` (order of the mix),
    ``mix_block`` (number of the block within its source), ``mix_release`` and
    ``mix_due`` (its window of slots), ``mix_weight`` (share of the slots).  A
    column of ``docs`` with such a name is replaced.  No document is dropped: when a
    source runs out, its slots stay empty and the others keep their order, so
    positions have gaps from there on.  A null source is a source of its own.
    Repeated rows get places of their own, in any order.
    """
    added = ("mix_position", "mix_block", "mix_release", "mix_due", "mix_weight")
    docs = docs.drop(*added)
    # Numbered names keep the caller's columns apart from those used here.
    own = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    key = F.coalesce(F.concat(F.lit("="), F.col(own["source"]).cast("string")), F.lit("null"))
    order = F.xxhash64(own["doc_id"], own["text"])
    parted = docs.toDF(*own.values()).withColumns({"_key": key, "_part": F.pmod(order, F.lit(PARTS)), "_order": order})

    parts = materialize(parted.groupBy("_key", "_part").agg(F.count("*").alias("n")), "mix-parts")
    before = F.coalesce(F.sum("n").over(Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("_key", "_part", before.alias("_before"))
    if block_rows is None:
        block_rows = -(-(parts.agg(F.sum("n")).first()[0] or 1) // SLOTS)

    counts = parts.groupBy("_key").agg(F.sum("n").alias("n"))
    if weights is None:
        blocks = counts.select(F.col("_key").alias("source_key"), F.greatest(F.lit(1), F.round(F.pow(F.expr(f"(n + {block_rows} - 1) div {block_rows}"), F.lit(exponent)))).cast("long").alias("weight"))
    else:
        given = F.create_map(*(F.lit(x) for k, v in weights.items() for x in (f"={k}", int(v)))) if weights else F.create_map().cast("map<string,int>")
        blocks = counts.select(F.col("_key").alias("source_key"), F.greatest(F.lit(1), F.coalesce(F.try_element_at(given, F.col("_key")), F.lit(1))).cast("long").alias("weight"))
    schedule = materialize(_schedule(blocks, cycle), "mix-schedule").toDF("_key", "_turn", "_slot")
    if weights is not None:
        # Short cycles have many documents for each turn.
        schedule = F.broadcast(schedule)
    summary = blocks.select(F.col("source_key").alias("_key"), F.col("weight").alias("_weight")).crossJoin(blocks.agg(F.sum("weight").alias("_slots")))

    number = F.row_number().over(Window.partitionBy("_key", "_part").orderBy("_order", own["doc_id"])) - 1
    placed = parted.withColumn("_number", number).join(offsets, ["_key", "_part"]).join(F.broadcast(summary), "_key")
    placed = placed.withColumn("_number", F.col("_number") + F.col("_before")).withColumn("_block", F.expr(f"_number div {block_rows}"))
    placed = placed.withColumn("_turn", F.expr("_block % _weight")).join(schedule, ["_key", "_turn"])
    slot = F.expr("_block div _weight * _slots + _slot")
    return placed.select(
        *(F.col(column).alias(name) for name, column in own.items()),
        (slot * block_rows + F.col("_number") % block_rows).alias("mix_position"),
        F.col("_block").alias("mix_block"),
        F.expr("_block * _slots div _weight").alias("mix_release"),
        F.expr("((_block + 1) * _slots + _weight - 1) div _weight").alias("mix_due"),
        (F.col("_weight") / F.col("_slots")).alias("mix_weight"),
    )


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows in order of the mix, ready to be written as consecutive files."""
    place: Column = F.col("mix_position")
    return mixed.repartitionByRange(place).sortWithinPartitions(place)
