"""Mixture-controlled packing of documents into fixed-length token sequences.

Every source is a queue of documents. Packing goes round by round: in each round a
window of ``WINDOW_SEQUENCES`` sequences is filled, and every queue may send its target
share of the window's tokens. Queues send packets (whole documents, or runs of
``length`` tokens of longer ones). A queue that sends a packet beyond its share has a
deficit, which it carries into the next windows.

The rounds are not simulated one after another. The window of a packet follows from how
many tokens its source sends before it, so running totals per source are all that the
partitions exchange, and deficits carry over partition borders as well.

Defined results for odd input: null or empty texts are documents of the end token alone;
a null source is a source of its own; repeated rows are packed as often as they occur; an
empty table gives no pieces; other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm import byte_bpe
from starloom.llm.stored import stored

SEQUENCE_TOKENS = 1024
WINDOW_SEQUENCES = 64
END_TOKEN = 0


def send_plan(totals: dict[str | None, int], mixture: dict[str | None, float] | None = None) -> list[tuple]:
    """When each source sends its tokens, in tokens that all sources have sent so far.

    Rows ``(source, from_token, to_token, from_sent, to_sent)``. While all sources last,
    each sends in proportion to its weight (by default its share of all tokens, so that
    all end together). When one runs dry, the others share its part by their weights.
    A source without weight is sent after all others.
    """
    left = {s: n for s, n in totals.items() if n}
    weights = {s: float(n if mixture is None else mixture.get(s, 0)) for s, n in left.items()}
    rows, sent = [], 0.0
    while left:
        active = [s for s in left if weights[s] > 0] or list(left)
        weight = {s: weights[s] or left[s] for s in active}
        rounds = min(left[s] / weight[s] for s in active)
        step = rounds * sum(weight.values())
        for s in active:
            begin, send = totals[s] - left[s], min(left[s], round(rounds * weight[s]))
            rows.append((s, float(begin), float(begin + send), sent, sent + step))
            left[s] -= send
        left = {s: n for s, n in left.items() if n}
        sent += step
    return rows


def stream_starts(documents: DataFrame) -> DataFrame:
    """Add ``sent_before``: the tokens of the same source in all rows before this one.

    Rows are in the order of ``row``, whose upper bits name the partition that wrote it.
    Only one total per source and partition crosses partitions.
    """
    documents = documents.withColumn("part", F.shiftright("row", 33))
    totals = documents.groupBy("source", "part").agg(F.sum("n").alias("part_tokens"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("base")
    )
    within = Window.partitionBy("source", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        documents.withColumn("within", F.coalesce(F.sum("n").over(within), F.lit(0)))
        .join(totals, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
        .select("row", "source", "n", (F.col("base") + F.col("within")).alias("sent_before"))
    )


def window_starts(packets: DataFrame) -> DataFrame:
    """``window`` and ``window_start``: the tokens in all windows before it.

    Running totals go over blocks of windows first, so no task sees all windows.
    """
    windows = packets.groupBy("window").agg(F.sum("size").alias("tokens")).withColumn("block", F.floor(F.col("window") / 1024))
    before = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        windows.groupBy(F.col("block").alias("b")).agg(F.sum("tokens").alias("block_tokens"))
        .select("b", F.coalesce(F.sum("block_tokens").over(before), F.lit(0)).alias("base"))
    )
    within = Window.partitionBy("block").orderBy("window").rowsBetween(Window.unboundedPreceding, -1)
    return (
        windows.withColumn("within", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
        .join(blocks, F.col("block") == F.col("b"))
        .select(F.col("window").alias("w"), (F.col("base") + F.col("within")).alias("window_start"))
    )


def place(documents: DataFrame, mixture: dict[str | None, float] | None, length: int) -> DataFrame:
    """Where the tokens of each document go: ``row`` and ``pieces`` (start, length, sequence_id, offset)."""
    spark = documents.sparkSession
    totals = {r["source"]: r["n"] for r in documents.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        send_plan(totals, mixture), "source string, from_token double, to_token double, from_sent double, to_sent double"
    ).withColumnRenamed("source", "plan_source")
    packet = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(length).cast("long")))
    packets = (
        stream_starts(documents)
        .select("row", "source", "n", "sent_before", packet.alias("start"))
        .withColumn("size", F.least(F.lit(length), F.col("n") - F.col("start")))
        .withColumn("at", F.col("sent_before") + F.col("start"))
    )
    share = (F.col("at") - F.col("from_token")) / (F.col("to_token") - F.col("from_token"))
    sent = F.col("from_sent") + share * (F.col("to_sent") - F.col("from_sent"))
    packets = packets.join(
        plan,
        F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("at") >= F.col("from_token")) & (F.col("at") < F.col("to_token")),
    ).select("row", "source", "start", "size", "at", F.floor(sent / (length * WINDOW_SEQUENCES)).alias("window"))
    packets = stored(packets, "packets")

    before = Window.partitionBy("window").orderBy("source", "at").rowsBetween(Window.unboundedPreceding, -1)
    position = F.col("window_start") + F.coalesce(F.sum("size").over(before), F.lit(0))
    placed = packets.join(window_starts(packets), F.col("window") == F.col("w")).withColumn("position", position)
    first, last = F.floor(F.col("position") / length), F.floor((F.col("position") + F.col("size") - 1) / length)
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    begin = F.greatest(F.col("position"), F.col("sequence_id") * length)
    end = F.least(F.col("position") + F.col("size"), (F.col("sequence_id") + 1) * length)
    cut = cut.select(
        "row", "window", "sequence_id", (F.col("start") + begin - F.col("position")).alias("start"),
        (end - begin).alias("length"), (begin - F.col("sequence_id") * length).alias("offset"),
    )
    # Packets of one document that follow each other in a sequence are one piece.
    pieces = cut.groupBy("row", "window", "sequence_id").agg(
        F.min("start").alias("start"), F.sum("length").alias("length"), F.min("offset").alias("offset")
    )
    return pieces.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "length", "sequence_id", "offset"))).alias("pieces")
    )


def pack(
    docs: DataFrame,
    vocabulary: bytes,
    mixture: dict[str | None, float] | None = None,
    length: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; one row per piece.

    Columns: ``doc_id``, ``start`` and ``length`` (the piece in its document's ids),
    ``ids`` (its ids, packed as in :mod:`starloom.llm.byte_bpe`), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place). Every document ends with ``END_TOKEN``.
    All sequences are full but the last one. ``mixture`` maps sources to target weights;
    the default keeps the proportions of the corpus in every window.
    """
    end = F.lit(END_TOKEN.to_bytes(4, "little"))
    encoded = docs.select("doc_id", "source", byte_bpe.encode(F.coalesce("text", F.lit("")), vocabulary).alias("ids"))
    encoded = stored(
        encoded.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", F.concat("ids", end).alias("ids"))
        .withColumn("n", byte_bpe.n_tokens(F.col("ids"))),
        "token-ids",
    )
    places = place(encoded.select("row", "source", "n"), mixture, length).withColumnRenamed("row", "placed_row")

    def with_ids(piece: Column) -> Column:
        ids = F.substring("ids", piece["start"].cast("int") * 4 + 1, piece["length"].cast("int") * 4)
        return F.struct(*[piece[c].alias(c) for c in ("start", "length", "sequence_id", "offset")], ids.alias("ids"))

    return (
        encoded.join(places, F.col("row") == F.col("placed_row"))
        .select("doc_id", F.col("n").alias("doc_tokens"), F.explode(F.transform("pieces", with_ids)).alias("piece"))
        .select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")
    )
