"""Packs documents into shards by best-fit-decreasing bin packing.

Documents that must stay together form a group. Groups, largest first, go into the shard with the
least room that still holds them; a balanced search over the shards' remaining room finds it. Large
groups are packed one by one. The many small groups are first joined by hash into blocks of graded
sizes, so that the number of items packed depends on the number of shards and not on the data.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm.words import spare_name
from ratecraft.session import materialize
from ratecraft.sources.tables import read_table

BLOCKS_PER_SHARD = 16
GRADES = 6  # blocks of each further grade are half as large, to fill the last gaps
PIECES = 256  # parts of a shard numbered independently


def best_fit_decreasing(items: Iterable[tuple[int, object]], capacity: int) -> dict[object, int]:
    """Bins for (size, name) items, using few bins of ``capacity``; a larger item has one alone."""
    bins: list[tuple[int, int]] = []  # (room, bin), ordered
    placed, used = {}, 0
    for size, name in sorted(items, key=lambda x: (-x[0], str(x[1]))):
        at = bisect_left(bins, (size, -1))
        if at < len(bins):
            room, chosen = bins.pop(at)
        else:
            room, chosen, used = max(capacity, size), used, used + 1
        placed[name] = chosen
        insort(bins, (room - size, chosen))
    return placed


def even_bins(items: Iterable[tuple[int, object]], count: int) -> dict[object, int]:
    """Best-fit-decreasing into exactly ``count`` bins of nearly equal load.

    A bin's capacity is its even share. Items above the even share of what is left take a bin each,
    and an item that fits nowhere goes to the bin with the most room.
    """
    items = sorted(items, key=lambda x: (-x[0], str(x[1])))
    left, alone = sum(size for size, _ in items), 0
    while alone < min(count - 1, len(items)) and items[alone][0] * (count - alone) > left:
        left -= items[alone][0]
        alone += 1
    placed = {name: i for i, (_, name) in enumerate(items[:alone])}
    share = -(-left // (count - alone))
    bins = [(share, i) for i in range(alone, count)]
    for size, name in items[alone:]:
        room, chosen = bins.pop(min(bisect_left(bins, (size, -1)), len(bins) - 1))
        placed[name] = chosen
        insort(bins, (room - size, chosen))
    return placed


def block_of(group: Column, shards: int) -> Column:
    """The block that a small group joins: half of all groups share the first grade's blocks, a quarter the next's."""
    grade = F.least(F.lit(GRADES - 1), F.length(F.regexp_extract(F.lpad(F.bin(F.pmod(group, F.lit(1 << GRADES))), GRADES, "0"), "^0*", 0)))
    return grade * (shards * BLOCKS_PER_SHARD) + F.pmod(F.shiftright(group, GRADES), F.lit(shards * BLOCKS_PER_SHARD))


def assign_shards(
    docs: DataFrame,
    size: Column,
    group: Column,
    shards: int | None = None,
    capacity: int | None = None,
    order: Column | None = None,
    into: str = "shard",
    slot: str = "slot",
) -> DataFrame:
    """The documents with their shard and a gapless number from 0 within it.

    Give either ``shards``, for that many shards of nearly equal size, or ``capacity``, for as few
    shards of that size as the packing finds. Rows with equal ``group`` values (NULLs too) share a
    shard; a group above the capacity has a shard alone. ``order`` breaks ties among numbers and
    must tell rows apart that differ. Columns named ``into`` and ``slot`` are replaced.

    Small groups are joined into at most BLOCKS_PER_SHARD * GRADES blocks a shard, so packing handles
    an amount of items set by the number of shards.
    """
    kept = [c for c in docs.columns if c not in (into, slot)]
    rows = docs.select(
        F.struct(*kept).alias("row"), F.xxhash64(group).alias("group"), size.cast("long").alias("size"),
        F.pmod(F.xxhash64(order if order is not None else group), F.lit(PIECES)).alias("piece"),
        (order if order is not None else group).alias("order"),
    )
    groups = materialize(rows.groupBy("group").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    wanted = shards or max(1, -(-total // capacity))
    large = total / (wanted * BLOCKS_PER_SHARD)
    item = F.when(F.col("size") > large, F.struct(F.lit(True).alias("alone"), F.col("group").alias("key"))).otherwise(
        F.struct(F.lit(False).alias("alone"), block_of(F.col("group"), wanted).alias("key"))
    )
    items = [(x["size"], (x["alone"], x["key"])) for x in groups.groupBy(item.alias("i")).agg(F.sum("size").alias("size")).select("i.*", "size").collect()]
    placed = even_bins(items, shards) if shards else best_fit_decreasing(items, capacity)
    table = docs.sparkSession.createDataFrame(
        [(alone, key, shard) for (alone, key), shard in placed.items()], "alone boolean, key long, shard int"
    )
    alone = F.broadcast(table.filter("alone").select(F.col("key").alias("group"), F.col("shard").alias("own_shard")))
    blocks = F.broadcast(table.filter("not alone").select(F.col("key").alias("block"), F.col("shard").alias("block_shard")))
    placed_rows = (
        rows.withColumn("block", block_of(F.col("group"), wanted))
        .join(alone, "group", "left")
        .join(blocks, "block", "left")
        .select("row", "piece", "order", F.coalesce("own_shard", "block_shard").alias("shard"))
    )
    pieces = placed_rows.groupBy("shard", "piece").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("piece")) - F.col("count")
    starts = pieces.select("shard", "piece", before.alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("order"))
    return (
        placed_rows.withColumn("number", number)
        .join(starts, ["shard", "piece"])
        .select("row.*", F.col("shard").alias(into), (F.col("start") + F.col("number") - 1).alias(slot))
    )


def text_bytes(text: str = "text") -> Column:
    """Stored size of a document: its text in UTF-8 and 16 bytes for its id and length."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; equal texts share a shard."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        text_bytes().alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    return assign_shards(docs, F.col("size"), F.col("text_hash"), shards, order=F.struct("doc_id", "text_crc32")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_corpus(spark: SparkSession, docs: DataFrame, folder: str, shards: int = 40) -> DataFrame:
    """The documents with the shard of nearly equal bytes that each belongs to, and its random place there.

    Copies that a mix holds count one by one: they lie apart, and every shard has the sources at about the
    weights of the whole. Columns named shard and slot are replaced.
    """
    place = spare_name(docs.columns, "place")
    # written before it decides anything, so that a task that runs again finds the same places
    placed = materialize(docs.withColumn(place, F.xxhash64(F.monotonically_increasing_id())), "places")
    return assign_shards(placed, text_bytes(), F.col(place), shards, order=F.col(place)).drop(place)
