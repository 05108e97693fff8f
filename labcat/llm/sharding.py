"""K-d tree sharding: shards of near-equal bytes whose documents have similar metadata.

A node splits where its documents, ordered along the widest metadata
dimension, reach the share of bytes that its left shards are due. The order
breaks ties by a hash of the text, so a value that a third of all documents
share can be cut inside, and equal texts stay together.
Running totals come from a range-partitioned sort: each task adds up its own
rows, and one small row for each task and node carries the totals across.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labcat.functions.numbering import sequential_positions
from labcat.session import write_and_read


WHOLE = 20  # copies of a text that fill up to one in so many parts of a shard are never parted


def numbered(rows: DataFrame, column: str) -> DataFrame:
    """Replaces a column's values by their places in order, from 1; null is 0."""
    values = sequential_positions(rows.select(column).where(F.col(column).isNotNull()).distinct(), [column], name="place")
    places = rows.join(values, column, "left").withColumn(column, F.coalesce("place", F.lit(0)).cast("double"))
    return places.select(*rows.columns)


def running_totals(rows: DataFrame, group: str, order: list[str], weight: str) -> DataFrame:
    """Adds ``before``: the sum of ``weight`` over the rows of the same group that come earlier in ``order``."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)

    def within(batches):
        totals: dict = {}
        for batch in batches:
            earlier = batch.groupby(group)[weight].cumsum() - batch[weight]
            batch["before"] = earlier + batch[group].map(totals).fillna(0).astype("int64")
            if len(batch):  # rows come group by group, so only the last group can go on in the next batch
                last = batch[group].iloc[-1]
                totals = {last: int(batch["before"].iloc[-1] + batch[weight].iloc[-1])}
            yield batch

    placed = rows.repartitionByRange(tasks, group, *order).sortWithinPartitions(group, *order)
    summed = write_and_read(placed.mapInPandas(within, kind + ", before bigint").withColumn(
        "task", F.spark_partition_id()), "running-totals")
    tasks_before = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = summed.groupBy(group, "task").agg(F.sum(weight).alias("total")).select(
        group, "task", F.coalesce(F.sum("total").over(tasks_before), F.lit(0)).alias("carried"))
    return summed.join(carried, [group, "task"]).withColumn("before", F.col("before") + F.col("carried")).drop(
        "task", "carried")


def shard_by_tree(docs: DataFrame, shards: int, dimensions: dict[str, Column]) -> DataFrame:
    """Puts every document into one of ``shards`` shards: doc_id, size, text_crc32, shard, slot.

    A document's size is its UTF-8 bytes and 16; a null text has none.
    ``dimensions`` are texts, which count by their order, or numbers. Copies
    of a text take the least values that any of them has and stay together,
    unless they fill much of a shard and a cut falls between them. ``slot``
    numbers a shard's documents from 0. Repeated rows are placed one by one.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    documents = write_and_read(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("tie"), *(c.alias(name) for name, c in dimensions.items())), "shard-documents")
    most = (documents.agg(F.sum("size")).first()[0] or 0) // (shards * WHOLE) + 1
    least = [F.min(name).alias(name) for name in dimensions]
    # Fewer than shards * WHOLE texts have more copies than may stay together.
    large = documents.groupBy("tie").agg(F.sum("size").alias("bytes"), *least).where(F.col("bytes") > most).select(
        "tie", F.ceil(F.col("bytes") / most).alias("pieces"), *(F.col(name).alias(f"least_{name}") for name in dimensions))
    documents = write_and_read(documents.join(F.broadcast(large), "tie", "left").select(
        "doc_id", "size", "text_crc32", "tie", F.coalesce(F.pmod(F.xxhash64("doc_id"), "pieces"), F.lit(0)).alias("piece"),
        *(F.when(F.col("pieces").isNull(), F.col(name)).otherwise(F.col(f"least_{name}")).alias(name) for name in dimensions)), "shard-pieces")
    rows = documents.groupBy("tie", "piece").agg(F.sum("size").alias("size"), *least).withColumn("node", F.lit(0))
    for name, kind in documents.dtypes:
        if name in dimensions:
            rows = numbered(rows, name) if kind == "string" else rows.withColumn(name, F.coalesce(F.col(name).cast("double"), F.lit(0.0)))
    rows = write_and_read(rows, "shard-rows")
    whole = rows.agg(*(f(name) for name in dimensions for f in (F.min, F.max))).first()
    widths = [(high - low) or 1.0 if low is not None else 1.0 for low, high in zip(whole[::2], whole[1::2])]
    spans = {0: (0, shards)}  # a node's first shard and number of shards
    while any(count > 1 for _, count in spans.values()):
        found = {row.node: row for row in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *(
            ((F.max(name) - F.min(name)) / width).alias(name) for name, width in zip(dimensions, widths))).collect()}
        split = {node: span for node, span in spans.items() if span[1] > 1}
        # Each node's widest dimension, and the bytes that its left half of the shards is due.
        widest = {node: max(dimensions, key=lambda name: found[node][name]) for node in split if node in found}
        if not widest:
            break
        due = {node: found[node].bytes * (split[node][1] // 2) / split[node][1] for node in widest}
        along = F.coalesce(*(F.when(F.col("node") == node, F.col(name)) for node, name in widest.items()), F.lit(0.0))
        left = F.coalesce(*(F.when(F.col("node") == node, F.lit(float(b))) for node, b in due.items()), F.lit(-1.0))
        totals = running_totals(rows.withColumn("along", along), "node", ["along", "tie", "piece"], "size")
        side = F.when(left < 0, F.lit(0)).otherwise((F.col("before") + F.col("size") / 2 > left).cast("int"))
        rows = totals.withColumn("node", 2 * F.col("node") + 1 + side).drop("along", "before")
        spans = {child: span for node, (first, count) in spans.items() for child, span in (
            [(2 * node + 1, (first, count // 2)), (2 * node + 2, (first + count // 2, count - count // 2))]
            if count > 1 else [(2 * node + 1, (first, 1))])}
    shard = F.coalesce(*(F.when(F.col("node") == node, F.lit(first)) for node, (first, _) in spans.items()))
    placed = documents.select("doc_id", "size", "text_crc32", "tie", "piece").join(
        rows.select("tie", "piece", shard.alias("shard")), ["tie", "piece"]).withColumn("one", F.lit(1))
    return running_totals(placed, "shard", ["tie", "doc_id"], "one").select(
        "doc_id", "size", "text_crc32", "shard", F.col("before").alias("slot"))
