"""Shards of bounded size by extendible hashing. DataFrame functions only.

A directory addresses shards by the first bits of a hash of the key. A shard that is too large is
split on its next bit, and only that one; the others keep their address as the data grows.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.tables import run_folder, stored

HASH_BITS = 62
SPARE_BITS = 6  # levels looked at beyond those that evenly spread data needs


def _prefix(address: Column, bits: Column | int) -> Column:
    """The first ``bits`` bits of a ``HASH_BITS``-bit address."""
    return F.call_function("shiftright", address, (F.lit(HASH_BITS) - bits).cast("int"))


def assign_shards(
    docs: DataFrame, max_bytes: int = 64 << 20, key_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Give every row a shard whose texts have at most ``max_bytes`` bytes together.

    Returns ``doc_id`` (the key), ``n_bytes`` and ``shard``: the bits of its address, '' for a single
    shard. Null texts have 0 bytes; a null key is a key. A row that is larger than the limit gets a
    shard to itself. Rows that repeat a key spread over shards once they exceed one together.
    """
    folder = run_folder(docs.sparkSession, "shards")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    mask = F.lit((1 << HASH_BITS) - 1)
    rows = docs.select(
        F.col(key_col).alias("doc_id"), size.alias("n_bytes"), F.xxhash64(key_col).bitwiseAND(mask).alias("address"),
        F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(mask).alias("copy_address"),
    )
    rows = stored(rows, f"{folder}/rows")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    step = min(HASH_BITS, max(0, ceil(log2(max(total, 1) / max_bytes))) + SPARE_BITS)

    open_rows, done, start = rows.withColumn("above", F.lit("")), [], 0
    while True:
        depth = min(start + step, HASH_BITS)
        cells = open_rows.groupBy("above", _prefix(F.col("address"), depth).alias("cell")).agg(
            F.sum("n_bytes").alias("bytes"), F.count("*").alias("held"))
        cells = stored(_leaves(cells, start, depth, max_bytes), f"{folder}/cells-{len(done)}")
        placed = open_rows.withColumn("cell", _prefix(F.col("address"), depth)).join(cells, ["above", "cell"])
        done.append(placed.where("final").select("doc_id", "n_bytes", "shard"))
        if cells.where("not final").isEmpty():
            break
        left = placed.where("not final").withColumn("above", F.col("shard"))
        if depth == HASH_BITS:  # one key alone exceeds a shard: go on with the bits of its single rows
            left, depth = left.withColumn("address", F.col("copy_address")), 0
        open_rows = stored(left.select("doc_id", "n_bytes", "address", "copy_address", "above"), f"{folder}/open-{len(done)}")
        start = depth
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    return result


def _leaves(cells: DataFrame, start: int, depth: int, max_bytes: int) -> DataFrame:
    """For each cell at ``depth`` the shallowest prefix that fits, as the bits of ``shard``."""
    levels = cells.select(
        "above", "cell", "bytes", "held", F.explode(F.sequence(F.lit(start), F.lit(depth))).alias("level")
    ).withColumn("node", F.call_function("shiftright", "cell", (F.lit(depth) - F.col("level")).cast("int")))
    nodes = levels.groupBy("above", "level", "node").agg(F.sum("bytes").alias("bytes"), F.sum("held").alias("held"))
    fits = nodes.where((F.col("bytes") <= max_bytes) | (F.col("held") == 1)).select("above", "level", "node")
    fitting = levels.join(fits, ["above", "level", "node"]).groupBy("above", "cell").agg(F.min("level").alias("level"))
    found = cells.select("above", "cell").join(fitting, ["above", "cell"], "left")
    level = F.coalesce("level", F.lit(depth))
    bits = F.lpad(F.bin(F.col("cell")), depth, "0") if depth else F.lit("")
    return found.select(
        "above", "cell", F.concat("above", F.substring(bits, F.lit(start + 1), level - start)).alias("shard"),
        F.col("level").isNotNull().alias("final"),
    )
