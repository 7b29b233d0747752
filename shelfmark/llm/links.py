"""Groups of linked records, without gathering a group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import shared_root


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``id``, ``component``.

    ``links`` has two columns of ids. Rounds of two steps replace links by links
    to smaller neighbours until every id is linked to its component alone; the
    number of rounds grows with the logarithm of the longest path. Each round is
    written to the checkpoint folder, so a lost executor repeats little. Ids
    without a link don't occur in the result.
    """
    shared_root(links.sparkSession)
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).where("id <> to").distinct().checkpoint()
    state = None
    while True:
        # Every neighbour above an id moves to the smallest one around it.
        both = pairs.unionAll(pairs.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.min("to").alias("least")).select("id", F.least("id", "least").alias("least"))
        large = both.where("to > id").join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        # Then an id and its smaller neighbours move to the smallest of them.
        down = large.groupBy("id").agg(F.min("to").alias("least"))
        pairs = (large.join(down, "id").where("to <> least").select(F.col("to").alias("id"), F.col("least").alias("to"))
                 .unionAll(down.select("id", F.col("least").alias("to"))).distinct().checkpoint())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.withColumnRenamed("to", "component")
        state = now


def block_pairs(members: DataFrame, key: list[str], weight: str, limit: int) -> DataFrame:
    """Spread the comparison of all members of a group over tasks of bounded size.

    Each group (rows equal in ``key``) is cut into blocks of about ``limit`` total
    ``weight``; a member goes to every pair of blocks that its own is part of.
    Adds ``low`` and ``high`` (the pair) and ``block``. Groups of one are dropped.
    """
    sizes = (members.groupBy(*key).agg(F.count("*").alias("n"), F.sum(weight).alias("total")).where("n > 1")
             .select(*key, F.least(F.ceil(F.col("total") / limit), "n").cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id", F.lit(7)), F.col("blocks")).cast("int")
    return (members.join(sizes, key).withColumn("block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("other", "blocks"))
