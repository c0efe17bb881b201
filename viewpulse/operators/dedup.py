"""Finding repeated records.

Redelivered topic messages are grouped by a SHA-256 digest of the value,
so the shuffle carries 32 bytes per record instead of the message.  Only
records whose digest repeats are then compared byte for byte, which keeps
the result exact even if two different messages shared a digest.  The set
of repeated digests is broadcast to that check only after its size has
been counted; beyond the limit the check is an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGEST_BYTES = 32
BROADCAST_LIMIT_BYTES = 64 << 20


def redelivered_copies(topic: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """One row per distinct non-null value: its first (partition, offset) and copies."""
    records = (topic.select("partition", "offset", "value")
               .where(F.col("value").isNotNull())
               .withColumn("_digest", F.unhex(F.sha2(F.col("value"), 256))))
    first = F.min(F.struct("partition", "offset")).alias("_first")
    by_digest = (records.select("partition", "offset", "_digest").groupBy("_digest")
                 .agg(first, F.count("*").alias("copies")).checkpoint())
    single = by_digest.where(F.col("copies") == 1)
    repeated = by_digest.where(F.col("copies") > 1).select("_digest")
    if repeated.count() * DIGEST_BYTES <= broadcast_limit:
        repeated = F.broadcast(repeated)
    checked = (records.join(repeated, "_digest", "left_semi")
               .groupBy("_digest", "value").agg(first, F.count("*").alias("copies")))
    out = single.select("_first", "copies").unionByName(checked.select("_first", "copies"))
    return out.select(F.col("_first.partition").alias("partition"),
                      F.col("_first.offset").alias("offset"), "copies")


def distinct_messages(decoded: DataFrame, values: list[str]) -> DataFrame:
    """One row per distinct message of a decoded topic, with the ``values`` that it carries.

    ``decoded`` has the ``digest`` of each message, ``partition`` and
    ``offset``.  Copies carry the same values, so grouping by digest keeps
    them; ``first`` and ``last`` are the positions of the first and last copy.
    """
    position = F.struct("partition", "offset")
    return decoded.groupBy("digest").agg(
        F.min(F.struct(position.alias("position"), *values)).alias("row"), F.max(position).alias("last")).select(
        F.col("row.position").alias("first"), "last", *[F.col(f"row.{name}").alias(name) for name in values])
