"""Exact duplicate removal that stays even when one text makes up much of the corpus.

A frequent-items sketch (Misra-Gries counters, merged over all partitions) names the digests that
may be frequent. Their exact winners are counted, broadcast and matched where the rows lie. All other
digests have bounded groups and are shuffled by digest in the ordinary way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.common import read_corpus, stored, text_digest

#: Digests broadcast at most; one row each, so the broadcast stays under a megabyte.
FREQUENT = 1_000
#: Counters of the sketch. A digest in more than one row of this many is always tracked.
COUNTERS = 10_000


def copy_groups(keys: DataFrame, id_col: str, digest_col: str, keep: str = "largest") -> DataFrame:
    """Adds ``keep_id`` and ``group_size`` to a narrow table of ids and digests.

    Rows with equal digests form a group; the largest (or smallest) id stays. NULL ids never win
    over others. A NULL digest is a value like any other. An empty table gives an empty result.
    """
    best = F.max if keep == "largest" else F.min
    keys = stored(keys.select(F.col(id_col).alias("id"), F.col(digest_col).alias("digest")))
    frequent = keys.agg(F.expr(f"approx_top_k(hex(digest), {FREQUENT}, {COUNTERS})").alias("top")).select(
        F.explode("top.item").alias("tracked")
    )
    winners = stored(
        keys.join(F.broadcast(frequent), F.hex("digest") == F.col("tracked"))
        .groupBy("digest")
        .agg(best("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    matched = keys.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = keys.join(F.broadcast(winners), "digest", "left_anti").select(
        "digest",
        "id",
        best("id").over(group).alias("keep_id"),
        F.count(F.lit(1)).over(group).alias("group_size"),
    )
    return matched.unionByName(others).select(
        F.col("id").alias(id_col), F.col("digest").alias(digest_col), "keep_id", "group_size"
    )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the document that stays for its text, the group's size and whether it stays itself.

    Texts are compared as they are; a NULL text equals the empty one. Rows that repeat an id and its
    text are one document: they stay or go together.
    """
    groups = copy_groups(docs.select(F.col(id_col), text_digest(text_col).alias("text_digest")), id_col, "text_digest")
    return groups.select(
        id_col,
        "keep_id",
        "group_size",
        F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every text: that with the largest id, whichever if the id repeats too.

    An id that repeats with another text is another document. A row with a NULL id stays only if no row with
    the same text has an id.
    """
    judged = exact_copies(docs, id_col, text_col).select(
        F.col(id_col).alias("own id"), F.col("text_sha256").alias("own digest"), F.col("kept").alias("stays")
    )
    times = judged.groupBy("own id", "own digest", "stays").agg(F.count(F.lit(1)).alias("times seen"))
    special = stored(times.where("not stays or `times seen` > 1"))
    same = F.col(id_col).eqNullSafe(F.col("own id")) & (F.lower(F.hex(text_digest(text_col))) == F.col("own digest"))
    single = docs.join(special, same, "left_anti")
    repeated = special.where("stays").select("own id", "own digest")
    if repeated.isEmpty():
        return single
    return single.unionByName(docs.join(repeated, same).dropDuplicates(["own digest"]).select(docs.columns))


def exact_copies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies of a later one, over all documents."""
    return exact_copies(read_corpus(spark, data_dir, "documents"))
