"""Document fingerprints by winnowing: they tell what two texts share without comparing the texts.

Every run of five words has a polynomial hash. Of each four neighbouring runs the one with the smallest hash is
selected, the rightmost of equals. Neighbouring windows mostly select the same run, so about two in five stay.
Texts that share any eight words in a row share a selected run, and its place says where.

All of it is column expressions. Longer runs' hashes and wider windows' minima are put together from those of
half the length, so a text costs a few passes over an array of its words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.common import read_corpus

#: A word: letters and digits. Longer ones are cut, so that text without spaces has more than one.
WORD_PATTERN = r"[\p{L}\p{N}]{1,12}"
#: Words in a run, and runs in a window.
RUN, WINDOW = 5, 4
#: Hashes are taken modulo a prime below two to the power of 31; the base spreads a run's words.
PRIME, BASE = (1 << 31) - 1, 1_103_515_245
#: Places are counted below this number, which also separates a hash from its place in one integer.
PLACES = 1 << 32
#: Slices of the id order per shuffle partition, and at most.
SLICES, MOST_SLICES = 16, 50_000
SMALLEST_ID = -(1 << 63)

Join = Callable[[Column, Column], Column]


def widened(values: Column, width: int, join: Callable[[int], Join]) -> Column:
    """What ``join`` makes of every ``width`` neighbours, from what it makes of fewer.

    ``join`` takes the number of neighbours joined so far. The last ``width - 1`` results are incomplete.
    """
    done = 1
    while done < width:
        step = min(done, width - done)
        values = once(values, neighbours(step, join(done)))
        done += step
    return values


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def neighbours(step: int, join: Join) -> Callable[[Column], Column]:
    """Joins each element of an array with the one ``step`` places on, and the last ones with NULL."""
    return lambda v: F.zip_with(v, F.slice(v, step + 1, F.greatest(F.size(v) - step, F.lit(0))), join)


def run_after_run(words: int) -> Join:
    """The hash of a longer run from those of two runs of so many words in it."""
    factor = F.lit(pow(BASE, words, PRIME))
    return lambda first, second: (first * factor + second) % F.lit(PRIME)


def smaller(_: int) -> Join:
    return lambda a, b: F.least(a, b)


def winnowed(text: Column, run: int = RUN, window: int = WINDOW) -> Column:
    """The fingerprint of a text: an array of ``hash`` and ``place``, with places in words from 0.

    A text of fewer words than a run is one run as it stands. NULL and empty texts have an empty fingerprint.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), lambda word: F.pmod(F.xxhash64(word), F.lit(PRIME)))
    # The place is turned round behind the hash, so that the smallest number is the rightmost smallest hash.
    placed = F.transform(widened(words, run, run_after_run), lambda h, i: h * F.lit(PLACES) + (F.lit(PLACES - 1) - i))

    def selected(runs: Column) -> Column:
        whole = F.slice(runs, 1, F.greatest(F.size(runs) - (run - 1), F.lit(0)))
        return F.transform(
            F.array_distinct(once(whole, windows)),
            lambda v: F.struct(F.shiftright(v, 32).alias("hash"), (F.lit(PLACES - 1) - v.bitwiseAND(F.lit(PLACES - 1))).alias("place")),
        )

    def windows(runs: Column) -> Column:
        count = F.when(F.size(runs) > 0, F.greatest(F.size(runs) - (window - 1), F.lit(1))).otherwise(0)
        return F.slice(widened(runs, window, smaller), 1, count)

    short = F.array(F.struct(F.pmod(F.xxhash64(text), F.lit(PRIME)).alias("hash"), F.lit(0).cast("long").alias("place")))
    return once(once(placed, selected), lambda found: F.when((F.size(found) > 0) | (text == ""), found).otherwise(short))


def likeness(a: Column, b: Column) -> Column:
    """The share of selected hashes that two fingerprints have in common, from 0 to 1; 1 if both are empty."""
    a, b = F.array_distinct(a["hash"]), F.array_distinct(b["hash"])
    held = F.size(a) + F.size(b)
    return F.when(held == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / held)


def digest(fingerprint: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.concat(*(F.lpad(F.hex(F.xxhash64(F.lit(seed), fingerprint)), 16, "0") for seed in (1, 2)))


def slice_starts(docs: DataFrame, id_col: str) -> list[int]:
    """Ids that cut the order of ids into slices of about equal size, the smallest id first; NULL counts as smallest."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = min(SLICES * partitions, MOST_SLICES)
    ids = F.coalesce(F.col(id_col).cast("long"), F.lit(SMALLEST_ID))
    shares = F.from_json(F.lit(str([i / (slices + 1) for i in range(1, slices + 1)])), "array<double>")
    row = docs.agg(F.min(ids).alias("first"), F.percentile_approx(ids, shares, 10 * slices).alias("cuts")).first()
    return sorted({row["first"], *row["cuts"]}) if row["cuts"] else []


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id", added: dict[str, Column] | None = None) -> DataFrame:
    """Adds ``next``, a struct of ``columns`` of the row with the next larger id; the last row's next is the first.

    ``added`` names further columns. They are worked out after the shuffle, so that it does not carry them.

    Rows go to slices of the id order, which tasks work off one by one. The first row of every slice goes to the
    slice before it too, so every row meets its successor without a sort of all rows in one task. Rows that
    repeat an id follow each other in any order. The columns ``slice``, ``number``, ``guest`` and ``next`` must be free.
    """
    starts = slice_starts(docs, id_col)
    ids = F.coalesce(F.col(id_col).cast("long"), F.lit(SMALLEST_ID))
    cuts = F.from_json(F.lit(str(starts)), "array<long>")
    steps = [1 << k for k in reversed(range(len(starts).bit_length()))]
    at = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda low, step: F.when(F.get(cuts, low + step) <= ids, low + step).otherwise(low))
    home = F.struct(F.lit(False).alias("guest"), at.alias("number"))
    before = F.struct(F.lit(True).alias("guest"), F.pmod(at - 1, F.lit(max(1, len(starts)))).alias("number"))
    homes = F.when(F.get(cuts, at) == ids, F.array(home, before)).otherwise(F.array(home))
    rows = docs.withColumn("slice", F.explode(homes)).select("*", "slice.number", "slice.guest").drop("slice")
    rows = rows.repartition("number").withColumns(added or {})
    following = F.lead(F.struct(*columns)).over(Window.partitionBy("number").orderBy("guest", id_col))
    return rows.withColumn("next", following).where(~F.col("guest")).drop("number", "guest")


def compare_with_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy of it, and how alike they are.

    The edited text has its later half replaced by the beginning of the next document's text. Columns:
    the id, ``n_chars``, ``edited``, both fingerprints, and the likeness to the edited text's fingerprint
    (``near_edited``) and to the next document's (``near_next``). A NULL text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    size, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - half), F.substring(F.col("next.text"), F.lit(1), half))
    found = with_next(texts, ["text", "fingerprint"], "id", {"fingerprint": winnowed(F.col("text"))})
    found = found.select("*", size.cast("long").alias("n_chars"), edited.alias("edited"))
    return found.withColumn("edited_fingerprint", winnowed(F.col("edited"))).select(
        F.col("id").alias(id_col),
        "n_chars",
        "edited",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next.fingerprint")).alias("near_next"),
    )


def fingerprints_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document's fingerprint survives an edit of half its text, and how much the next one shares."""
    return compare_with_edited(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        digest(F.col("fingerprint")).alias("fingerprint"),
        digest(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
