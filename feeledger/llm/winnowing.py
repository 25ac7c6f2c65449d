"""Document fingerprints by winnowing, with built-in functions only.

A text's words are hashed in runs of ``RUN_WORDS``; of every ``WINDOW`` consecutive
runs the smallest hash is chosen, the rightmost on a tie, and kept with its position.
Two texts that share ``RUN_WORDS + WINDOW - 1`` words in a row therefore share a
fingerprint, and small edits change few of them. Where no spaces part the words, each
character counts as one, so that runs start at every character there as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeledger.llm.storage import stored

#: Both are powers of two: runs and windows grow by doubling.
RUN_WORDS, WINDOW = 4, 8
#: A chosen run is one number: 39 bits of its hash, then 24 bits that fall as its position rises.
POSITION_BITS = 24
_LAST = (1 << POSITION_BITS) - 1
#: Scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
#: A whole string of up to 32 other characters, else one character.
_WORDS = rf"(?<![^\s{_UNSPACED}])[^\s{_UNSPACED}]{{1,32}}+(?![^\s{_UNSPACED}])|\S"
#: Ids that share a bucket when texts are brought to their neighbours.
BUCKET_IDS = 1000


def _with_later(array: str, by: int, joined: Callable[[Column, Column], Column]) -> Column:
    """Each element joined with the one ``by`` places later, which is null beyond the end."""
    return F.transform(array, lambda x, i: joined(x, F.get(F.col(array), i + by)))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the chosen runs of the ``text`` column in the order of the text.

    Words are parted by white space; in scripts without spaces, and in strings of more
    than 32 characters, each character is a word.
    A text with fewer words than a run or a window needs has one chosen run; a null or
    blank text has none. Beyond 2**24 words positions start again from 0.
    """
    step = f"{name}_step"
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(_WORDS), F.lit(0))
    df = df.withColumn(step, F.transform(words, lambda word: F.xxhash64(word)))
    reach = 1
    while reach < RUN_WORDS:
        df = df.withColumn(step, _with_later(step, reach, F.xxhash64))
        reach *= 2
    runs = F.slice(step, F.lit(1), F.greatest(F.size(step) - (RUN_WORDS - 1), F.lit(1)))
    code = lambda x, i: F.shiftleft(F.shiftrightunsigned(x, POSITION_BITS + 1), POSITION_BITS).bitwiseOR((_LAST - i.bitwiseAND(_LAST)).cast("long"))
    df = df.withColumn(step, F.transform(runs, code))
    reach = 1
    while reach < WINDOW:
        df = df.withColumn(step, _with_later(step, reach, F.least))
        reach *= 2
    windows = F.slice(step, F.lit(1), F.greatest(F.size(step) - (WINDOW - 1), F.lit(1)))
    return df.withColumn(name, F.array_distinct(windows)).drop(step)


def chosen_hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, POSITION_BITS)))


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text: hash@position of each chosen run."""
    parts = lambda x: F.concat(F.shiftright(x, POSITION_BITS).cast("string"), F.lit("@"), (_LAST - x.bitwiseAND(_LAST)).cast("string"))
    return F.array_join(F.transform(fingerprint, parts), " ")


def likeness(one: str, two: str) -> Column:
    """Share of hashes in common, from two columns of distinct hashes; 1 if both are empty."""
    common = F.size(F.array_intersect(one, two))
    union = F.size(one) + F.size(two) - common
    return F.when(union == 0, F.lit(1.0)).otherwise(common / union)


def _first_of_next_bucket(texts: DataFrame) -> DataFrame:
    """The first document of every bucket with the bucket before it; the very first follows the last bucket."""
    firsts = texts.where("doc_id is not null").groupBy("bucket").agg(F.min("doc_id").alias("doc_id"))
    parts = stored(firsts.repartitionByRange("bucket").withColumn("part", F.spark_partition_id()), "bucket_starts")
    inside = parts.withColumn("before", F.lag("bucket").over(Window.partitionBy("part").orderBy("bucket")))
    lasts = parts.groupBy("part").agg(F.max("bucket").alias("last"))
    edges = lasts.select("part", F.coalesce(F.lag("last").over(Window.orderBy("part")), F.max("last").over(Window.partitionBy())).alias("edge"))
    return inside.join(F.broadcast(edges), "part").select("doc_id", F.coalesce("before", "edge").alias("bucket"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text, fingerprint, next_text and next_fingerprint; the next document is the one with the next larger id.

    After the last comes the first. Rows that repeat an id follow each other by text.
    A row without id has an empty next text. Texts are shuffled once, to their
    neighbours; the first document of each bucket is copied to the bucket before.
    """
    spread = F.lit(-(1 << 61)) + F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("bucket", F.coalesce(F.expr(f"doc_id div {BUCKET_IDS}"), spread)).withColumn("copied", F.lit(False))
    copies = texts.drop("bucket", "copied").join(_first_of_next_bucket(texts), "doc_id").withColumn("copied", F.lit(True))
    near = with_fingerprint(texts.unionByName(copies).repartitionByRange("bucket"), "text", "fingerprint")
    order = Window.partitionBy("bucket").orderBy("copied", "doc_id", "text")
    known = F.col("doc_id").isNotNull()
    near = near.withColumns({
        "next_text": F.when(known, F.lead("text").over(order)),
        "next_fingerprint": F.when(known, F.lead("fingerprint").over(order)),
    })
    return near.where(~F.col("copied")).drop("copied", "bucket")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are.

    In the edited text the last half of a document's characters (rounded down) is
    replaced by as many of the next document's first ones, or all it has.
    """
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.char_length("text") - half), F.left(F.coalesce("next_text", F.lit("")), half))
    df = with_next_text(docs).withColumn("edited_text", edited).drop("next_text")
    df = with_fingerprint(df, "edited_text", "edited")
    df = df.withColumns({
        "own_hashes": chosen_hashes(F.col("fingerprint")),
        "edited_hashes": chosen_hashes(F.col("edited")),
        "next_hashes": chosen_hashes(F.coalesce("next_fingerprint", F.array().cast("array<long>"))),
    })
    return df.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprint_text(F.col("fingerprint")).alias("fingerprint"), fingerprint_text(F.col("edited")).alias("edited_fingerprint"),
        likeness("own_hashes", "edited_hashes").alias("near_edited"), likeness("own_hashes", "next_hashes").alias("near_next"),
    )
