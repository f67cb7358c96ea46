"""Near-duplicates by SimHash: fingerprints that differ in at most two bits.

A 64-bit fingerprint is cut into two segments of 32 bits.  Of two differing
bits at least one segment holds at most one, so both fingerprints share a
variant of that segment with one bit blanked.  Equal variants meet in an
equality join, where the distance of the whole fingerprints is verified.

A variant shared by more than ``CROWDED`` fingerprints would make too many
pairs.  Its members are matched by variants of the whole fingerprint with two
bits blanked instead, which at most four different fingerprints can share.

Defined results: a null or blank text has fingerprint zero and is linked like
any other; equal texts share a component; a component's id is its least
document id that is not null.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

from ..session import materialize
from .columns import documents
from .graph import components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
CROWDED = 32

_SEGMENT = (1 << 32) - 1
_BYTE_PLACES = np.arange(8) * 256
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BIT_VALUES = np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64))


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit number."""
    words = (text or "").encode().lower().split()  # of bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    return int(_BIT_VALUES[2 * counts.ravel() > len(hashes)].sum())


@pandas_udf(T.LongType())
def simhash(texts: pd.Series) -> pd.Series:
    prints = np.fromiter(map(text_fingerprint, texts), dtype=np.uint64, count=len(texts))
    return pd.Series(prints.view(np.int64))


def _segment_variants(print_: Column) -> Column:
    """Both segments with each bit blanked in turn, tagged with segment and bit."""
    def variant(i: Column) -> Column:
        segment = F.when(i < 32, print_.bitwiseAND(F.lit(_SEGMENT))).otherwise(F.shiftrightunsigned(print_, 32))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(i, F.lit(32)))
        return segment.bitwiseAND(F.bitwise_not(bit)) + i.cast("long") * F.lit(_SEGMENT + 1)

    return F.transform(F.sequence(F.lit(0), F.lit(63)), variant)


def _two_blanked(print_: Column) -> Column:
    """The fingerprint with each pair of bits blanked, tagged with the pair."""
    def bit(i: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), i)

    def with_first(i: Column) -> Column:
        return F.transform(F.sequence(i + 1, F.lit(63)), lambda j: F.struct(
            (i * 64 + j).alias("pair"),
            print_.bitwiseAND(F.bitwise_not(bit(i).bitwiseOR(bit(j)))).alias("rest")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(62)), with_first))


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a`` < ``b`` that join all different fingerprints of column
    ``print`` at ``MAX_BITS`` or fewer differing bits."""

    variants = prints.select("print", F.explode(_segment_variants(F.col("print"))).alias("variant"))
    shared = materialize(
        variants.withColumn("n", F.count("*").over(Window.partitionBy("variant"))).where("n > 1"), "variants")

    few = shared.where(F.col("n") <= CROWDED)
    left, right = few.select("variant", F.col("print").alias("a")), few.select("variant", F.col("print").alias("b"))
    near = (left.join(right, "variant")
            .where((F.col("a") < F.col("b")) & (_distance(F.col("a"), F.col("b")) <= MAX_BITS))
            .select("a", "b"))

    crowded = shared.where(F.col("n") > CROWDED).select("print").distinct()
    meeting = (crowded.select("print", F.explode(_two_blanked(F.col("print"))).alias("key"))
               .groupBy("key").agg(F.collect_set("print").alias("prints")).where(F.size("prints") > 1))
    chained = (meeting.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b"))
               .where("a < b"))
    return near.union(chained).distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its ``id``, fingerprint (``print``) and group (``component``)."""
    printed = materialize(docs.select(F.col(id_column).alias("id"), simhash(F.col(text_column)).alias("print")),
                          "prints")
    classes = printed.groupBy("print").agg(F.min("id").alias("least"))
    roots = components(linked_fingerprints(classes.select("print")))
    rooted = classes.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component"))
    return printed.join(rooted.join(least, "root").select("print", "component"), "print")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group, that with the least id; columns unchanged.

    Of repeated rows with that id one stays, and of a group without any id
    one per fingerprint.
    """

    groups = near_duplicate_groups(docs, id_column, text_column)
    keepers = groups.where(F.col("id").eqNullSafe(F.col("component"))).select("id", "print").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("doc"),
                       simhash(F.col(text_column)).alias("own_print"))
    kept = rows.join(keepers, F.col("doc").eqNullSafe(F.col("id")) & (F.col("own_print") == F.col("print")))
    first = kept.withColumn("n", F.row_number().over(Window.partitionBy("doc", "own_print").orderBy("doc")))
    return first.where("n = 1").select("row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(documents(spark, tables_dir))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))
