"""Document fingerprints by winnowing, built from Spark's own functions alone.

Each run of GRAM words gets a hash; of every WINDOW neighbouring hashes the smallest is kept, the
rightmost on ties, with its place. Texts that share GRAM + WINDOW - 1 consecutive words therefore
share at least one kept hash, and the places tell where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3
WINDOW = 4
PLACES = (1 << 31) - 1


def add_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """The rows with an array column ``into`` of kept hashes and their places, in order of place.

    Words lie between white space. A text of fewer than GRAM words has one run of all its words, and
    one without words (NULL too) has an empty fingerprint. Equal texts have equal fingerprints. A
    column named ``into`` is replaced. Each entry holds 32 bits of hash and the word number.
    """
    # every step is a column of its own: the functions below look into it many times
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "[ \\t-\\r]+"), lambda word: word != "")
    runs = F.greatest(F.size("_hashes") - (GRAM - 1), F.least(F.size("_hashes"), F.lit(1)))

    def gram(first: Column, place: Column) -> Column:
        run = F.xxhash64(first, *[F.get("_hashes", place + i) for i in range(1, GRAM)])
        # the hash above the place counted down: the smallest is the rightmost of the smallest hashes
        return F.shiftrightunsigned(run, 32) * F.lit(PLACES + 1) + (F.lit(PLACES) - place)

    def smallest(place: Column) -> Column:
        return F.least(*[F.get("_grams", place + i) for i in range(WINDOW)])

    windows = F.sequence(F.lit(0), F.greatest(F.size("_grams") - WINDOW, F.lit(0)))
    kept = F.filter(F.array_distinct(F.transform(windows, smallest)), lambda x: x.isNotNull())
    return (
        docs.withColumn("_hashes", F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn("_grams", F.transform(F.slice("_hashes", F.lit(1), runs), gram))
        .withColumn("_kept", kept)
        .withColumn(
            into,
            F.transform(
                "_kept",
                lambda x: F.struct(
                    F.shiftright(x, 31).alias("hash"), (F.lit(PLACES) - x.bitwiseAND(F.lit(PLACES))).cast("int").alias("place")
                ),
            ),
        )
        .drop("_hashes", "_grams", "_kept")
    )


def as_text(fingerprint: str) -> Column:
    """A fingerprint as text: hash@place of each entry, the hash in hexadecimal."""
    entry = F.transform(fingerprint, lambda x: F.concat(F.hex(x["hash"]), F.lit("@"), x["place"].cast("string")))
    return F.array_join(entry, " ")


def likeness(one: str, other: str) -> Column:
    """The share of the distinct hashes of two fingerprints that both hold; two empty ones are alike."""
    both = F.size(F.array_intersect(F.col(one)["hash"], F.col(other)["hash"]))
    either = F.size(F.array_union(F.col(one)["hash"], F.col(other)["hash"]))
    return F.when(either == 0, 1.0).otherwise(both / either)
