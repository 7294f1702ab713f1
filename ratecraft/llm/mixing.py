"""Mixes sources to target weights by temperature.

A source with the share p of all tokens gets a weight in proportion to p**exponent: 1 keeps the
shares, 0 makes all sources equal. The exponent is narrowed down until the weights have a wanted
entropy or no source is repeated too often. Each source then fills its token budget with passes over
a random permutation of its documents; the last pass ends where the budget does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.session import materialize
from ratecraft.sources.tables import read_table

STEPS = 32  # exponents tried at once; each round narrows the range so many times
ROUNDS = 5
BUCKETS = 1024  # parts of a source's permutation whose tokens are summed before any row is ordered


def fit_exponent(totals: DataFrame, entropy: float | None = None, repeats: float | None = None) -> float:
    """The largest exponent from 0 to 1 whose weights reach the entropy (in bits) or keep to the repeats.

    ``totals`` has the tokens of each source in ``tokens``. Repeats are those of the most repeated
    source for each pass over the least repeated. When even equal weights miss the target, 0 is best.
    """
    low, high = 0.0, 1.0
    if totals.isEmpty():
        return 1.0
    total = totals.agg(F.sum("tokens")).first()[0]
    share = F.log(F.col("tokens") / F.lit(float(total)))
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        powers = totals.select(share.alias("share"), F.explode(F.array(*map(F.lit, tried))).alias("exponent"))
        weight = F.exp(F.col("share") * F.col("exponent"))
        sums = powers.groupBy("exponent").agg(
            F.sum(weight).alias("z"),
            F.sum(weight * F.col("share") * F.col("exponent")).alias("moment"),
            (F.max("share") - F.min("share")).alias("spread"),
        )
        if entropy is not None:
            good = F.log(F.col("z")) - F.col("moment") / F.col("z") >= F.lit(entropy) * F.log(F.lit(2.0)) - 1e-9
        else:
            good = (1 - F.col("exponent")) * F.col("spread") <= F.log(F.lit(float(repeats))) + 1e-9
        # more even weights have more entropy but repeat small sources more often
        found = sums.filter(good).agg(F.min("exponent"), F.max("exponent")).first()
        if entropy is not None:
            low = found[1] if found[1] is not None else low
            high = min([x for x in tried if x > low], default=low)
        else:
            high = found[0] if found[0] is not None else high
            low = max([x for x in tried if x < high], default=high)
    return low if entropy is not None else high


def mix_sources(
    docs: DataFrame,
    source: str,
    tokens: Column,
    identity: list[str],
    entropy: float | None = None,
    repeats: float | None = None,
    budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Documents repeated so that each source holds its target share of tokens.

    Give a target ``entropy`` in bits, or the most ``repeats`` of one source for each pass over another.
    Without a token ``budget`` the mix is the smallest that holds every document at least once.

    Adds the columns ``pass`` (0 for a document's first use), ``weight`` (of its source) and ``mix_order``:
    reading the rows in that order meets every source at its weight all along. Columns of these names
    are replaced. A NULL source is a source of its own. Documents without tokens are used once for each
    full pass. Rows equal in ``identity`` columns are taken or left together in a last, partial pass.
    """
    kept = [c for c in docs.columns if c not in ("pass", "weight", "mix_order")]
    place = F.xxhash64(F.lit(seed), *identity)
    bucket = F.shiftright(place, 54) + BUCKETS // 2
    narrow = docs.select(
        F.col(source).alias("source"), F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(0)).cast("long").alias("tokens"),
        place.alias("place"), bucket.alias("bucket"),
    )
    buckets = materialize(narrow.groupBy("source", "bucket").agg(F.sum("tokens").alias("tokens")), "mix-buckets")
    totals = buckets.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    filled = totals.filter("tokens > 0")
    exponent = fit_exponent(filled, entropy, repeats)
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    sums = filled.agg(F.sum(power), F.max(F.col("tokens") / power)).first()
    z, least = sums[0] or 1.0, sums[1] or 1.0
    budget = budget or least * z
    passes = F.when(F.col("tokens") > 0, F.lit(budget / z) * power / F.col("tokens")).otherwise(1.0)
    passes = F.when(F.abs(passes - F.round(passes)) < 1e-9, F.round(passes)).otherwise(passes)
    plan = totals.select(
        "source",
        F.when(F.col("tokens") > 0, power / z).otherwise(0.0).alias("weight"),
        passes.alias("passes"),
        ((passes - F.floor(passes)) * F.col("tokens")).alias("rest"),
    )
    upto = F.sum("tokens").over(Window.partitionBy("source").orderBy("bucket"))
    edges = (  # the bucket in which each source's last pass ends
        buckets.withColumn("before", upto - F.col("tokens"))
        .join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
        .select("of", F.col("bucket").alias("edge"), "before", "rest")
    )
    inside = F.sum("tokens").over(Window.partitionBy("of", "edge").orderBy("place"))  # equal places together
    cuts = (
        narrow.join(F.broadcast(edges), F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("edge")))
        .withColumn("upto", F.col("before") + inside)
        .groupBy("of", "edge")
        .agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))).alias("cut"))
        .select(F.col("of").alias("cut_of"), "edge", "cut")
    )
    plan = materialize(
        plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_of")), "left")
        .select(F.struct("source", "weight", "passes", "edge", "cut").alias("_mix")), "mix-plan",
    )
    mix = F.col("_mix")
    last = (F.floor(mix["passes"]) < mix["passes"]) & F.coalesce(
        (bucket < mix["edge"]) | ((bucket == mix["edge"]) & (place <= mix["cut"])), F.lit(False)
    )
    uses = F.floor(mix["passes"]) + last.cast("long")
    fraction = (place / F.lit(2.0**64)) + 0.5
    return (
        docs.select(*kept)
        .join(plan, F.col(source).eqNullSafe(mix["source"]))
        .withColumn("_uses", F.when(uses > 0, F.sequence(F.lit(0).cast("long"), uses - 1)))
        .withColumn("pass", F.explode("_uses"))
        .select(
            *kept, F.col("pass").cast("int").alias("pass"), mix["weight"].alias("weight"),
            ((F.col("pass") + fraction) / mix["passes"]).alias("mix_order"),
        )
    )


def word_count(text: str = "text") -> Column:
    """Words between white space, as a measure of tokens."""
    return F.when(F.trim(text) != "", F.size(F.split(F.trim(text), "\\s+"))).otherwise(0)


def source_mix(spark: SparkSession, folder: str, repeats: float = 2.0) -> DataFrame:
    """The documents' mix in which small sources are repeated up to twice as often as large ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count().cast("long").alias("n_tokens"))
    return mix_sources(docs, "source", F.col("n_tokens"), ["doc_id"], repeats=repeats)


def mix_corpus(spark: SparkSession, docs: DataFrame, folder: str, repeats: float = 2.0) -> DataFrame:
    """The documents, each at least once, small sources up to twice as often as large ones."""
    return mix_sources(docs, "source", word_count(), ["doc_id"], repeats=repeats).select(*docs.columns)
