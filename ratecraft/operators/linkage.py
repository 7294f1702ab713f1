"""Links records that agree in all but a few columns, without comparing all pairs.

With the columns in p parts, two rows that differ in at most two columns agree in some p - 2 whole parts. So each
row is filed once under every choice of p - 2 parts. Where only two rows are filed together, they are compared.
Rows in larger files go on to a finer division, at last to parts of one column each. There, all rows of a file are
linked, and each to the smallest of them: a group of a million costs a million links, not all pairs.

The first division is coarse: it moves six short keys for each row and leaves few rows for what comes after.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.components import components
from ratecraft.session import materialize

COARSE, FINER = 4, 8  # parts of the first two divisions
SEEDS = (1, 2)  # two 64-bit hashes tell the columns of a filing apart


def column_hash(df: DataFrame, column: str, seed: int) -> Column:
    """A hash of a column's value and place; NULL has its own, NaN and zero have one each."""
    value = F.col(column)
    if dict(df.dtypes)[column] in ("double", "float"):
        value = F.when(F.isnan(value), F.lit(float("nan"))).otherwise(value + F.lit(0.0))
    return F.xxhash64(F.lit(seed), F.lit(column), value.isNull(), value)


def together(hashes: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseXOR(b), hashes)


def by_detail(df: DataFrame, row: str, columns: Sequence[str]) -> DataFrame:
    """``row`` and the columns, named by place; those with many different values come first."""
    counts = df.agg(*[F.approx_count_distinct(c).alias(c) for c in columns]).first()
    ordered = sorted(columns, key=lambda c: (-counts[c], c))
    return df.select(F.col(row).alias("row"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(ordered)])


def shared_files(filed: DataFrame) -> DataFrame:
    """Each ``row`` that is filed with others: the smallest (``a``) and largest (``b``) of its file, and how many it held.

    ``filed`` has ``row`` and the columns that name a file. It is dealt out once, for the counts and for the rows
    that they belong to; storing the result keeps later filters from telling the two apart.
    """
    names = filed.columns[1:]
    filed = filed.repartition(*names)
    files = filed.groupBy(*names).agg(F.min("row").alias("a"), F.max("row").alias("b"), F.count(F.lit(1)).alias("held"))
    return materialize(filed.join(files.where("a < b"), names).select("row", "a", "b", "held"), "rows-filed-together")


def compare_pairs(rows: DataFrame, parts: int) -> tuple[DataFrame, DataFrame]:
    """Links (``a``, ``b``) of rows that are filed two by two, and the rows that are filed with more.

    Every link of ``rows`` is among the first or joins two of the second.
    """
    columns = rows.columns[1:]
    parts = min(parts, len(columns))
    hashes = [together([column_hash(rows, c, SEEDS[0]) for c in columns[i::parts]]).alias(f"part{i}") for i in range(parts)]
    keys = [together([F.col(f"part{i}") for i in kept]) for kept in combinations(range(parts), parts - 2)]
    filed = rows.select("row", *hashes).select("row", F.explode(F.array(*keys)).alias("key"))
    shared = shared_files(filed)
    members = materialize(shared.groupBy("row").agg(F.max(F.col("held") > 2).alias("crowded")), "linkage-members")
    candidates = materialize(rows.join(members, "row"), "linkage-candidates")
    pairs = shared.where("held = 2 and row = a").select("a", "b").distinct()
    left, right = (candidates.select(F.col("row").alias(end), F.struct(*columns).alias(f"of_{end}")) for end in ("a", "b"))
    differing = reduce(add, [F.when(F.col(f"of_a.{c}").eqNullSafe(F.col(f"of_b.{c}")), 0).otherwise(1) for c in columns])
    links = pairs.join(left, "a").join(right, "b").where(differing <= 2).select("a", "b")
    return links, candidates.where("crowded").drop("crowded")


def set_copies_aside(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links of the rows that agree in all columns to the first of them, and the rows without those copies."""
    whole = [together([column_hash(rows, c, s) for c in rows.columns[1:]]).alias(f"all{s}") for s in SEEDS]
    hashed = rows.select("row", *whole)
    first = materialize(hashed.groupBy("all1", "all2").agg(F.min("row").alias("a")), "first-of-copies")
    copies = hashed.join(first, ["all1", "all2"]).where("a < row").select("a", F.col("row").alias("b"))
    return copies, rows.join(first.select(F.col("a").alias("row")), "row", "left_semi")


def link_files(rows: DataFrame) -> DataFrame:
    """Links each row to the smallest that agrees with it in a choice of all columns but two."""
    columns = rows.columns[1:]
    hashed = rows.select("row", *[F.array(*[column_hash(rows, c, s) for c in columns]).alias(f"h{s}") for s in SEEDS])
    whole = [together([F.get(f"h{s}", F.lit(i)) for i in range(len(columns))]).alias(f"all{s}") for s in SEEDS]
    left_out = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in combinations(range(len(columns)), 2)])
    keys = [together([F.col(f"all{s}"), F.get(f"h{s}", F.col("i")), F.get(f"h{s}", F.col("j"))]).alias(f"k{s}") for s in SEEDS]
    filed = hashed.select("*", *whole).select("*", F.inline(left_out)).select("row", *keys)
    return shared_files(filed).where("a < row").select("a", F.col("row").alias("b")).distinct()


def near_copies(df: DataFrame, row: str, columns: Sequence[str]) -> DataFrame:
    """For each row with a link its ``component``: the smallest ``row`` in its chain of links.

    ``df`` is a stored table with a unique long in ``row``. Rows are linked if they differ in at most two of the
    ``columns`` (three or more). NULL equals NULL and differs from every value.
    """
    pairs, crowded = compare_pairs(by_detail(df, row, columns), COARSE)
    copies, single = set_copies_aside(crowded)
    more_pairs, left = compare_pairs(single, FINER)
    links = pairs.union(copies).union(more_pairs).union(link_files(left))
    return components(links).withColumnRenamed("node", "row")
