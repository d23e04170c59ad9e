"""Mix sources by temperature: raise their token shares to a power and renormalise.

An exponent of 1 keeps the natural shares, 0 gives every source the same. The
exponent is bisected to meet either a target entropy of the mixture or a limit
on how often a source may repeat. The weights are then realised exactly: every
source is read in whole passes, plus a last pass over the blocks of a fixed
permutation of its documents until its token budget is met.

All steps are DataFrame aggregates and joins on per-source rows. A null source
is a source of its own, null texts have no tokens, and an empty table gives an
empty mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgelytics.llm.packing import word_count
from edgelytics.session import fresh_state_path

#: Times that the smallest source may be read while the largest is read once.
MAX_REPEATS = 2.0
#: Documents in a block of the permutation, about.
BLOCK_ROWS = 1000

#: Exponents between which an entropy is searched.
_EXPONENTS = [0.0, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0]
_STEPS_AT_ONCE = 5
_ROUNDS = 5


def exponent_statistics(sizes: DataFrame, exponents: list[float]) -> dict[float, tuple[float, float]]:
    """Entropy and largest number of repeats of the mixture for several exponents, in one aggregate.

    Repeats are relative to the source that is read least.
    """
    total = sizes.agg(F.sum("tokens")).first()[0] or 1
    powers = sizes.where("tokens > 0").select((F.col("tokens") / total).alias("share"))
    powers = powers.withColumn("exponent", F.explode(F.array(*[F.lit(e) for e in exponents])))
    raised, passes = F.pow("share", "exponent"), F.pow("share", F.col("exponent") - 1)
    rows = powers.groupBy("exponent").agg(
        F.sum(raised).alias("sum"),
        F.sum(raised * F.log(raised)).alias("log_sum"),
        (F.max(passes) / F.min(passes)).alias("repeats"),
    )
    entropy = F.log("sum") - F.col("log_sum") / F.col("sum")
    return {r[0]: (r[1], r[2]) for r in rows.select("exponent", entropy, "repeats").collect()}


def mixing_exponent(
    sizes: DataFrame, target_entropy: float | None = None, max_repeats: float | None = MAX_REPEATS
) -> float:
    """The exponent that flattens the mixture as far as the target allows.

    It lies from 0 to 1, or above 1 for an entropy below that of the natural
    shares. An entropy that no exponent reaches is an error. Entropy and
    repeats both fall as the exponent grows. Each round takes five bisection
    steps at once by trying all 31 midpoints they could need.
    """
    low, high = 0.0, 1.0
    if target_entropy is not None:
        found = exponent_statistics(sizes, _EXPONENTS)
        if not found:
            return 1.0
        reached = [e for e in _EXPONENTS if found[e][0] <= target_entropy + 1e-12]
        if not reached or found[0.0][0] < target_entropy - 1e-9:
            least, most = found[_EXPONENTS[-1]][0], found[0.0][0]
            raise ValueError(f"these sources can be mixed to an entropy from {least:.4g} to {most:.4g}, not {target_entropy}")
        high = reached[0]
        low = max((e for e in _EXPONENTS if e < high), default=0.0)
    for _ in range(_ROUNDS):
        cells = 1 << _STEPS_AT_ONCE
        middles = [low + (high - low) * k / cells for k in range(1, cells)]
        found = exponent_statistics(sizes, middles)
        if not found:
            return 1.0
        for _ in range(_STEPS_AT_ONCE):
            middle = min(middles, key=lambda e: abs(e - (low + high) / 2))
            entropy, repeats = found[middle]
            too_flat = entropy > target_entropy if target_entropy is not None else repeats > max_repeats
            low, high = (middle, high) if too_flat else (low, middle)
    return high


def order_key(*columns: str) -> Column:
    """A document's place from 0 to 2^40 in the fixed permutation of its source."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40))


def source_plan(keyed: DataFrame, exponent: float, budget: float | None = None) -> DataFrame:
    """Per source: ``whole`` passes, and the last ``place`` of the permutation that the partial pass reaches.

    ``keyed`` has ``source``, ``place`` and ``n_tokens``. Without a budget the
    source that is read least is read once in full. Block totals locate the
    block where the budget ends; only that block is then ordered by document.
    """
    sizes = keyed.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs"))
    raised = F.pow(F.col("tokens"), F.lit(exponent))
    norm, once = sizes.where("tokens > 0").agg(F.sum(raised), F.max(F.col("tokens") / raised)).first()
    scale = once if budget is None else budget / (norm or 1)
    passes = F.when(F.col("tokens") > 0, raised * F.lit(scale) / F.col("tokens")).otherwise(1.0)
    plan = sizes.select(
        "source",
        F.floor(passes + 1e-9).cast("int").alias("whole"),
        (F.greatest(passes - F.floor(passes + 1e-9), F.lit(0.0)) * F.col("tokens")).alias("rest"),
        F.ceil(F.col("docs") / BLOCK_ROWS).alias("blocks"),
    )
    same = F.col("d.source").eqNullSafe(F.col("p.source"))
    block = F.floor(F.col("place") * F.col("blocks") / F.lit(float(1 << 40)))
    placed = keyed.alias("d").join(plan.alias("p"), same).select("p.*", "place", "n_tokens", block.alias("block"))
    blocks = placed.groupBy("source", "rest", "block").agg(F.sum("n_tokens").alias("n"))
    upto = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        blocks.withColumn("before", F.coalesce(F.sum("n").over(upto), F.lit(0)))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("n") >= F.col("rest")))
        .select(F.col("source").alias("s"), F.col("block").alias("b"), "before")
    )
    last = placed.join(ends, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    within = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    reached = last.withColumn("sum", F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    cut = reached.where("sum < rest").groupBy(F.col("source").alias("s")).agg(F.max("place").alias("last_place"))
    return plan.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "whole", F.coalesce("last_place", F.lit(-1)).alias("last_place"), "blocks"
    )


def mix_sources(
    documents: DataFrame,
    target_entropy: float | None = None,
    max_repeats: float | None = MAX_REPEATS,
    budget: float | None = None,
) -> DataFrame:
    """Repeat or cut each source to its weight.

    Returns the documents' columns plus ``epoch`` (which pass a row belongs to)
    and ``block`` (its place in that pass's own permutation: reading a pass
    block by block gives every source its share throughout). They replace
    columns of the same names.
    """
    spark = documents.sparkSession
    path = fresh_state_path(spark, "mixing")
    place = order_key("doc_id", "text")
    documents.select("source", place.alias("place"), word_count(F.col("text")).alias("n_tokens")).write.parquet(
        f"{path}/lengths"
    )
    keyed = spark.read.parquet(f"{path}/lengths")
    keyed.groupBy("source").agg(F.sum("n_tokens").alias("tokens")).write.parquet(f"{path}/sizes")
    exponent = mixing_exponent(spark.read.parquet(f"{path}/sizes"), target_entropy, max_repeats)
    # Written so that the join below knows how small it is.
    source_plan(keyed, exponent, budget).write.parquet(f"{path}/plan")
    plan = spark.read.parquet(f"{path}/plan").select(F.struct("*").alias("_plan"))
    documents = documents.drop("epoch", "block")
    copies = F.col("_plan.whole") + (place <= F.col("_plan.last_place")).cast("int")
    mixed = documents.join(plan, F.col("source").eqNullSafe(F.col("_plan.source"))).where(copies > 0)
    passes = mixed.withColumn("epoch", F.explode(F.sequence(F.lit(0), copies - 1)))
    block = F.pmod(F.xxhash64("doc_id", "epoch"), F.col("_plan.blocks")).alias("block")
    return passes.select(*documents.columns, "epoch", block)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of all sources of ``documents``: which documents are read in which pass and block."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(documents).select("doc_id", "source", "epoch", "block")
