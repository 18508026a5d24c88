"""Mixing sources to target weights by temperature.

A source's weight is its token share raised to an exponent between 0 (all sources alike) and 1
(shares as they are). The exponent is bisected to reach a target entropy or a repetition limit. The
weights are then realised exactly: each source is read in whole passes plus one part of a pass, and
every pass is a permutation of blocks that ends where the source's token budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.tables import materialize

BLOCK_TOKENS = 1_000_000
MAX_REPETITION = 2.0


def _source_key() -> Column:
    """A name per source in which NULL is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("none"))


def _tokens() -> Column:
    return F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"\S+")), F.lit(0)).cast("long")


def temperature(sources: DataFrame, max_repetition: float | None, target_entropy: float | None, sections: int = 16) -> float:
    """The exponent for ``sources`` (``source_key``, ``tokens``), found by repeated sectioning.

    With a repetition limit, it is the flattest mix in which no source is read more than
    ``max_repetition`` times as often as the least read one; with a target entropy (a part of the
    largest one possible, 0 to 1), the mix closest to the shares that reaches it. The sources stay
    distributed: each step evaluates a few exponents in one aggregation.
    """
    if (max_repetition is None) == (target_entropy is None):
        raise ValueError("give either max_repetition or target_entropy")
    total = sources.agg(F.sum("tokens")).first()[0]
    low, high = 0.0, 1.0
    if not total:
        return high
    shares = sources.where("tokens > 0").select((F.col("tokens") / total).alias("p"))
    for _ in range(5):
        grid = [low + (high - low) * i / sections for i in range(sections + 1)]
        power = F.pow("p", F.col("exponent"))
        rows = (
            shares.select("p", F.explode(F.array(*[F.lit(x) for x in grid])).alias("exponent"))
            .groupBy("exponent")
            .agg(
                (F.max(power / F.col("p")) / F.min(power / F.col("p"))).alias("repetition"),
                F.sum(power).alias("z"),
                F.sum(power * F.ln("p")).alias("weighted"),
                F.count("*").alias("n"),
            )
            .withColumn("entropy", F.ln("z") - F.col("exponent") * F.col("weighted") / F.col("z"))
            .withColumn("part", F.when(F.col("n") > 1, F.col("entropy") / F.ln("n")).otherwise(1.0))
            .orderBy("exponent")
            .collect()
        )
        if max_repetition is not None:
            fits = [r.exponent for r in rows if r.repetition <= max_repetition]
            high = min(fits, default=high)
            low = max([x for x in grid if x < high], default=high)
        else:
            fits = [r.exponent for r in rows if r.part >= target_entropy]
            low = max(fits, default=low)
            high = min([x for x in grid if x > low], default=low)
    return high if max_repetition is not None else low


def mixing_plan(
    counted: DataFrame, max_repetition: float | None, target_entropy: float | None, budget: int | None, block_tokens: int
) -> DataFrame:
    """Per source: ``weight``, ``passes`` over its documents, blocks per pass, and where the last part ends."""
    sources = materialize(counted.groupBy("source_key").agg(F.sum("tokens").alias("tokens")))
    exponent = temperature(sources, max_repetition, target_entropy)
    power = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent))).otherwise(0.0)
    scale, needed = sources.select(power.alias("w"), "tokens").agg(
        F.sum("w"), F.max(F.when(F.col("w") > 0, F.col("tokens") / F.col("w")))
    ).first()
    spend = budget / scale if budget is not None and scale else needed or 0.0
    planned = materialize(
        sources.select(
            "source_key",
            F.coalesce(power / F.lit(scale or None), F.lit(0.0)).alias("weight"),
            F.when(F.col("tokens") > 0, F.round(power * spend / F.col("tokens"), 9)).otherwise(1.0).alias("passes"),
            F.greatest(F.ceil(F.col("tokens") / block_tokens), F.lit(1)).cast("long").alias("blocks"),
            "tokens",
        )
    )
    # the last, partial pass: whole blocks up to the budget, then documents of one more block
    part = F.col("tokens") * (F.col("passes") - F.floor("passes"))
    last = counted.join(planned.where("passes > floor(passes)").withColumn("part", part).drop("tokens"), "source_key").select(
        "source_key", "part", "tokens", _block(F.floor("passes")).alias("block"), _order(F.floor("passes")).alias("order")
    )
    upto = Window.partitionBy("source_key").orderBy("block")
    ends = (
        last.groupBy("source_key", "part", "block")
        .agg(F.sum("tokens").alias("size"))
        .withColumn("before", F.sum("size").over(upto) - F.col("size"))
        .where("before <= part and part < before + size")
        .select("source_key", F.col("block").alias("end_block"), "before")
    )
    inside = Window.partitionBy("source_key").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        last.join(ends, "source_key")
        .where("block = end_block")
        .withColumn("after", F.col("before") + F.sum("tokens").over(inside))
        .groupBy("source_key", "end_block")
        .agg(F.max(F.when(F.col("after") <= F.col("part"), F.col("order"))).alias("end_order"))
    )
    return materialize(planned.drop("tokens").join(cut, "source_key", "left"))


def _block(turn: Column) -> Column:
    return F.pmod(F.xxhash64("row_key", turn.cast("int"), F.lit("block")), F.col("blocks"))


def _order(turn: Column) -> Column:
    return F.xxhash64("row_key", turn.cast("int"), F.lit("order"))


def mix_sources(
    docs: DataFrame,
    max_repetition: float | None = MAX_REPETITION,
    target_entropy: float | None = None,
    budget: int | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """``docs`` in the mix: one row per use of a document, with all its columns and four more.

    ``mix_weight`` is the source's target share of tokens, ``mix_pass`` counts the passes over the
    source, ``mix_block`` is the block within the pass and ``mix_position`` (0 to 1) orders the whole
    mix: sorted by it, any stretch holds the sources in their target weights. Tokens are runs
    without white space. ``budget`` is the number of tokens to emit; by default it is the smallest
    one for which every document is used at least once.

    NULL is a source of its own. Documents without words cost no budget. Rows that repeat id and
    text are scheduled alike. A column of ``docs`` that has one of the four names is replaced.
    """
    added = ["mix_weight", "mix_pass", "mix_block", "mix_position"]
    key = F.xxhash64("doc_id", "text")
    counted = materialize(docs.select(_source_key().alias("source_key"), key.alias("row_key"), _tokens().alias("tokens")))
    plan = mixing_plan(counted, max_repetition, target_entropy, budget, block_tokens)

    columns = [c for c in docs.columns if c not in added]
    turn, end = F.col("turn"), F.floor("passes")
    whole = turn < end
    within = (_block(turn) < F.col("end_block")) | (
        (_block(turn) == F.col("end_block")) & (_order(turn) <= F.col("end_order"))
    )
    place = _block(turn) + 0.5 + _order(turn) / 2.0**64
    return (
        docs.select(F.struct(*columns).alias("doc"), _source_key().alias("source_key"), key.alias("row_key"))
        .join(plan, "source_key")
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int"))))
        .where(whole | ((turn == end) & F.coalesce(within, F.lit(False))))
        .select(
            "doc.*",
            F.col("weight").alias("mix_weight"),
            turn.alias("mix_pass"),
            _block(turn).alias("mix_block"),
            F.least((turn + place / F.col("blocks")) / F.col("passes"), F.lit(1.0)).alias("mix_position"),
        )
    )
