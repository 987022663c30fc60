"""Mixing sources to target weights, in built-in functions alone.

A source first contributes as many complete epochs as fit in its target. The rest is a weighted
sample without replacement: every document draws an exponential key, scaled by its quality, and
the smallest keys are taken until their sizes add up to what is left of the budget (Efraimidis and
Spirakis, "Weighted random sampling with a reservoir", 2006).

A source is never sorted in one task. Its keys are summed in narrow bands, the bands are
prefix-summed, and only the band in which the budget runs out is sorted key by key.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.columns import (
    pack_input_columns,
    null_to_empty,
    with_results,
    word_count,
)
from tallyhouse.llm.tables import broadcast_if_few
from tallyhouse.operators.joins import broadcast_if_small, lookup, get_bucket_count
from tallyhouse.operators.ranking import with_row_numbers
from tallyhouse.sources.scratch import compacted, stage, staging_scope

Weights = Mapping[str | None, float] | Sequence[float]

LEAST_QUALITY, MOST_QUALITY = 1e-9, 1e9

_RESULT_COLUMNS = ("size", "source_size", "target", "copies", "taken")
_RANDOM_BITS = 52
_DRAW_KEYS = ["source", "draw"]


def with_size_and_quality(docs: DataFrame, given: Column | None = None) -> DataFrame:
    """Set ``size``, the words of the whole text, and ``quality``; columns of those names go.

    The quality is the ``given`` score, or else a plain one that is low for stubs and non-prose.
    """
    if given is not None:
        return docs.withColumns({"size": word_count("text"), "quality": given})
    word_length = try_divide(length(null_to_empty("text")), col("size"))
    is_prose = when(word_length.between(3, 12), 1.0).otherwise(0.25)
    sized = docs.withColumn("size", word_count("text"))
    return sized.withColumn(
        "quality", is_prose * least(lit(1.0), (col("size") + 1) / 50)
    )


def compute_source_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Decide how often the mix takes each row of ``doc_id, source, size, quality``.

    The sources divide ``share`` of all sizes by weight. No target exceeds ``max_epochs`` times
    its source; the excess goes to the others. ``weights`` maps sources to weights, an unlisted one
    weighing nothing, or is a cycle that is dealt to the sources by code point, null last.

    Each row comes back with ``size``, ``source_size``, its source's ``target``, ``copies`` and
    ``taken`` (copies times size). A source misses its target by half a document at most, and the
    same seed gives the same mix on any cluster.

    Null is a source of its own. A null or negative size counts as 0, and a quality that is not
    positive puts the row last. Each of several repeated rows draws a key of its own.
    A document of any size is taken whole or not at all, and an empty table gives an empty one.
    Other columns stay, unless they are named like a result.
    """
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    draw = xxhash64(lit(seed), "doc_id", size).alias("draw")
    # Wrapped in a struct, the null source joins like any other.
    columns = (
        struct("source").alias("source"),
        size,
        col("quality").cast("double"),
        draw,
    )
    keyed = _with_sampling_key(
        docs.select(pack_input_columns(docs, _RESULT_COLUMNS), *columns)
    )

    with staging_scope():
        keys = stage(keyed.drop("row", "quality"))
        repeats = stage(
            keys.groupBy(*_DRAW_KEYS).count().where("count > 1").drop("count")
        )
        if not repeats.isEmpty():
            keyed = _with_sampling_key(_redraw_duplicates(keyed, repeats))
            keys = stage(keyed.drop("row", "quality"))
        bands = stage(keys.groupBy("source", "band").agg(F.sum("size").alias("size")))
        sources = bands.groupBy("source").agg(F.sum("size").alias("source_size"))
        budgets = stage(
            _compute_source_budgets(sources, _source_weight(weights), share, max_epochs)
        )
        plan = budgets.join(
            _compute_sampling_cutoffs(keys, bands, budgets), "source", "left"
        )
        plan = stage(compacted(plan), result=True)

    is_drawn = (col("band") < col("last_band")) | (
        (col("band") == col("last_band")) & (col("key") < col("cutoff"))
    )
    return (
        lookup(keyed, plan, ["source"], spread_by=["key"])
        .withColumn("copies", col("epochs") + when(is_drawn, 1).otherwise(0))
        .withColumn("taken", col("copies") * col("size"))
        .transform(with_results, *_RESULT_COLUMNS)
    )


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row ``copies`` times, with ``epoch`` set to the copy's number from 0."""
    epochs = sequence(lit(0), col("copies") - 1)
    return mixed.where("copies > 0").withColumn("epoch", explode(epochs))


def _with_sampling_key(drawn: DataFrame) -> DataFrame:
    # Whatever the qualities, a band holds under 1 / piece_count of a source's rows.
    band = floor(log("key") * get_bucket_count(drawn))
    key = _exponential_key(col("draw"), col("quality"))
    return drawn.withColumn("key", key).withColumn("band", band)


def _redraw_duplicates(drawn: DataFrame, repeats: DataFrame) -> DataFrame:
    """Number the copies of each repeated row, in ranges, and let all but the first draw again."""
    arrived = stage(
        drawn.withColumn("arrival", monotonically_increasing_id()), result=True
    )
    narrow = arrived.select(*_DRAW_KEYS, "arrival")
    copies = stage(
        lookup(narrow, repeats, _DRAW_KEYS, spread_by=["arrival"], how="inner")
    )
    later = with_row_numbers(copies, "arrival", "copy", group_by=_DRAW_KEYS).where(
        "copy > 1"
    )
    later = later.select("arrival", xxhash64("draw", "copy").alias("own_draw"))
    later = broadcast_if_few(stage(compacted(later), result=True))
    joined = arrived.join(later, "arrival", "left")
    return joined.withColumn("draw", coalesce("own_draw", "draw")).select(drawn.columns)


def _exponential_key(draw: Column, quality: Column) -> Column:
    uniform = (shiftrightunsigned(draw, 64 - _RANDOM_BITS) + 0.5) / 2.0**_RANDOM_BITS
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(LEAST_QUALITY))
    return -log(uniform) / least(weight, lit(MOST_QUALITY))


def _source_weight(weights: Weights) -> Column:
    name = col("source.source")
    if not isinstance(weights, Mapping):
        place = row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
        return lit([float(weight) for weight in weights])[place % len(weights)]
    listed = [
        when(name.eqNullSafe(each), float(weight)) for each, weight in weights.items()
    ]
    return coalesce(*listed, lit(0.0))


def _compute_source_budgets(
    sources: DataFrame, weight: Column, share: float, max_epochs: float
) -> DataFrame:
    """Each source's ``target``, as complete ``epochs`` and a ``remainder``.

    Sources fill up in the order of their limit per weight. Supposing that those before a source
    are full gives a level per weight for the rest, and the greatest such level is the true one.
    The windows here see one row per source.
    """
    by_fill = Window.orderBy(try_divide("limit", "weight"), "source")
    full = F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(Window.partitionBy()) - zeroifnull(
        F.sum("weight").over(by_fill.rowsBetween(Window.unboundedPreceding, -1))
    )
    total = F.sum("source_size").over(Window.partitionBy()) * float(share)
    limit = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(
        0.0
    )
    level = F.max("level").over(Window.partitionBy())
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    return (
        sources.withColumn("weight", greatest(weight, lit(0.0)))
        .withColumn("limit", limit)
        .withColumn("level", try_divide(total - zeroifnull(full), open_weight))
        .withColumn("target", least("limit", level * col("weight")))
        .select("source", "source_size", "target", epochs.alias("epochs"))
        .withColumn("remainder", expr("target - epochs * source_size"))
    )


def _compute_sampling_cutoffs(
    keys: DataFrame, bands: DataFrame, budgets: DataFrame
) -> DataFrame:
    """Per source, the band where its remainder runs out and the first key there that is refused."""

    def reached(order: str) -> Column:
        return F.sum("size").over(Window.partitionBy("source").orderBy(order))

    last_bands = (
        bands.withColumn("opening", reached("band") - col("size"))
        .join(budgets, "source")
        .where("remainder > opening AND remainder <= opening + size")
        .select("source", "band", expr("remainder - opening").alias("left"))
    )
    is_refused = col("reached") - col("size") / 2 > col("left")
    return (
        keys.join(broadcast_if_small(stage(compacted(last_bands))), ["source", "band"])
        .groupBy("source", "band", "left", "key")
        .agg(F.sum("size").alias("size"))
        .withColumn("reached", reached("key"))
        .groupBy("source", col("band").alias("last_band"))
        .agg(F.min(when(is_refused, col("key")).otherwise(math.inf)).alias("cutoff"))
    )
