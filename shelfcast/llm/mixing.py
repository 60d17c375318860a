"""Mix sources according to target weights, with a cap on the number of epochs per source.

Uses only built-in DataFrame functions. Each source's documents are grouped into buckets (the
``parcel`` column) by the order of magnitude of their size and a seeded hash. The sampling plan is
computed from bucket totals, whose number per source is bounded regardless of the source's size, so
each document only needs to look up its bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    asc_nulls_last,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.frames import WORD_PATTERN, store, text_or_empty
from shelfcast.operators.distribution import broadcast_if_small
from shelfcast.operators.ordering import add_running_totals

# Sizes span at most 64 powers of two, so a source has at most 4,096 buckets.
_N_DRAWS = 64
_MAX_BROADCAST_SOURCES = 2_000


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = store(docs.select("source").distinct())
    ranked_sources = add_running_totals(
        sources, [asc_nulls_last("source")], {"place": lit(1)}
    )
    weights = lit([float(weight) for weight in weight_cycle])
    weight_index = ((col("place") - 1) % len(weight_cycle)).cast("int")
    return ranked_sources.select("source", get(weights, weight_index).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    max_epochs: int = 3,
    budget_share: float = 1.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each document to include so that sources match their ``weight``.

    The total budget is ``budget_share`` times the corpus size, measured by ``size`` (word count by
    default). A source's target is capped at ``max_epochs`` times its size, and the excess is
    redistributed to the other sources by weight. Every document is included once per full epoch.
    The fractional epoch is a sample of whole documents, stratified by size and seeded by ``seed``.

    Adds ``size``, ``source_size``, ``target`` (per source), ``copies`` and ``taken`` (size times
    copies). The result does not depend on row order or partitioning.

    A null source is treated like any other. Sources without a positive weight get zero copies, and
    multiple weights for a source are summed. A null size counts as 0, and documents of size 0 get
    zero copies. Rows with the same source, ``doc_id`` and size are all counted and get the same
    number of copies.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError("max_epochs must be at least 1 and budget_share not negative")
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    salt = pmod(xxhash64(lit(seed), "doc_id", "size"), lit(_N_DRAWS))
    bucket = (length(F.bin("size")) * _N_DRAWS + salt).cast("int").alias("parcel")
    sized_docs = docs.withColumn("size", size)
    sized_docs = sized_docs.select(
        struct("*").alias("row"), _source_key(), "size", bucket
    )
    bucket_totals = store(
        sized_docs.groupBy("key", "parcel").agg(F.sum("size").alias("amount"))
    )
    targets = _allocate_source_targets(bucket_totals, weights, max_epochs, budget_share)
    plan = store(_sample_fractional_epochs(bucket_totals, targets, seed))
    plan = broadcast_if_small(plan, _MAX_BROADCAST_SOURCES)

    is_sampled = array_contains("drawn", col("parcel"))
    copies = when(
        col("size") > 0, col("epochs") + when(is_sampled, 1).otherwise(0)
    ).otherwise(0)
    row = (
        col("row")
        .withField("source_size", col("source_size"))
        .withField("target", col("target"))
        .withField("copies", copies.cast("int"))
        .withField("taken", copies * col("size"))
    )
    return sized_docs.join(plan, "key").select(row.alias("row")).select("row.*")


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each ``mix_sources`` output row ``copies`` times.

    Adds ``epoch``, the zero-based index of each copy of a document.
    """
    epochs = sequence(lit(0), col("copies") - 1)
    return mixed_docs.withColumn("epoch", explode(when(col("copies") > 0, epochs)))


def _source_key() -> Column:
    """Build a null-safe join key by wrapping the source in a struct, where null fields compare equal."""
    return struct("source").alias("key")


def _allocate_source_targets(
    bucket_totals: DataFrame, weights: DataFrame, max_epochs: int, budget_share: float
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets min(cap, weight * level).

    As the common level rises, sources reach their caps in order of cap / weight. Each source gives
    a candidate level, at which all earlier sources are capped and the rest share the remaining
    budget. Capping a source raises the level only if it exceeded its cap, so the highest candidate
    is the level that iterative capping and redistribution would converge to.
    """
    weight = col("weight")
    cap = col("source_size") * max_epochs
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    sources = store(
        bucket_totals.groupBy("key")
        .agg(F.sum("amount").alias("source_size"))
        .join(
            valid_weights.groupBy(_source_key()).agg(F.sum(weight).alias("weight")),
            "key",
            "left",
        )
        .withColumn("weight", zeroifnull(weight).cast("double"))
    )
    totals = sources.agg(F.sum("source_size"), F.sum(when(weight > 0, cap)))
    corpus_size, total_cap = totals.first()
    uncapped_totals = add_running_totals(
        sources.filter(weight > 0),
        [(cap / weight).desc(), "key"],
        {"free_weight": weight, "free_caps": cap},
    )
    remaining_budget = budget_share * (corpus_size or 0) - (
        (total_cap or 0) - col("free_caps")
    )
    level = (
        uncapped_totals.agg(F.max(remaining_budget / col("free_weight"))).first()[0]
        or 0.0
    )

    target = least(cap.cast("double"), weight * level)
    epochs = zeroifnull(floor(try_divide(target, "source_size")))
    return sources.select(
        "key",
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * col("source_size")).alias("gap"),
    )


def _sample_fractional_epochs(
    bucket_totals: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Add ``drawn``, the buckets sampled to fill the ``gap`` between the full epochs and each target.

    Uses systematic sampling from the longest documents to the shortest, so short documents correct
    the error left by long ones. If selecting a bucket would overshoot the target, or skipping it
    would make the target unreachable, the option with the smaller error is chosen.
    """
    fraction = try_divide("gap", "source_size")
    random_offset = pmod(xxhash64(lit(seed), "key"), lit(1000)) / 1000

    def build_state(needed: Column, remaining: Column, sampled: Column) -> Column:
        return struct(
            needed.alias("need"), remaining.alias("rest"), sampled.alias("drawn")
        )

    def sample_bucket(acc: Column, bucket: Column) -> Column:
        needed = acc["need"]
        bucket_size = bucket["amount"]
        remaining = acc["rest"] - bucket_size
        excess = bucket_size - needed
        shortfall = needed - remaining
        hits_sample_point = needed - bucket_size * random_offset >= fraction * remaining
        is_selected = when(
            (excess > 0) | (shortfall > 0), excess < shortfall
        ).otherwise(hits_sample_point)
        selected_state = build_state(
            needed - bucket_size,
            remaining,
            array_append(acc["drawn"], bucket["parcel"]),
        )
        return when(is_selected, selected_state).otherwise(
            build_state(needed, remaining, acc["drawn"])
        )

    sorted_buckets = sort_array(collect_list(struct("parcel", "amount")), asc=False)
    initial_state = build_state(
        col("gap"), col("source_size"), array().cast("array<int>")
    )
    return (
        targets.join(
            bucket_totals.groupBy("key").agg(sorted_buckets.alias("parcels")), "key"
        )
        .withColumn(
            "drawn", aggregate("parcels", initial_state, sample_bucket)["drawn"]
        )
        .drop("parcels", "gap")
    )
