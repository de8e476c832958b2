"""Mix sources to target weights using full epochs plus a weighted sample of one more epoch.

Sampling uses the Efraimidis-Spirakis algorithm: each document gets an exponentially distributed key
with its quality as the rate, and documents are selected in key order until the source's budget is
reached. Keys are derived from hashes, so the sample is deterministic across runs and task retries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from pagepulse.functions.frames import require_columns
from pagepulse.llm.documents import DOC_KEY, with_doc_key, word_count
from pagepulse.llm.quality import SYMBOL_PATTERN
from pagepulse.llm.skew import get_shuffle_partitions, with_prefix_sum
from pagepulse.operators.joins import join_lookup
from pagepulse.runtime import materialize, scratch_tables

_MIN_QUALITY = 1e-9
_MAX_QUALITY = 1e9
_RANKED_PREFIX = 3


def prose_quality(document: Column) -> Column:
    """Return a sampling weight that is 1 for plain prose and halves for every 5% of symbols."""
    text = document["text"]
    symbol_ratio = try_divide(regexp_count(text, lit(SYMBOL_PATTERN)), length(text))
    return F.pow(lit(0.5), 20 * symbol_ratio)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    quality: Callable[[Column], Column] = prose_quality,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document needed to meet each source's target word count.

    Each source contributes as many full epochs as fit within its target. A document is then sampled
    if its midpoint falls within the remaining budget, so a source deviates from its target by at
    most half a document.

    A null source is treated as a regular source, and null or empty text has size 0. Null, negative
    or NaN quality is clamped to near zero. Duplicate rows all count and are sampled together; ties
    on the sampling key are broken by id. Extra columns and empty inputs follow package conventions.

    Args:
        docs: Input documents with a ``source`` column.
        weights: Rows of ``source`` and ``weight``. Sources without a positive weight are excluded.
        share: Output size as a multiple of the total corpus size.
        max_epochs: Upper bound on each target, as a multiple of the source's size.
        quality: Function that maps a document struct to its sampling weight.
        seed: Seed for the sampling keys.

    Returns:
        ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, the number of
        ``copies`` selected, and ``document``.
    """
    documents = with_doc_key(
        require_columns(docs, "source", what="documents"), source=col("source")
    )
    rate = nanvl(quality(col("document")).cast("double"), lit(0.0))
    rate = least(greatest(rate, lit(_MIN_QUALITY)), lit(_MAX_QUALITY))
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *DOC_KEY), 12) + 0.5) / 2**52
    sampling_keys = documents.select(
        *DOC_KEY,
        "source",
        word_count(col("text")).alias("size"),
        (-log(uniform) / rate).alias("draw"),
    )
    with scratch_tables(docs.sparkSession) as store:
        doc_sizes = store(
            sampling_keys.groupBy(*DOC_KEY, "source", "size").agg(
                F.min("draw").alias("draw"), F.sum("size").alias("words")
            )
        )
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("words").alias("source_size")
        )
        weighted_sources = store(
            join_lookup(source_sizes, _weight_per_source(weights), ["source"], "left")
        )
        targets = with_source_targets(weighted_sources, share, max_epochs)

        # For any rates, a bucket of width 1/n in log space holds under 1/n of a source's keys.
        bucket = floor(log("draw") * get_shuffle_partitions(docs))
        cumulative_sizes = with_prefix_sum(
            doc_sizes, ["source"], bucket, ["draw", *DOC_KEY], col("words")
        )
        target = col("target")
        source_size = col("source_size")
        epochs = coalesce(floor(try_divide(target, source_size)), lit(0))
        is_sampled = col("before") + col("words") / 2 < target - epochs * source_size
        copy_counts = materialize(
            join_lookup(cumulative_sizes, targets, ["source"]).select(
                *DOC_KEY,
                "size",
                source_size,
                target,
                (epochs + is_sampled.cast("int")).alias("copies"),
            )
        )
    return documents.join(copy_counts, DOC_KEY).select(
        "doc_id", "source", "size", "source_size", "target", "copies", "document"
    )


def expand_sampled_documents(mix: DataFrame) -> DataFrame:
    """Expand the output of ``mix_sources`` into its input rows, each repeated ``copies`` times."""
    copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return mix.select("document", copies).select("document.*")


def with_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column to rows of ``source``, ``source_size`` and ``weight``.

    The budget is allocated in proportion to weight. Any excess over a source's cap is redistributed
    to the other sources until none exceeds its cap. Each iteration collects only two sums.
    """
    weight = greatest("weight", lit(0.0))
    max_words = col("source_size") * float(max_epochs)
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", least(max_words, weight * words_per_weight)
            )
        words_per_weight = (budget - capped_words) / uncapped_weight


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    source = col("source")
    bucket = struct(source.isNull(), substring(source, 1, _RANKED_PREFIX))
    ranked = with_prefix_sum(
        docs.select(source).distinct(), [], bucket, ["source"], lit(1)
    )
    return ranked.select(
        source, lit(list(weights))[col("before") % len(weights)].alias("weight")
    )


def _weight_per_source(weights: DataFrame) -> DataFrame:
    weight = nanvl(col("weight").cast("double"), lit(0.0))
    return weights.groupBy("source").agg(F.sum(weight).alias("weight"))
