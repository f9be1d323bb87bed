"""String similarity self-join for edit distance 2 or less, without an all-pairs comparison.

The shorter text of a pair is split into segments. Two edits affect at most two segments, so the longer text
shares the prefix before the first, the suffix after the second, and the middle between them, shifted by at most
one position. Texts are joined on a hash of those three parts, and only the resulting candidate pairs are compared.
There are no false negatives. This is the partition filter of Li, Deng, Wang and Feng (Pass-Join, VLDB 2012).

More segments mean more signatures per text but fewer false positives, such as those from a shared first name.
Each large block uses the segment count with the lowest estimated cost. The count does not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    floor,
    levenshtein,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    substr,
    when,
    xxhash64,
)

from trunkline.operators.skew import (
    skew_join,
    get_shuffle_partitions,
    hint_sort_merge_join,
)
from trunkline.storage.scratch import materialize

MAX_EDIT_DISTANCE = 2
SEGMENT_CHOICES = (3, 4, 5, 6, 8, 12, 16, 24, 32, 48, 64, 128, 256)
_MAX_SMALL_BLOCK_SIZE = 256
# Shuffling one more signature with its probes takes about as long as comparing this many pairs.
_SIGNATURE_COST = 6


def find_similar_pairs(df: DataFrame, block: str, text: str) -> DataFrame:
    """Find pairs of rows with the same blocking key whose texts have a Levenshtein distance of 2 or less.

    `df` must have no duplicates or nulls. Each pair is returned once, as the structs `left` and `right`
    with their `distance`.
    """
    with_segment_counts = skew_join(
        df, materialize(choose_segment_counts(df, block, text)), block, spread_by=text
    )
    num_segments = coalesce("segments", lit(SEGMENT_CHOICES[0])).alias("segments")
    packed = with_segment_counts.select(struct(*df.columns).alias("row"), num_segments)
    segment_pairs = _explode_segment_pairs(
        packed.repartition(get_shuffle_partitions(df.sparkSession), "row")
    )

    row = col("row")
    length_diff = col("growth")
    shift = col("shift")
    shorter = segment_pairs.select(row.alias("left"), _signature(row[block], row[text]))
    has_middle = col("second") > col("first") + 1
    longer = (
        segment_pairs.withColumn(
            "growth", explode(sequence(lit(0), lit(MAX_EDIT_DISTANCE)))
        )
        .withColumn(
            "shift",
            explode(sequence(when(has_middle, length_diff - 1).otherwise(1), lit(1))),
        )
        .select(
            row.alias("right"),
            "growth",
            _signature(row[block], row[text], length_diff, shift),
        )
    )
    left, right = col("left"), col("right")
    return (
        shorter.join(hint_sort_merge_join(longer), "signature")
        .filter((left[block] == right[block]) & ((length_diff > 0) | (left < right)))
        .select(
            left,
            right,
            levenshtein(left[text], right[text], MAX_EDIT_DISTANCE).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )


def choose_segment_counts(df: DataFrame, block: str, text: str) -> DataFrame:
    """Choose the lowest-cost number of `segments` for each large block by evaluating the options on a sample.

    For a block of n texts, the number of signature collisions in a sample of sqrt(n) approximates the number
    that one text would have in the whole block.
    """
    sample_interval = col("one_in")
    num_segments = col("segments")
    num_texts = col("count")
    large_blocks = (
        df.groupBy(block)
        .count()
        .filter(num_texts > _MAX_SMALL_BLOCK_SIZE)
        .select(block, sqrt(num_texts).alias("one_in"))
    )
    trials = (
        skew_join(df, large_blocks, block, spread_by=text, how="inner")
        .filter(xxhash64(*df.columns) % floor(sample_interval) == 0)
        .withColumn("segments", explode(lit(list(SEGMENT_CHOICES))))
        # Limit the total across all trials to a few signatures per text in the block.
        .filter(num_segments * num_segments <= 8 * sample_interval)
    )
    cost = F.sum(num_texts * (_SIGNATURE_COST + (num_texts - 1) * sample_interval))
    return (
        _explode_segment_pairs(trials)
        .groupBy(
            block, num_segments, sample_interval, _signature(col(block), col(text))
        )
        .count()
        .groupBy(block, num_segments)
        .agg(cost.alias("cost"))
        .groupBy(block)
        .agg(min_by(num_segments, "cost").alias("segments"))
    )


def _explode_segment_pairs(df: DataFrame) -> DataFrame:
    """Explode each row into one row per pair of segment indices with `first` < `second` < `segments`."""
    last_index = col("segments") - 1
    with_first = df.withColumn("first", explode(sequence(lit(0), last_index - 1)))
    return with_first.withColumn(
        "second", explode(sequence(col("first") + 1, last_index))
    )


def _signature(
    block: Column, text: Column, length_diff: Column | int = 0, shift: Column | int = 0
) -> Column:
    """Hash `text` without segments `first` and `second`, segmenting it as if it were `length_diff` characters shorter."""
    first, second = col("first"), col("second")
    length = F.length(text) - length_diff

    def get_offset(segment: Column) -> Column:
        return call_function(
            "div", segment.cast("long") * length, col("segments")
        ).cast("int")

    prefix = F.left(text, get_offset(first))
    middle = substr(
        text,
        get_offset(first + 1) + shift + 1,
        get_offset(second) - get_offset(first + 1),
    )
    suffix = F.right(text, length - get_offset(second + 1))
    return xxhash64(block, length, first, second, prefix, middle, suffix).alias(
        "signature"
    )
