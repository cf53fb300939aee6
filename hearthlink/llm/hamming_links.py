"""Link 64-bit fingerprints within Hamming distance 2 without comparing all pairs.

Each fingerprint is split into three segments. With at most two differing bits, some segment matches
exactly and the next one (cyclically) differs in at most one bit. A blocking key therefore combines
one exact segment with a Golay codeword near the next. Each fingerprint is indexed under its nearest
codewords (``at_home``) and probes all nearby ones, about sixteen keys in total. Probes are joined
to indexed fingerprints, and candidate pairs are verified by their full Hamming distance.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlink.llm.golay import nearby_codewords
from hearthlink.storage.scratch import choose_join_strategy, materialize

MAX_DISTANCE = 2
MAX_BROADCAST_KEYS = 5_000_000
# Bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 32
) -> DataFrame:
    """Build (``high``, ``low``) edges between distinct fingerprints within ``max_distance``.

    Every such pair is connected, directly or transitively. Hot keys, which index more than
    ``max_bucket_size`` fingerprints, are excluded from the join. Fingerprints that probe them use
    an exact linear-cost fallback, avoiding a quadratic blowup on large near-duplicate clusters.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"three segments can find distances from 0 to {MAX_DISTANCE}")
    probes = fingerprints.select(
        "fingerprint", F.inline(_blocking_keys(F.col("fingerprint")))
    )
    hot_keys = (
        probes.filter("at_home")
        .groupBy("key")
        .count()
        .filter(F.col("count") > max_bucket_size)
    )
    hot_keys = materialize(hot_keys.select("key"), "crowded-keys")
    hot_keys = hot_keys.hint(choose_join_strategy(hot_keys, MAX_BROADCAST_KEYS))

    cold_probes = probes.join(hot_keys, "key", "left_anti")
    candidates = cold_probes.join(
        cold_probes.filter("at_home").select(
            "key", F.col("fingerprint").alias("other")
        ),
        "key",
    )
    hot_fingerprints = (
        probes.join(hot_keys, "key", "left_semi").select("fingerprint").distinct()
    )
    pairs = candidates.select("fingerprint", "other").union(
        _link_via_midpoints(hot_fingerprints)
    )
    left, right = F.col("fingerprint"), F.col("other")
    verified = pairs.filter(
        F.bit_count(left.bitwiseXOR(right)).between(1, max_distance)
    )
    return verified.select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    )


def _blocking_keys(fingerprint: Column) -> Column:
    segments = [
        F.shiftrightunsigned(fingerprint, offset).bitwiseAND((1 << width) - 1)
        for offset, width in SEGMENTS
    ]

    def build_segment_keys(segment_idx: int) -> Column:
        prefix = F.shiftleft(segments[segment_idx] * len(segments) + segment_idx, 12)
        return F.transform(
            nearby_codewords(segments[(segment_idx + 1) % len(segments)]),
            lambda index, i: F.struct(
                (prefix + index).alias("key"), (i == 0).alias("at_home")
            ),
        )

    return F.concat(*map(build_segment_keys, range(len(segments))))


def _link_via_midpoints(fingerprints: DataFrame) -> DataFrame:
    """Pair fingerprints that are within one bit of a common midpoint.

    Fingerprints two bits apart always share a midpoint, and at most 65 can share the same one.
    These are all within two bits of each other, so it is enough to pair each with one
    representative: the midpoint itself, if it is among them.
    """
    fingerprint = F.col("fingerprint")
    masks = [0, *(1 << bit for bit in range(63)), -(1 << 63)]
    midpoints = F.array(*(fingerprint.bitwiseXOR(mask) for mask in masks))
    window = Window.partitionBy("point").orderBy(
        fingerprint != F.col("point"), fingerprint
    )
    exploded = fingerprints.select(fingerprint, F.explode(midpoints).alias("point"))
    return exploded.select(
        fingerprint, F.first(fingerprint).over(window).alias("other")
    )
