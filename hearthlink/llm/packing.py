"""Pack pieces of documents into as few fixed-length training sequences as possible.

Pieces of equal length are interchangeable, so packing is planned once for the whole corpus from
the length histogram, and its efficiency doesn't depend on the number of executors. Spark then ranks
the pieces of each length and assigns them to slots by rank.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.llm.columns import nest_row, lot, unnest_row
from hearthlink.llm.packing_plan import PackingPattern, plan_sequences
from hearthlink.llm.ranking import running_total
from hearthlink.storage.scratch import materialize

_SLOT_FIELDS = [
    "length",
    "first_piece",
    "n_pieces",
    "first_sequence",
    "per_sequence",
    "lead",
]


def pack_pieces(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both zero-based and contiguous.

    ``pieces`` requires ``doc_id``, ``piece`` and ``length``, which ``cut_into_pieces`` produces
    even for null, empty and very long texts. A length outside 1 to ``max_tokens`` raises an error.

    Pieces of equal length are assigned to slots in a deterministic order derived from their ids.
    Duplicate rows and rows with a null id each get their own slot. Empty input gives empty output.
    Other columns are preserved unless an output column has the same name.
    """
    nested = nest_row(pieces, length=F.col("length"), lot=lot(0, "doc_id", "piece"))
    nested = materialize(nested, "pieces")
    length = F.col("length")
    counts = dict(
        nested.groupBy(F.when(length.between(1, max_tokens), length)).count().collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {max_tokens}"
        )
    slots = _build_slots(pieces.sparkSession, plan_sequences(counts, max_tokens))

    slot_index = F.col("before") - F.col("first_piece")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, "per_sequence"
    )
    assigned = (
        running_total(nested, "length", F.lit(1))
        .join(F.broadcast(slots), "length")
        .filter(slot_index.between(0, F.col("n_pieces") - 1))
        .withColumn("sequence_id", sequence_id)
        .withColumn(
            "offset", F.col("lead") + slot_index % F.col("per_sequence") * length
        )
    )
    return unnest_row(assigned, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its ordered ``pieces``.

    Each piece is a struct of (offset, length, doc_id, start), as needed to build an attention mask.
    """
    fields = ["offset", "length", "doc_id", "start"]
    sorted_parts = F.sort_array(F.collect_list(F.struct(*fields, "ids"))).alias("parts")
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part.ids))
    pieces = F.transform("parts", lambda part: part.dropFields("ids"))
    sequences = packed.groupBy("sequence_id").agg(sorted_parts)
    return sequences.select("sequence_id", ids.alias("ids"), pieces.alias("pieces"))


def _build_slots(spark: SparkSession, patterns: Sequence[PackingPattern]) -> DataFrame:
    """Build a lookup table with the range of piece ranks assigned to each pattern and length."""
    slots = []
    n_assigned = Counter()
    first_sequence = 0
    for pattern in patterns:
        start_offset = 0
        for length, per_sequence in sorted(pattern.pieces.items(), reverse=True):
            n_pieces = per_sequence * pattern.n_sequences
            slots.append(
                (
                    length,
                    n_assigned[length],
                    n_pieces,
                    first_sequence,
                    per_sequence,
                    start_offset,
                )
            )
            n_assigned[length] += n_pieces
            start_offset += per_sequence * length
        first_sequence += pattern.n_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
    return spark.createDataFrame(pa.table(list(columns), _SLOT_FIELDS))
