"""Resolve maternal ancestry chains within households from mothers' line numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlink.functions.persons import has_complete_key
from hearthlink.relational import lookup_join
from hearthlink.settings import HOUSEHOLD_KEY, PERSON_KEY
from hearthlink.storage.scratch import materialize

# Line numbers are grouped into blocks of 2**7, large enough for any real household.
BLOCK_BITS = 7


def resolve_mother_chains(members: DataFrame) -> DataFrame:
    """Return each member's ``chain_status``, plus ``root_line`` and ``generation`` if valid.

    Chains are first traversed within blocks of consecutive lines, which bounds row size regardless
    of household size. The few chains that cross a block boundary are then resolved with joins.
    """
    mother = F.when(F.col("mother_line") > 0, F.col("mother_line"))
    edges = members.filter(has_complete_key()).select(
        *PERSON_KEY, mother.alias("mother_line")
    )
    if edges.filter(
        _block_id(F.col("line_no")) != _block_id(F.col("mother_line"))
    ).isEmpty():
        chains = _traverse_within_blocks(edges)
    else:
        deduplicated = edges.groupBy(PERSON_KEY).agg(
            F.max("mother_line").alias("mother_line")
        )
        chains = _pointer_jump_across_blocks(
            materialize(_traverse_within_blocks(deduplicated), "chains")
        )
    is_valid = F.col("status") == "ok"
    return chains.select(
        *PERSON_KEY,
        F.coalesce("status", F.lit("loop")).alias("chain_status"),
        F.when(is_valid, F.col("reached")).alias("root_line"),
        F.when(is_valid, F.col("steps")).cast("int").alias("generation"),
    )


def _block_id(line: Column) -> Column:
    return F.shiftright(line, BLOCK_BITS)


def _traverse_within_blocks(edges: DataFrame) -> DataFrame:
    """Traverse each chain within its block, returning the line ``reached`` and ``steps`` taken.

    ``status`` is null if the chain leaves the block. Edges are sorted in descending order, so a
    duplicated line resolves to its highest ``mother_line``.
    """
    sorted_edges = F.sort_array(
        F.collect_set(F.struct("line_no", "mother_line")), asc=False
    )
    blocks = (
        edges.groupBy(*HOUSEHOLD_KEY, _block_id(F.col("line_no")))
        .agg(sorted_edges.alias("links"))
        .withColumns(
            {"lines": F.col("links.line_no"), "mothers": F.col("links.mother_line")}
        )
        .withColumn("named_mothers", F.array_compact(F.array_distinct("mothers")))
    )

    def get_mother_line(line: Column) -> Column:
        return F.get("mothers", F.array_position("lines", line).cast("int") - 1)

    def advance(acc: Column, _: Column) -> Column:
        mother = get_mother_line(acc["reached"])
        next_state = F.struct(
            mother.alias("reached"), (acc["steps"] + 1).alias("steps")
        )
        return F.when(mother.isNull(), acc).otherwise(next_state)

    # A chain that can still advance after one step per distinct mother in its block has a cycle.
    initial_state = F.struct(
        F.col("line_no").alias("reached"), F.lit(0).cast("bigint").alias("steps")
    )
    final_state = F.aggregate("named_mothers", initial_state, advance)
    status = (
        F.when(_block_id(F.col("reached")) != _block_id(F.col("line_no")), None)
        .when(~F.array_contains("lines", F.col("reached")), "broken")
        .when(get_mother_line(F.col("reached")).isNull(), "ok")
        .otherwise("loop")
    )
    return (
        blocks.withColumn("line_no", F.explode(F.array_distinct("lines")))
        .select(*PERSON_KEY, "lines", "mothers", F.inline(F.array(final_state)))
        .select(*PERSON_KEY, status.alias("status"), "reached", "steps")
    )


def _pointer_jump_across_blocks(chains: DataFrame) -> DataFrame:
    """Resolve cross-block chains by pointer jumping, doubling the path length on each iteration.

    Every iteration resolves at least one chain unless only cycles remain; these keep a null status.
    """
    is_unresolved = F.col("status").isNull()
    resolved = chains.filter(~is_unresolved)
    pending = chains.filter(is_unresolved)
    pending_households = pending.select(HOUSEHOLD_KEY).distinct()
    resolved_targets = materialize(
        lookup_join(resolved, pending_households, HOUSEHOLD_KEY, "left_semi"), "chains"
    )
    n_unresolved = pending.count()
    while n_unresolved:
        jump_targets = resolved_targets.unionByName(pending).select(
            *HOUSEHOLD_KEY,
            F.col("line_no").alias("reached"),
            F.struct("status", "reached", "steps").alias("ahead"),
        )
        status = F.when(F.col("ahead").isNull(), "broken").otherwise(
            F.col("ahead.status")
        )
        advanced = (
            pending.filter(is_unresolved)
            .join(jump_targets, [*HOUSEHOLD_KEY, "reached"], "left")
            .select(
                *PERSON_KEY,
                status.alias("status"),
                "ahead.reached",
                F.try_add("steps", "ahead.steps").alias("steps"),
            )
        )
        pending = materialize(
            pending.filter(~is_unresolved).unionByName(advanced), "chains"
        )
        n_previous = n_unresolved
        n_unresolved = pending.filter(is_unresolved).count()
        if n_unresolved == n_previous:
            break
    return resolved.unionByName(pending)
