"""Mixing sources to target weights by entropy balancing.

Among all rates that give every source its target number of words, the mix takes those
closest in relative entropy to taking each document once, where no rate exceeds
``MAX_COPIES``. The dual of this problem is convex with one unknown per source. Its solution
tilts the odds of a document exponentially by its number of words, so long documents
change most and short ones stay near one copy. Newton's method finds the unknowns: each
step takes two sums per source, of words and of their curvature, which Spark adds up over
a table with one row for each source and document size.

Rates are then rounded to whole copies. Within chunks of about a thousand
documents of one source, from the longest to the shortest, what one document's
rounding takes too much or too little is carried to the next, so each source's
total stays within a few words per chunk of its target.

Null texts have size 0; documents without words keep one copy. A null source is
a source of its own, last in order. Rows that are equal in id, source and size get
equal copies. Extra columns pass through, and an empty table gives an empty mix.
Results depend on the rows alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.frames import read_table, stored, word_array
from kassa.session import ensure_checkpoint_dir

MAX_COPIES = 3
CHUNK_DOCUMENTS = 1000
FITTING_ROUNDS = 80
TOLERANCE = 1e-6


def source_targets(sources: DataFrame, weights: Sequence[int] = (1, 2, 3), max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to a table of (source, source_size): shares of all words by weight.

    Sources in code-point order, null last, take the weights in turn. No target
    exceeds ``max_copies`` times its source; the excess is shared again by weight
    among the others. Sorted by the level at which they fill up, the full sources
    come first, so running sums give the common level of the rest.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    pick = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(place) - 1) % len(weights) + 1)
    weighted = sources.withColumn("weight", pick).withColumns({
        "most": F.col("source_size") * max_copies,
        "full_at": F.col("source_size") * max_copies / F.col("weight"),
    })
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = weighted.withColumn(
        "level",
        (F.sum("source_size").over(everything)
         - F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)),
    )
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return levels.withColumn("common", level).select(
        *sources.columns,
        F.least(F.col("most").cast("double"), F.coalesce(F.col("common") * F.col("weight"), F.col("most").cast("double"))).alias("target"),
    )


def balanced_rates(
    cells: DataFrame, margins: Mapping[str, str], words_col: str = "words", count_col: str | None = None,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Add each cell's ``rate`` so that every margin meets its target.

    A cell stands for ``count_col`` documents (one by default) of ``words_col`` words each.
    ``margins`` maps a group column to the column with that group's target. The groups of a
    margin have no document in common, so each has a Newton step of its own; several
    margins take turns. Targets that are missed after ``FITTING_ROUNDS`` rounds raise an error.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    words = F.col(words_col).cast("double")
    mass = words * (F.col(count_col) if count_col else F.lit(1))
    tilts = [f"__tilt{k}" for k in range(len(margins))]
    rate = F.lit(float(max_copies)) / (1 + (max_copies - 1) * F.exp(-words * sum(map(F.col, tilts))))
    low, high = F.lit(float("-inf")), F.lit(float("inf"))
    state = cells.withColumns({c: F.lit(0.0) for c in tilts} | {"__low": low, "__high": high})
    for _ in range(FITTING_ROUNDS):
        for tilt, (group, target) in zip(tilts, margins.items()):
            own = Window.partitionBy(group)
            now = state.withColumn("__rate", rate).withColumns({
                "__mass": F.sum(mass * F.col("__rate")).over(own), "__longest": F.max(words).over(own),
                "__curve": F.sum(mass * words * F.col("__rate") * (1 - F.col("__rate") / max_copies)).over(own)})
            # With one margin the solution stays between the tilts that gave too little and too much.
            short = F.col("__mass") < F.col(target)
            if len(margins) == 1:
                now = now.withColumns({"__low": F.when(short, F.col(tilt)).otherwise(F.col("__low")),
                                       "__high": F.when(short, F.col("__high")).otherwise(F.col(tilt))})
            reach = F.greatest(F.abs(tilt), 2 / F.greatest("__longest", F.lit(1.0)))
            step = F.coalesce(F.try_divide(F.col(target) - F.col("__mass"), "__curve"), F.when(short, reach).otherwise(-reach))
            newton = F.col(tilt) + F.greatest(F.least(step, reach), -reach)
            inside = (newton > F.col("__low")) & (newton < F.col("__high"))
            settled = F.abs(F.col("__mass") - F.col(target)) <= TOLERANCE / 4 * F.greatest(F.col(target), F.lit(1.0))
            middle = (F.col("__low") + F.col("__high")) / 2
            state = now.withColumn(tilt, F.when(settled, F.col(tilt)).when(inside, newton).otherwise(middle)).select(*state.columns)
        state = state.checkpoint()
        missed = [F.abs(F.sum(mass * rate).over(Window.partitionBy(g)) - F.col(t)) / F.greatest(F.col(t), F.lit(1.0)) for g, t in margins.items()]
        gap = state.select(F.greatest(*missed, F.lit(0.0)).alias("gap")).agg(F.max("gap")).first()[0]
        if gap is None or gap < TOLERANCE:
            return state.withColumn("rate", rate).select(*cells.columns, "rate")
    raise ValueError(f"the targets of {', '.join(margins)} are still missed by up to {gap:.2g} of their size after {FITTING_ROUNDS} rounds")


def mix_plan(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), max_copies: int = MAX_COPIES) -> DataFrame:
    """Copies of each distinct row of (id, source, size), with its source's size and target."""
    units = sizes.groupBy("id", "source", "size").agg(F.count("*").alias("rows"))
    sources = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sources, weights, max_copies).withColumnRenamed("source", "of")
    lengths = units.groupBy("source", "size").agg(F.sum("rows").alias("rows"))
    cells = lengths.join(targets, F.col("source").eqNullSafe(F.col("of")))
    rates = balanced_rates(cells.drop("of"), {"source": "target"}, "size", "rows", max_copies).drop("rows").withColumnRenamed("size", "length")
    chunk = F.pmod(F.xxhash64("id", "size"), F.ceil(F.col("documents") / CHUNK_DOCUMENTS))
    chunks = (
        units.alias("u").join(rates.withColumnRenamed("source", "of"), F.col("u.source").eqNullSafe(F.col("of")) & (F.col("u.size") == F.col("length")))
        .withColumn("chunk", chunk)
        .groupBy("source", "chunk", "source_size", "target")
        .agg(F.sort_array(F.collect_list(F.struct(
            (F.col("size") * F.col("rows")).alias("words"),
            (F.pmod(F.xxhash64("size", "id"), F.lit(1 << 20)) / (1 << 20)).alias("draw"),
            "id", "size", "rate",
        )), asc=False).alias("documents"))
    )
    copies = f"""aggregate(documents,
        named_struct('carry', 0D, 'copies', cast(array() AS array<int>)),
        (a, d) -> element_at(transform(
            array(CASE WHEN d.words = 0 THEN 1 ELSE cast(least({max_copies}, greatest(0,
                floor(d.rate + a.carry / d.words + d.draw))) AS int) END),
            n -> named_struct('carry', a.carry + (d.rate - n) * d.words, 'copies', concat(a.copies, array(n)))), 1),
        a -> a.copies)"""
    return chunks.withColumn("copies", F.expr(copies)).select(
        "source", "source_size", "target", F.inline_outer(F.arrays_zip("documents", "copies"))
    ).select("documents.id", "source", "documents.size", "source_size", "target", "copies")


def mixed(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: Sequence[int] = (1, 2, 3), max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Per row of ``docs``: ``row`` (the row as a struct), its size, and its copies in the mix."""
    sized = docs.select(
        F.struct("*").alias("row"),
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"),
        F.expr(f"cast(size({word_array(f'coalesce(`{text_col}`, {chr(39)*2})')}) AS bigint)").alias("size"),
    )
    plan = mix_plan(stored(sized.select("id", "source", "size"), "document-sizes"), weights, max_copies)
    plan = plan.select(*(F.col(c).alias(f"plan_{c}") for c in plan.columns))
    same = [F.col(c).eqNullSafe(F.col(f"plan_{c}")) for c in ("id", "source", "size")]
    return sized.join(plan, same).select(
        "row", "size", F.col("plan_source_size").alias("source_size"),
        F.col("plan_target").alias("target"), F.col("plan_copies").alias("copies"),
    )


def repeated_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it."""
    return mixed(docs, **options).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    sizes = stored(docs.select(
        F.col("doc_id").alias("id"), "source",
        F.expr(f"cast(size({word_array('coalesce(text, \"\")')}) AS bigint)").alias("size"),
    ), "document-sizes")
    plan = mix_plan(sizes).withColumnsRenamed({"id": "plan_id", "source": "plan_source", "size": "plan_size"})
    same = [F.col(c).eqNullSafe(F.col(f"plan_{c}")) for c in ("id", "source", "size")]
    return sizes.join(plan, same).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies",
    )
