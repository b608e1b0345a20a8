"""Mix sources to target weights using entropy balancing.

Each document is assigned a sampling rate, its expected number of copies. Among all rates that meet each source's
target word count without exceeding ``max_copies``, these minimize the relative entropy to taking every document once
(Hainmueller, "Entropy Balancing for Causal Effects", 2012). They have the form min(max_copies, exp(tilt * size)),
with one tilt per source, found by Newton's method on the convex dual.

Documents from the same source whose sizes agree in their seven most significant bits form a cell (a sampling stratum)
and share a rate. Newton's method aggregates over cells, and even the largest source has fewer than two thousand. Only
built-in functions are used and only scalars are collected to the driver, so the number of sources is unbounded.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.reuse import with_pushdown_barrier
from feedwright.llm.frames import with_lookup
from feedwright.operators.joins import stage_for_join
from feedwright.operators.ordering import with_global_position
from feedwright.scratch import stage, stage_with_metrics

type Weigher = Callable[[DataFrame], DataFrame]

_SIZE_BITS = 7
_SLICE_BITS = 12
_STEPS_PER_PASS, _MOST_PASSES = 6, 40
_TOLERANCE = 1e-9
_CELL_KEY = ["group", "size_class"]


def cyclic_weights(weights: Sequence[float]) -> Weigher:
    """Assign ``weights`` round-robin to the sources, sorted by code point with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_position(
            sources.withColumn("unnamed", F.col("source").isNull()),
            ["unnamed", "source"],
        )
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        )

    return assign_weights


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weigher:
    """Look up each source's weight by name, falling back to ``default``."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", F.coalesce(*weight_exprs, F.lit(float(default)))
        )

    return assign_weights


@dataclass(frozen=True)
class Mix:
    """A solved mix. ``plan`` has one row per cell; ``measured`` holds ``measures`` evaluated for each document.

    ``splits_repeats`` is true if any cell rounds up only some of a row's duplicates.
    """

    documents: DataFrame
    key: str
    measures: Column
    measured: DataFrame
    plan: DataFrame
    splits_repeats: bool

    def decisions(self) -> DataFrame:
        """Return each row's key, ``source``, ``size``, ``source_size``, ``target``, ``rate``, ``copies`` and ``taken``."""
        return self._with_copies(
            self.measured, F.struct("source", "size", "draw")
        ).select(
            F.col("row.name").alias(self.key),
            "row.source",
            "row.size",
            "cell.source_size",
            "cell.target",
            "cell.rate",
            "copies",
            (F.col("copies") * F.col("row.size")).alias("taken"),
        )

    def mixed_documents(self) -> DataFrame:
        """Return each input row unchanged, repeated according to its copy count."""
        with_counts = self._with_copies(self.documents, self.measures)
        return with_counts.select(
            "row", F.explode(F.array_repeat(F.lit(0), "copies"))
        ).select("row.*")

    def _with_copies(self, df: DataFrame, measures: Column) -> DataFrame:
        """Return each ``row`` as a struct, with its ``cell`` from the plan and its number of ``copies``."""
        packed = df.select(
            F.struct("*").alias("row"), with_pushdown_barrier(measures).alias("of")
        )
        join_keys = {
            "group": _null_safe_source_key(F.col("of.source")),
            "size_class": _size_class(F.col("of.size")),
        }
        joined = with_lookup(
            packed,
            self.plan.select(*_CELL_KEY, F.struct("*").alias("cell")),
            join_keys,
            ["cell"],
        )
        row_hash = F.col("of.draw")
        hash_threshold = F.col("cell.last_draw")
        tie_limit = F.col("cell.last_turn")
        if not self.splits_repeats:
            return _with_copy_counts(joined, row_hash <= hash_threshold)
        needs_tiebreak = tie_limit.isNotNull() & (row_hash == hash_threshold)
        resolved_ties = _with_copy_counts(
            _with_cell_row_numbers(joined.filter(needs_tiebreak)),
            F.col("turn") <= tie_limit,
        )
        return _with_copy_counts(
            joined.filter(~needs_tiebreak), row_hash <= hash_threshold
        ).union(resolved_ties)


def mix_sources(
    documents: DataFrame,
    weight_fn: Weigher,
    share: float = 1.0,
    max_copies: int = 3,
    size_power: float = 1.0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> Mix:
    """Solve for a mix that allocates ``share`` of the total word count to sources by the weights from ``weight_fn``.

    Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed by weight. Rates
    are exp(tilt * size ** size_power). With power 1 the entropy weights all documents equally, so the rates of long
    documents change most; with power 0 it weights all words equally, and each source has a single rate.

    Words are runs of characters other than ASCII whitespace, counted over the full text. Null or blank text has
    size 0 and gets no copies. A null source is treated like any other. A hash of key and text determines which
    documents in a cell are rounded up, so results are deterministic and keys may be null. Rows with the same key,
    text and source are counted separately and are interchangeable: as many are rounded up as the target requires.
    Other columns are ignored, and empty input yields an empty mix.
    """
    if max_copies < 1 or share < 0:
        raise ValueError(
            "max_copies must be at least 1, and share must not be negative."
        )
    word_count = F.coalesce(
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")
    measures = F.struct(
        F.col(source).alias("source"),
        word_count.alias("size"),
        F.xxhash64(key, text).alias("draw"),
    )
    doc_stats = stage(
        documents.select(F.col(key).alias("name"), measures.alias("of")).select(
            "name", "of.*"
        ),
        "sizes",
    )
    hashed_docs = doc_stats.select(
        _null_safe_source_key(F.col("source")).alias("group"),
        _size_class(F.col("size")).alias("size_class"),
        F.shiftright("draw", 64 - _SLICE_BITS).alias("slice"),
        "draw",
        "size",
    )
    cells = stage(
        hashed_docs.groupBy(*_CELL_KEY).agg(
            F.count("*").alias("members"), F.sum("size").alias("words")
        ),
        "cells",
    )
    sources = cells.groupBy("group").agg(F.sum("words").alias("source_size"))
    weighted_sources = weight_fn(
        sources.withColumn("source", F.col("group.source"))
    ).select("group", "source_size", "weight")
    cells_with_targets = cells.join(
        _allocate_word_budget(weighted_sources, share, max_copies), "group"
    )
    rounded = stage(
        _round_rates(
            _solve_rates(cells_with_targets, max_copies, size_power), max_copies
        ),
        "cell-copies",
    )
    plan, metrics = stage_for_join(
        _with_sampling_thresholds(rounded, hashed_docs),
        "mix-plan",
        splits=F.count("last_turn"),
    )
    return Mix(documents, key, measures, doc_stats, plan, metrics["splits"] > 0)


def _null_safe_source_key(source: Column) -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(source.alias("source"))


def _size_class(size: Column) -> Column:
    bin_width = F.pow(
        2.0, F.greatest(F.length(F.bin(size)) - _SIZE_BITS, F.lit(0))
    ).cast("bigint")
    return size - size % bin_width


def _with_copy_counts(df: DataFrame, should_round_up: Column) -> DataFrame:
    copies = F.col("cell.fewest") + F.when(should_round_up, 1).otherwise(0)
    return df.select("row", "cell", copies.cast("int").alias("copies"))


def _with_cell_row_numbers(df: DataFrame) -> DataFrame:
    """Add a 1-based row number per cell as ``turn``. Each row-numbering window covers only one input partition."""
    bucket_key = [*_CELL_KEY, "partition"]
    keyed = df.withColumns(
        {name: F.col("cell")[name] for name in _CELL_KEY}
        | {"partition": F.spark_partition_id()}
    )
    keyed = stage(keyed, "repeated-rows")
    offset = F.sum("count").over(
        Window.partitionBy(*_CELL_KEY).orderBy("partition")
    ) - F.col("count")
    offsets = (
        keyed.groupBy(*bucket_key).count().select(*bucket_key, offset.alias("earlier"))
    )
    row_number = F.col("earlier") + F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy("partition")
    )
    return keyed.join(offsets, bucket_key).withColumn("turn", row_number)


def _allocate_word_budget(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit weight until uncapped sources absorb the rest."""
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    capacity = max_copies * F.col("source_size")
    sources, totals = stage_with_metrics(
        sources, "sources", words=F.sum("source_size"), weight=F.sum(weight)
    )
    budget = share * (totals["words"] or 0)
    level = 0.0
    capped_words = 0
    uncapped_weight = totals["weight"]
    while (
        uncapped_weight
        and (next_level := (budget - capped_words) / uncapped_weight) > level
    ):
        level = next_level
        is_capped = capacity <= level * weight
        aggregations = F.sum(F.when(is_capped, capacity).otherwise(0)), F.sum(
            F.when(~is_capped, weight)
        )
        capped_words, uncapped_weight = sources.agg(*aggregations).first()
    return sources.select(
        "group",
        "source_size",
        F.least(capacity.cast("double"), level * weight).alias("target"),
    )


def _solve_rates(cells: DataFrame, max_copies: int, size_power: float) -> DataFrame:
    """Solve for each cell's sampling ``rate``.

    Sources share no documents, so the dual's Hessian is diagonal and all tilts take their Newton steps in
    parallel. A step that leaves the interval bracketing the solution falls back to bisection.
    """
    source_window = Window.partitionBy("group")
    words, target, tilt, low, high = (
        F.col(name) for name in ("words", "target", "tilt", "low", "high")
    )
    feature = F.when(words > 0, F.pow("size_class", float(size_power)))
    log_ratio = F.log(F.try_divide(target, "source_size"))
    weakest_tilt = log_ratio / F.max(feature).over(source_window)
    strongest_tilt = log_ratio / F.min(feature).over(source_window)
    initial_tilt = (
        log_ratio * F.col("source_size") / F.sum(words * feature).over(source_window)
    )
    state = cells.withColumns(
        {
            "tilt": F.when(
                target >= max_copies * F.col("source_size"), 2 * strongest_tilt
            ).otherwise(initial_tilt),
            "low": F.least(weakest_tilt, strongest_tilt),
            "high": F.greatest(weakest_tilt, strongest_tilt),
        }
    )

    rate = F.least(
        F.coalesce(F.exp(tilt * feature), F.lit(0.0)), F.lit(float(max_copies))
    )
    gradient = F.col("gradient")
    derivatives = {
        "gradient": F.sum(words * rate).over(source_window) - target,
        "hessian": F.sum(F.when(rate < max_copies, words * feature * rate)).over(
            source_window
        ),
    }
    converged = F.abs(gradient) <= _TOLERANCE * target
    next_low = F.when(gradient < 0, tilt).otherwise(low)
    next_high = F.when(gradient > 0, tilt).otherwise(high)
    newton_tilt = tilt - F.try_divide(gradient, "hessian")
    midpoint = F.signum(tilt) * F.sqrt(next_low * next_high)
    next_tilt = (
        F.when(converged, tilt)
        .when((newton_tilt > next_low) & (newton_tilt < next_high), newton_tilt)
        .otherwise(midpoint)
    )
    for _ in range(_MOST_PASSES):
        for _ in range(_STEPS_PER_PASS):
            state = state.withColumns(derivatives).withColumns(
                {"tilt": next_tilt, "low": next_low, "high": next_high}
            )
        state, metrics = stage_with_metrics(
            state, "tilts", unsolved=F.count_if(~converged)
        )
        if not metrics["unsolved"]:
            return state.select(*cells.columns, F.round(rate, 9).alias("rate"))
    raise ArithmeticError("The tilts of the mix did not converge.")


def _round_rates(cells: DataFrame, max_copies: int) -> DataFrame:
    """Round each cell's rate to a base copy count (``fewest``) and a number of rows with one extra copy (``more``).

    A source's cells are rounded in descending order of document size, carrying the rounding error forward. Each
    rate is rounded to an adjacent integer, unless the remaining cells could not make up the difference.
    """
    words, rate = F.col("words"), F.col("rate")
    shorter_window = (
        Window.partitionBy("group")
        .orderBy("size_class")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scenarios = {"expected": rate, "least": F.floor(rate), "most": F.ceil(rate)}
    remaining_words = F.struct(
        *(
            F.zeroifnull(F.sum(words * rate_expr).over(shorter_window)).alias(name)
            for name, rate_expr in scenarios.items()
        )
    )
    cell = F.struct("size_class", "members", "words", "rate", "to_come")
    grouped = cells.withColumn("to_come", remaining_words).groupBy(
        "group", "source_size", "target"
    )
    sources = grouped.agg(F.sort_array(F.collect_list(cell), asc=False).alias("cells"))

    def allocate_copies(acc: Column, cell: Column) -> Column:
        n_docs = cell["members"]
        mean_size = cell["words"] / cell["members"]

        def copies_needed(scenario: str) -> Column:
            return F.floor(
                F.zeroifnull(
                    F.try_divide(acc["lacking"] - cell["to_come"][scenario], mean_size)
                )
                + 0.5
            )

        copies = _clamp(
            copies_needed("expected"),
            F.floor(cell["rate"]) * n_docs,
            F.ceil(cell["rate"]) * n_docs,
        )
        copies = _clamp(
            _clamp(copies, copies_needed("most"), copies_needed("least")),
            F.lit(0),
            max_copies * n_docs,
        )
        remaining_budget = acc["lacking"] - copies * mean_size
        return F.struct(
            remaining_budget.alias("lacking"),
            F.array_append(acc["copies"], copies).alias("copies"),
        )

    initial_acc = F.struct(
        F.col("target").alias("lacking"),
        F.array().cast("array<bigint>").alias("copies"),
    )
    rounded = sources.withColumn(
        "copies", F.aggregate("cells", initial_acc, allocate_copies)["copies"]
    )
    copies = F.col("copies")
    n_docs = F.col("cells.members")
    return rounded.select(
        "group", "source_size", "target", F.inline(F.arrays_zip("cells", "copies"))
    ).select(
        "group",
        "cells.size_class",
        "source_size",
        "target",
        "cells.rate",
        F.floor(copies / n_docs).alias("fewest"),
        (copies % n_docs).alias("more"),
    )


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return F.least(F.greatest(value, low), high)


def _with_sampling_thresholds(cells: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Add ``last_draw``, the largest hash in each cell that gets an extra copy, or null if none does.

    If only some of the rows with that hash get one, ``last_turn`` holds how many. A histogram locates the slice of
    the hash range that contains the threshold, so only that slice's distinct hashes are sorted.
    """
    count = F.col("count")
    extra_copies = F.col("more")

    def find_cutoff(counts: DataFrame, order_col: str) -> DataFrame:
        """Find the ``order_col`` value that exhausts each cell's extra copies, with those left for it in ``more``."""
        preceding_count = (
            F.sum(count).over(Window.partitionBy(*_CELL_KEY).orderBy(order_col)) - count
        )
        return counts.withColumn("more", extra_copies - preceding_count).filter(
            extra_copies.between(1, count)
        )

    slice_counts = (
        hashed_docs.groupBy(*_CELL_KEY, "slice")
        .count()
        .join(cells.filter(extra_copies > 0), _CELL_KEY)
    )
    candidates = hashed_docs.join(
        find_cutoff(slice_counts, "slice").select(*_CELL_KEY, "slice", "more"),
        [*_CELL_KEY, "slice"],
    )
    thresholds = find_cutoff(
        candidates.groupBy(*_CELL_KEY, "more", "draw").count(), "draw"
    )
    thresholds = thresholds.select(
        *_CELL_KEY,
        F.col("draw").alias("last_draw"),
        F.when(extra_copies < count, extra_copies).alias("last_turn"),
    )
    return cells.drop("more").join(thresholds, _CELL_KEY, "left")
