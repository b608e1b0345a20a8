"""Load, merge and export observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.concurrency import run_concurrently
from feedwright.operators import releases
from feedwright.operators.observations import (
    OBSERVATION_KEY,
    clean_cells,
    find_incomplete_key_rows,
)
from feedwright.operators.ordering import with_global_position
from feedwright.operators.series_quality import find_invalid_rows, strict_verdicts
from feedwright.sinks.plain_files import write_delimited
from feedwright.sinks.store import Store
from feedwright.sources.data_files import (
    parse_observations,
    filter_data_files,
    rejection,
)


def load_rows(
    raw_rows: DataFrame, store: Store, missing_tokens: Sequence[str] = ()
) -> DataFrame:
    """Clean raw rows and overwrite their feeds in the curated table. Returns the stored rows."""
    return store.observations.write(clean_cells(raw_rows, missing_tokens))


def load_rows_strictly(raw_rows: DataFrame, store: Store) -> DataFrame:
    """Load only feeds with no invalid cells and quarantine the invalid rows. Returns the validation results."""
    invalid_rows = store.rejected_rows.write(
        find_invalid_rows(raw_rows), clearing=raw_rows
    )
    validation_results = store.strict_verdicts.write(
        strict_verdicts(raw_rows, invalid_rows)
    )
    load_rows(
        raw_rows.join(validation_results.filter("accepted"), "feed_id", "left_semi"),
        store,
    )
    return validation_results


def load_data_files(origin_files: DataFrame, store: Store) -> DataFrame:
    """Parse data files, overwrite each file's rows in ``file_lines``, and return the parsed lines.

    A rejected file is quarantined with its rejection reason, and the lines of its last valid version are retained.
    """
    files = filter_data_files(origin_files)
    validated = files.withColumn("reason", rejection())
    accepted = validated.filter(F.col("reason").isNull())
    rejected = validated.filter(F.col("reason").isNotNull())
    lines, _ = run_concurrently(
        store.spark,
        lambda: store.file_lines.write(
            parse_observations(files, "url"), clearing=accepted
        ),
        lambda: store.rejected_files.write(rejected, clearing=files),
    )
    return lines


def seed_current_values(raw_rows: DataFrame, store: Store) -> None:
    """Reinitialize the current values table from the raw rows, deduplicated to one value per key."""
    seed_columns = dict.fromkeys(["published_at", "update_id"], F.lit(None))
    seed_columns |= {"change": F.lit("unchanged"), "stored": F.struct("value")}
    run_concurrently(
        store.spark,
        lambda: store.current_values.replace(
            releases.deduplicate_observations(clean_cells(raw_rows)).withColumns(
                seed_columns
            )
        ),
        lambda: store.keyless_rows.replace(find_incomplete_key_rows(raw_rows)),
    )


def merge_releases(raw_updates: DataFrame, store: Store) -> DataFrame:
    """Upsert releases into the current values table in a single commit and return the full table.

    Only keys with a more recently published value are written, so the merge is idempotent.
    """
    upserts = releases.classify_upserts(
        store.current_values.read(), clean_cells(raw_updates)
    )
    run_concurrently(
        store.spark,
        lambda: store.current_values.write(upserts),
        lambda: store.keyless_updates.write(find_incomplete_key_rows(raw_updates)),
    )
    return store.current_values.read()


def rebuild_value_history(
    raw_rows: DataFrame, raw_updates: DataFrame, store: Store
) -> DataFrame:
    """Rebuild and return the revision history of every key, with validity intervals."""
    return store.value_history.replace(
        releases.build_revision_history(clean_cells(raw_rows), clean_cells(raw_updates))
    )


def export_sorted(observations: DataFrame, output_dir: str) -> DataFrame:
    """Export all observations as globally sorted tab-separated files, overwriting the previous export.

    Returns the rows with their ``position`` in the sort order.
    """
    columns = ["row_id", *OBSERVATION_KEY, "value"]
    ordered = with_global_position(
        observations.select(columns), [*OBSERVATION_KEY, "row_id"]
    )
    write_delimited(ordered.select(columns), output_dir)
    return ordered
