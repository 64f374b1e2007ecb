"""Migrate a store from an earlier release to the current schema without data loss."""

from collections.abc import Mapping
from functools import partial

from termlink.execution.parallel import run_concurrently
from termlink.sources.result_tables import StoredTable
from termlink.sources.schemas import INPUT_SCHEMAS
from termlink.sources.store import Store


def migrate_store(store: Store, renamed: Mapping[str, str] | None = None) -> list[str]:
    """Migrate legacy tables to the current schema, create missing tables and return the migrated table names.

    ``renamed`` maps legacy column names to current ones. New columns are filled with nulls. To prevent
    data loss, the migration fails if a column is not in the target schema or a value cannot be cast.
    It is safe to retry after a failure.
    """
    existing = {name: table for name, table in store.tables.items() if table.exists()}
    changed = run_concurrently(
        store.spark,
        *(partial(_migrate_table, table, renamed or {}) for table in existing.values()),
    )
    migrated = {
        table for table, was_changed in zip(existing.values(), changed) if was_changed
    }
    if get_legacy_results_table(store).exists():
        _split_results(store)
        migrated |= {store.matches, store.rejects}
    store.set_up()
    return [name for name, table in store.tables.items() if table in migrated]


def get_legacy_results_table(store: Store) -> StoredTable:
    """Return the legacy table that held both matches and rejects."""
    return store.table("results", INPUT_SCHEMAS["earlier_results"])


def _split_results(store: Store) -> None:
    """Split legacy results into rejects (non-null reason) and matches. Terms and versions were not recorded."""
    legacy_table = get_legacy_results_table(store)
    df = legacy_table.read().selectExpr(
        "*",
        "source_text AS description",
        "dose_form AS form_in_text",
        "CAST(run_no AS string) AS run_id",
        *(f"CAST(NULL AS string) AS {name}" for name in ("match_term", "version_id")),
    )
    matches = df.filter("reason IS NULL").select(store.matches.schema.names)
    rejects = df.filter("reason IS NOT NULL").select(store.rejects.schema.names)
    store.finish_replacing()
    # Keep existing rows without duplicating those written by an interrupted migration.
    outputs = ((matches, store.matches), (rejects, store.rejects))
    store.replace_outcomes(
        *(rows.union(table.read().exceptAll(rows)) for rows, table in outputs)
    )
    legacy_table.drop()


def _migrate_table(table: StoredTable, renamed: Mapping[str, str]) -> bool:
    df = table.read_as_stored()
    if df.schema.simpleString() == table.schema.simpleString():
        return False
    df = df.withColumnsRenamed(
        {old: new for old, new in renamed.items() if old not in table.schema.names}
    )
    if unexpected_columns := set(df.columns) - set(table.schema.names):
        raise ValueError(
            f"{table.name} has columns that the current layout lacks: {sorted(unexpected_columns)}"
        )
    source_exprs = {
        name: name if name in df.columns else "NULL" for name in table.schema.names
    }
    cast_exprs = {
        f.name: f"try_cast({source_exprs[f.name]} AS {f.dataType.simpleString()})"
        for f in table.schema
    }
    cast_failed = " OR ".join(
        f"{name} IS NOT NULL AND {cast_exprs[name]} IS NULL" for name in df.columns
    )
    if not df.filter(cast_failed).isEmpty():
        raise ValueError(
            f"{table.name} has values that the current column types cannot hold"
        )
    table.replace(
        df.selectExpr(*(f"{expr} AS {name}" for name, expr in cast_exprs.items()))
    )
    return True
