"""Load strategies for the star schema tables."""

from flockhouse.operators.loads import (
    append_new,
    month_index_table_name,
    rejects_table_name,
    replace_all,
)
from flockhouse.schema.model import Table
from flockhouse.schema.star import (
    DIM_CELL_GROUP,
    DIM_MEMBER,
    FACT_CG_ATTENDANCE,
    FACT_CG_SUBMISSION,
    FACT_DISCIPLESHIP,
)
from flockhouse.session import (
    run_in_parallel,
    rebind_to_session,
    unsorted_write_session,
)
from flockhouse.sources.store import Draft, Release, TableStore
from flockhouse.star.attendance_loads import LEDGER_TABLE, load_changed_attendance
from flockhouse.star.meetings import rejected_meetings
from flockhouse.star.model import Star

# The source updates and deletes rows in these tables, so an insert-only load would leave them stale.
FULL_REFRESH_TABLES = (DIM_MEMBER, DIM_CELL_GROUP, FACT_DISCIPLESHIP)


def output_table_names(table: Table) -> list[str]:
    """Return the table's name, followed by the names of any auxiliary tables its load may write."""
    metadata_tables = (
        [LEDGER_TABLE, month_index_table_name(table)]
        if table == FACT_CG_ATTENDANCE
        else []
    )
    return [table.name, rejects_table_name(table), *metadata_tables]


def publish_table(star: Star, table: Table, target: TableStore) -> Release:
    """Load and publish a single table. On failure, readers still see the previous version."""
    draft = target.draft()
    load_table(draft, star, table)
    return draft.publish()


def load_table(draft: Draft, star: Star, table: Table) -> None:
    """Load a star schema table and its rejects into a draft. The load is idempotent."""
    if table in FULL_REFRESH_TABLES:
        replace_all(draft, table, star.build(table.name))
    elif table == FACT_CG_ATTENDANCE:
        load_changed_attendance(draft, star)
    elif table == FACT_CG_SUBMISSION:
        run_in_parallel(
            star.spark,
            lambda: _append_new_rows(draft, star, table),
            lambda: draft.replace(
                rejects_table_name(table), rejected_meetings(star.meetings)
            ),
        )
    else:
        _append_new_rows(draft, star, table)


def _append_new_rows(draft: Draft, star: Star, table: Table) -> None:
    df = star.build(table.name)
    append_new(
        draft,
        table,
        (
            rebind_to_session(unsorted_write_session(star.spark), df)
            if table.dated_by
            else df
        ),
    )
