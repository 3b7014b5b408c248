"""Batch job that merges late-arriving attendance registers, submitted after their meeting was loaded."""

from flockhouse.operators.loads import upsert
from flockhouse.schema.star import FACT_CG_SUBMISSION
from flockhouse.sources.raw import RawLayer
from flockhouse.sources.store import Release, TableStore
from flockhouse.star.dimensions import dim_cell_group
from flockhouse.star.meetings import cell_group_meetings, fact_cg_submission


def merge_late_submissions(source: RawLayer, target: TableStore) -> Release:
    """Upsert new and changed meetings into `fact_cg_submission`.

    Incremental refreshes are append-only, so without this job a late register would count as missing until the next
    full refresh. Only month partitions that contain a changed meeting are rewritten.
    """
    meetings = cell_group_meetings(
        source["raw_events"], dim_cell_group(source["raw_groups"])
    )
    draft = target.draft()
    upsert(draft, FACT_CG_SUBMISSION, fact_cg_submission(meetings))
    return draft.publish()
