"""SCD Type 2 history of courier names, which the insert-only dimension does not track."""

from pyspark.sql import DataFrame

from tallyroute.operators.windows import (
    SlicedWindow,
    group_sum,
    next_row,
    previous_row,
    running_sum,
)
from tallyroute.schemas import TableSpec

NAME_HISTORY = TableSpec(
    "dds",
    "courier_name_history",
    {
        "courier_id": "string",
        "version_no": "int",
        "name": "string",
        "sightings": "bigint",
        "valid_from": "date",
        "valid_to": "date",
    },
    ("courier_id", "version_no"),
)


def build_name_history(staged_df: DataFrame) -> DataFrame:
    """Collapse each courier's consecutive staged rows with the same name into one version.

    A version is valid from the load date of its first row until the next version starts.
    """
    window = SlicedWindow(["courier_id"], ["id"])
    sliced_df = window.slice(
        staged_df.where("courier_id IS NOT NULL").select(
            "id", "courier_id", "name", "load_date"
        )
    )
    version_starts_df = window.apply(
        sliced_df,
        before=previous_row("name"),
        place=running_sum("1"),
        places=group_sum("1"),
    ).where("before IS NULL OR NOT (before.name <=> name)")
    return window.apply(
        version_starts_df,
        version_no=running_sum("1"),
        after=next_row("place", "load_date"),
    ).selectExpr(
        "courier_id",
        "version_no",
        "name",
        "coalesce(after.place, places + 1) - place AS sightings",
        "load_date AS valid_from",
        "after.load_date AS valid_to",
    )
