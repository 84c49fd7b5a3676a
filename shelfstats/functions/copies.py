"""Status predicates that depend only on a copy's own row.

*Held* and *on the shelf* are similar, but neither implies the other: a damaged copy can be borrowed without
counting as held, and a copy on order (negative ``notforloan``) is held but cannot be borrowed. A null flag or
branch never satisfies a check, and both predicates can evaluate to null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def is_held() -> Column:
    """Check whether the copy counts as part of its home branch's collection."""
    return (
        (col("itemlost") == 0)
        & (col("damaged") == 0)
        & (col("notforloan") != 1)
        & col("deleted_on").isNull()
        & col("homebranch").isNotNull()
    )


def shelf_conditions() -> dict[str, Column]:
    """Return the conditions a copy must meet to be on the shelf, keyed by failure reason."""
    return {
        "on_loan": col("onloan").isNull(),
        "away": col("homebranch") == col("holdingbranch"),
        "not_for_loan": col("notforloan") == 0,
        "lost": col("itemlost") == 0,
        "deleted": col("deleted_on").isNull(),
    }


def is_on_shelf() -> Column:
    """Check whether the copy is at its home branch and can be borrowed, ignoring holds and transfers."""
    on_shelf = lit(True)
    for condition in shelf_conditions().values():
        on_shelf &= condition
    return on_shelf
