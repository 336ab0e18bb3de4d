"""Split rows into accepted and rejected sets, with a reason for each rejection."""

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame

from takthouse.functions.labels import first_matching_label


@dataclass(frozen=True)
class ValidatedRows:
    """Rows and their validation rules. `faults` maps rejection reasons to failure conditions, in order of precedence.

    Lookups are written once, as outer joins. The `accepted` filter is a plain conjunction, which lets the optimizer
    convert them to inner joins and push the remaining predicates down to the scans.
    """

    rows: DataFrame
    faults: dict[str, Column]

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(
            reduce(and_, (~is_invalid for is_invalid in self.faults.values()))
        )

    @property
    def refused(self) -> DataFrame:
        """The rejected rows, each with its first failed rule as `reason`."""
        return self.rows.filter(reduce(or_, self.faults.values())).withColumn(
            "reason", first_matching_label(self.faults)
        )
