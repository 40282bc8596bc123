"""Type-2 history maintenance for the employee tutorial schema: salary raises close the
open salary row and open a new one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 1, 1)


def salary_raise(employees: DataFrame, salaries: DataFrame, hired_from: dt.date, hired_to: dt.date, effective: dt.date, factor: str = "1.15") -> DataFrame:
    """Raise everyone hired in [hired_from, hired_to]: their open row (to_date 9999-01-01)
    closes at ``effective`` and a new open row starts there at salary x factor, rounded
    half-even to an integer. All other rows are kept as they are."""
    chosen = employees.filter(F.col("hire_date").between(F.lit(hired_from), F.lit(hired_to))).select("emp_no")
    is_open = F.col("to_date") == F.lit(OPEN_END)
    raised = salaries.join(chosen, "emp_no", "left_semi").filter(is_open)
    untouched = salaries.join(raised.select("emp_no", "from_date"), ["emp_no", "from_date"], "left_anti")
    closed = raised.withColumn("to_date", F.lit(effective))
    opened = raised.select(
        "emp_no",
        F.bround(F.col("salary").cast("decimal(20,2)") * F.lit(factor).cast("decimal(4,2)"), 0).cast("bigint").alias("salary"),
        F.lit(effective).alias("from_date"),
        F.lit(OPEN_END).alias("to_date"),
    )
    cols = salaries.columns
    return untouched.select(*cols).unionByName(closed.select(*cols)).unionByName(opened.select(*[F.col(c).cast(salaries.schema[c].dataType) for c in cols]))
