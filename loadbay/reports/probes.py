"""Readiness probes that evaluate a user-defined dependency query for many loads at once."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from loadbay.plans import RUN_KEY

PROBE_PARAMETERS = (*RUN_KEY, "source_db", "source_table", "target_db", "target_table")

# Captures named parameters. String literals, quoted identifiers, comments and casts are matched
# too, so that colons inside them are not mistaken for parameters.
_PARAMETER_PATTERN = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|::|(?<!\w):(\w+)""",
    re.DOTALL,
)


def probe_loads(loads: DataFrame, template: str, has_probe: Column) -> DataFrame:
    """Run the probe query and add ``probe_value`` and ``is_ready`` columns to the loads.

    ``template`` is a Spark SQL query that may reference ``PROBE_PARAMETERS`` as ``:name``.
    ``probe_value`` is the maximum of its first column, or null if it returns no rows. A load is
    ready if that value is positive or if it has no probe.

    The query runs once, as a lateral subquery correlated on the loads' columns. Spark decorrelates
    it into joins, so the probed tables are scanned once regardless of the number of loads. It runs
    with the job's privileges, so the template must come from trusted staff.
    """
    if not template.strip():
        raise ValueError("the probe's template is empty")

    def substitute_parameter(match: re.Match) -> str:
        if match[1] and match[1] not in PROBE_PARAMETERS:
            raise ValueError(f"a probe has no parameter {match[0]}")
        return f"_load._{match[1]}" if match[1] else match[0]

    query = _PARAMETER_PATTERN.sub(substitute_parameter, template.strip().rstrip(";"))
    query = query.replace("{", "{{").replace("}", "}}")
    has_probe = has_probe.eqNullSafe(True)
    params_df = loads.filter(has_probe).select(
        *(col(name).alias(f"_{name}") for name in PROBE_PARAMETERS)
    )
    run_key_sql = ", ".join(f"_load._{name}" for name in RUN_KEY)
    probe_results = loads.sparkSession.sql(
        f"SELECT {run_key_sql}, _probe.* FROM {{asking}} _load JOIN LATERAL ({query}\n) _probe",
        asking=params_df,
    )
    unused_columns = (
        f"_{i}" for i in range(len(probe_results.columns) - len(RUN_KEY) - 1)
    )
    probe_values = (
        probe_results.toDF(*RUN_KEY, "value", *unused_columns)
        .groupBy(*RUN_KEY)
        .agg(F.max("value").alias("probe_value"))
    )
    is_dependency_met = zeroifnull(col("probe_value").try_cast("double")) > 0
    return loads.join(probe_values, [*RUN_KEY], "left").withColumn(
        "is_ready", ~has_probe | is_dependency_met
    )
