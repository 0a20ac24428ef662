"""Look up each run's process in the registry and create any that are missing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, min_by, when

from dealsync.operators.numbering import number_rows
from dealsync.operators.skew import skew_join

UNRESOLVED = "UNRESOLVED"


def build_new_processes(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Build registry rows for unregistered names, ``created_by`` the first run allowed to do so."""
    missing_processes = (
        runs.where("id_proceso IS NULL AND process_name != '' AND create_if_missing")
        .groupBy(col("process_name").alias("nombre_proceso"))
        .agg(
            min_by("process_description", "run_id").alias("descripcion_proceso"),
            F.min("run_id").alias("created_by"),
        )
        .join(registry, "nombre_proceso", "left_anti")
        .fillna("", ["descripcion_proceso"])
    )
    (max_id,) = registry.agg(F.max("id_proceso")).first()
    return number_rows(
        missing_processes, ["created_by"], "id_proceso", start=max(max_id or 0, 0) + 1
    )


def resolve_process_ids(
    runs: DataFrame, registry: DataFrame, new_processes: DataFrame
) -> DataFrame:
    """Populate ``id_proceso`` as if the runs were inserted sequentially in ``run_id`` order.

    ``new_processes`` comes from ``build_new_processes``. The added ``resolution`` column says
    whether the id was GIVEN or FOUND in the registry (both set ``known_id``), CREATED by this run
    or REUSED from an earlier one (both set ``new_description``), or is UNRESOLVED.
    """
    process_lookup = (
        registry.where("nombre_proceso != ''")
        .groupBy(col("nombre_proceso").alias("process_name"))
        .agg(F.min("id_proceso").alias("found_id"))
        .unionByName(
            new_processes.withColumnsRenamed(
                {"nombre_proceso": "process_name", "id_proceso": "new_id"}
            ),
            allowMissingColumns=True,
        )
    )
    resolution = (
        when(isnotnull("id_proceso"), "GIVEN")
        .when(isnotnull("found_id"), "FOUND")
        .when(expr("run_id = created_by"), "CREATED")
        .when(expr("run_id > created_by"), "REUSED")
        .otherwise(UNRESOLVED)
    )
    is_new = resolution.isin("CREATED", "REUSED")
    known_id = coalesce("id_proceso", "found_id")
    return (
        skew_join(runs, process_lookup, ["process_name"], "left")
        .withColumns(
            {
                "resolution": resolution,
                "known_id": known_id,
                "new_description": when(is_new, col("descripcion_proceso")),
                "id_proceso": when(is_new, col("new_id")).otherwise(known_id),
            }
        )
        .select(*runs.columns, "resolution", "known_id", "new_description")
    )
