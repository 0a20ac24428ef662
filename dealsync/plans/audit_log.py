"""Derive each run's audit entries, metrics and state from its recorder calls.

A call has ``call_id``, ``run_id``, ``kind``, ``body``, ``amount`` and ``entries``. Functions that
depend on call order take ``hot_keys``, the result of ``find_hot_runs``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    format_string,
    greatest,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from dealsync.functions.dates import to_business_time
from dealsync.functions.expressions import collection_literal, texts
from dealsync.functions.text import has_content, normalize_whitespace
from dealsync.operators.latest import keep_first_n
from dealsync.operators.sequences import sum_since_reset
from dealsync.operators.skew import HotKeys, find_hot_keys

SUCCESS = "EXITO"
WARNING = "ADVERTENCIA"
ERROR = "ERROR"
STATE_BY_MARK = {"mark_success": SUCCESS, "mark_warning": WARNING, "mark_error": ERROR}

# The metrics that every generic job reports.
MANDATORY_METRICS = (
    "extraidos",
    "procesados",
    "noop",
    "inserts",
    "updates",
    "deletes",
    "warnings",
    "errors",
)

SECTION_BY_KIND = {
    "info": "INFO",
    "insert": "INSERT",
    "update": "UPDATE",
    "delete": "DELETE",
    "warning": "WARNING",
    "error": "ERROR",
    "mark_error": "ERROR",
    "detail": "CUSTOM",
}

# The event counts appended to each run summary.
COUNT_COLUMNS = ("inserts", "updates", "deletes", "warnings", "errors")

SOURCE_ERROR_TAG = "[SOURCE_ERROR]"
MAX_DIGEST_ERRORS = 2


def find_hot_runs(calls: DataFrame) -> HotKeys:
    """Find runs with too many entries for one task, such as backfills."""
    n_entries = 1 + coalesce(array_size("entries"), lit(0))
    return find_hot_keys(calls, ["run_id"], order="call_id", weight=n_entries)


def entries(calls: DataFrame) -> DataFrame:
    """Return a normalized ``entry`` and ``section`` per message, entity ID and changed field."""
    kind, body = col("kind"), col("body")
    heading = concat(body, lit(" ("), size("elements").cast("string"), lit(" cambios)"))
    changes = transform(
        "elements", lambda text: concat(lit("- "), body, lit("."), text)
    )
    items = (
        when(kind.isin("insert", "delete"), col("elements"))
        .when(kind.isin("update", "detail") & (body == ""), None)
        .when(kind == "update", concat(array(heading), changes))
        .otherwise(array(body))
    )
    section = when(expr("kind = 'update' AND pos > 0"), "CHANGE").otherwise(
        try_element_at(collection_literal(SECTION_BY_KIND, "map<string,string>"), kind)
    )
    return (
        normalize_calls(calls.where(kind.isin(*SECTION_BY_KIND)))
        .select("call_id", "run_id", "kind", posexplode(items).alias("pos", "entry"))
        .withColumn("section", section)
        .selectExpr("call_id", "pos + 1 AS item_no", "run_id", "section", "entry")
    )


def aggregate_run_counts(calls: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate calls by run into event counts, the state ``estado``, and any ``extra_aggs``.

    Uses a single order-independent aggregation, so it also works on a streaming DataFrame.
    """
    kind = col("kind")
    n_ids = coalesce(array_size(F.filter("entries", lambda e: has_content(e))), lit(0))
    last_mark_id = greatest(*STATE_BY_MARK)
    explicit_states = [
        when(col(mark) == last_mark_id, state) for mark, state in STATE_BY_MARK.items()
    ]
    default_state = when(expr("warnings + errors > 0"), WARNING).otherwise(SUCCESS)
    return (
        calls.groupBy("run_id")
        .agg(
            *extra_aggs,
            F.sum(when(kind == "insert", n_ids).otherwise(0)).alias("inserts"),
            count_if((kind == "update") & has_content("body")).alias("updates"),
            F.sum(when(kind == "delete", n_ids).otherwise(0)).alias("deletes"),
            count_if(kind == "warning").alias("warnings"),
            count_if(kind.isin("error", "mark_error")).alias("errors"),
            *(
                expr(f"max(IF(kind = '{mark}', call_id, NULL)) AS {mark}")
                for mark in STATE_BY_MARK
            ),
        )
        .withColumn("estado", coalesce(*explicit_states, default_state))
        .drop(*STATE_BY_MARK)
    )


def with_run_states(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Add event counts, state and ``keep_detail`` (false for a success with all counts zero)."""
    return (
        runs.join(aggregate_run_counts(calls), "run_id", "left")
        .fillna({**dict.fromkeys(COUNT_COLUMNS, 0), "estado": SUCCESS})
        .withColumn(
            "keep_detail",
            expr(f"estado != '{SUCCESS}' OR {' + '.join(COUNT_COLUMNS)} > 0"),
        )
    )


def compute_final_metrics(calls: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute the final ``metric_value`` of each ``metric`` that a run set or incremented."""
    metric_calls = calls.where(
        "body IS NOT NULL AND (kind = 'add_metric' OR kind = 'set_metric' AND amount IS NOT NULL)"
    )
    totals = sum_since_reset(
        metric_calls,
        hot_keys,
        col("kind") == "set_metric",
        coalesce("amount", lit(1)),
        ["body"],
    )
    return totals.selectExpr("run_id", "body AS metric", "total AS metric_value")


def metrics(runs: DataFrame, calls: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return each run's recorded metrics, defaulting missing mandatory metrics to zero."""
    recorded_metrics = hot_keys.join(
        compute_final_metrics(calls, hot_keys), runs.select("run_id"), "left_semi"
    )
    mandatory_metrics = runs.select(
        "run_id", explode(texts(MANDATORY_METRICS)).alias("metric")
    )
    return (
        recorded_metrics.unionByName(mandatory_metrics, allowMissingColumns=True)
        .groupBy("run_id", "metric")
        .agg(
            coalesce(F.max("metric_value"), lit(0)).alias("metric_value"),
            (count("metric_value") > 0).alias("recorded"),
        )
    )


def summarize_runs(runs: DataFrame, calls: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Extend ``with_run_states`` with a one-line ``resumen``: sorted metrics, then event counts."""
    metrics_text = expr(
        "listagg(metric || '=' || metric_value, ', ') WITHIN GROUP (ORDER BY metric)"
    )
    metrics_by_run = (
        compute_final_metrics(calls, hot_keys)
        .groupBy("run_id")
        .agg(metrics_text.alias("metrics"))
    )
    formatted_counts = [expr(f"'{name}=' || {name}") for name in COUNT_COLUMNS]
    return (
        with_run_states(runs, calls)
        .join(metrics_by_run, "run_id", "left")
        .withColumn("resumen", concat_ws(", ", "metrics", *formatted_counts))
        .drop("metrics")
    )


def summarize_source_errors(calls: DataFrame) -> DataFrame:
    """Return the error count and a digest of the first few errors per run with source errors."""
    errors = (
        calls.where((col("kind") == "detail") & col("body").contains(SOURCE_ERROR_TAG))
        .select("run_id", "call_id", normalize_whitespace("body").alias("text"))
        .where(col("text").startswith(SOURCE_ERROR_TAG))
    )
    first_errors = (
        keep_first_n(errors, ["run_id"], "call_id", MAX_DIGEST_ERRORS)
        .groupBy("run_id")
        .agg(
            expr("listagg(text, ' | ') WITHIN GROUP (ORDER BY call_id)").alias("first")
        )
    )
    n_omitted = col("n_errors") - MAX_DIGEST_ERRORS
    digest = concat_ws(
        " ", "first", when(n_omitted > 0, format_string("... (+%d mas)", n_omitted))
    )
    return (
        errors.groupBy("run_id")
        .agg(count("*").alias("n_errors"))
        .join(first_errors, "run_id")
        .select("run_id", "n_errors", digest.alias("digest"))
    )


def summarize_entity_history(calls: DataFrame) -> DataFrame:
    """Return each entity's insert, update and delete counts and its latest operation."""
    kinds = ("insert", "update", "delete")
    is_update = col("kind") == "update"
    entity_events = (
        normalize_calls(calls.where(col("kind").isin(*kinds)))
        .select(
            "call_id",
            "run_id",
            array_position(texts(kinds), col("kind")).cast("int").alias("kind_no"),
            when(is_update, size("elements")).otherwise(0).alias("n_changes"),
            explode(when(is_update, array("body")).otherwise(col("elements"))),
        )
        .where("col != ''")
    )
    return entity_events.groupBy(col("col").alias("entity_id")).agg(
        *(
            expr(f"count_if(kind_no = {kind_no}) AS n_{kind}s")
            for kind_no, kind in enumerate(kinds, 1)
        ),
        F.sum("n_changes").alias("n_changes"),
        count_distinct("run_id").alias("n_runs"),
        element_at(texts(kinds), max_by("kind_no", "call_id")).alias("last_kind"),
        max_by("run_id", "call_id").alias("last_run_id"),
    )


def summarize_daily_health(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Return run counts by state, change totals and the latest state per process and local day."""
    state_by_column = {"n_success": SUCCESS, "n_warning": WARNING, "n_error": ERROR}
    return (
        with_run_states(runs, calls)
        .fillna("", ["process_name"])
        .groupBy(
            "process_name", to_business_time("started_at").cast("date").alias("run_day")
        )
        .agg(
            count("*").alias("n_runs"),
            *(
                count_if(col("estado") == state).alias(name)
                for name, state in state_by_column.items()
            ),
            F.sum("inserts").alias("inserts"),
            F.sum("updates").alias("updates"),
            max_by("estado", struct("started_at", "run_id")).alias("last_estado"),
        )
    )


def normalize_calls(calls: DataFrame) -> DataFrame:
    """Normalize whitespace in ``body`` and add ``elements``, the normalized non-empty entries."""
    elements = array_remove(
        transform("entries", lambda element: normalize_whitespace(element)), ""
    )
    return calls.withColumns(
        {
            "body": normalize_whitespace("body"),
            "elements": coalesce(elements, texts([])),
        }
    )
