"""Tests that evaluate the models on held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

from pyspark.sql.functions import count, expr

from dealsync.models.column_names import predict_column_names
from dealsync.models.sale_outcome import predict_sales
from dealsync.plans.export_rows import ExportPipeline
from dealsync.queries import inputs, sheet, sheet_sql, workbooks
from dealsync.schema import INPUT_SCHEMAS, SHEET_SCHEMA
from dealsync.session import checkpoint_with_metrics
from tests.plain import exports
from tests.result_types import run_with_type_check
from tests.support import assert_same_rows, frame, run_sql, table_rows


def compute_roc_auc(labels, scores):
    negatives = sorted(score for label, score in zip(labels, scores) if not label)
    return mean(
        (bisect_left(negatives, score) + bisect_right(negatives, score))
        / 2
        / len(negatives)
        for label, score in zip(labels, scores)
        if label
    )


def assign_split(label, split_key, holdout_modulus):
    return (
        "unlabelled"
        if label is None
        else "train" if split_key % holdout_modulus else "test"
    )


def test_sale_model_auc_beats_sale_type_baseline(spark, large_dir):
    deals = {row[0]: row for row in run_sql(large_dir, sheet_sql.TARGET_SNAPSHOT)[1]}
    predictions = run_with_type_check(
        sheet.sale_outcome_model, spark, large_dir
    ).collect()
    label_by_outcome = {"VENDIDO": 1, "NO VENDIDO": 0}
    labels = {
        sheet_row: label_by_outcome.get(deal[-1].upper())
        for sheet_row, deal in deals.items()
    }
    expected = [
        (sheet_row, label, assign_split(label, sheet_row, 5))
        for sheet_row, label in labels.items()
    ]
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(0 <= row.sale_probability <= 1 for row in predictions)

    labels_by_type = defaultdict(list)
    for row in (row for row in predictions if row.split == "train"):
        labels_by_type[deals[row.sheet_row][1]].append(row.label)
        labels_by_type[None].append(row.label)
    sale_rates = {
        sale_type: mean(type_labels)
        for sale_type, type_labels in labels_by_type.items()
    }
    test_rows = [row for row in predictions if row.split == "test"]
    test_labels = [row.label for row in test_rows]
    baseline_scores = [
        sale_rates.get(deals[row.sheet_row][1], sale_rates[None]) for row in test_rows
    ]
    model_scores = [row.sale_probability for row in test_rows]
    assert (
        compute_roc_auc(test_labels, model_scores)
        > compute_roc_auc(test_labels, baseline_scores) + 0.02
    )


def test_held_out_labels_do_not_leak_into_sale_predictions(spark, odd_dir):
    sheet_df = inputs.sheet(spark, odd_dir)
    relabeled_df = sheet_df.withColumn(
        "vendido", expr("IF(sheet_row % 5 = 0, 'Vendido', vendido)")
    )
    expected_df = predict_sales(sheet_df)
    actual_df = predict_sales(relabeled_df.repartition(3))
    assert_same_rows(
        expected_df.drop("label", "split"), actual_df.drop("label", "split")
    )


def test_predict_sales_works_in_session_with_observed_metrics(spark, odd_dir):
    sheet_df, _ = checkpoint_with_metrics(
        inputs.sheet(spark, odd_dir), n_rows=count("*")
    )
    assert len({row.sale_probability for row in predict_sales(sheet_df).collect()}) > 1


def test_predict_sales_with_fewer_than_two_classes(spark):
    for outcome, probability in [("", 0.5), ("Vendido", 1.0)]:
        row = {
            "sheet_row": 2,
            "prereserva": "1",
            "sucursal_origen": "SUR",
            "vendido": outcome,
        }
        assert (
            predict_sales(frame(spark, [row], SHEET_SCHEMA)).first()[-1] == probability
        )


def test_column_name_accuracy_on_held_out_files(spark, large_dir):
    test_rows = (
        run_with_type_check(workbooks.learned_column_match, spark, large_dir)
        .where("split = 'test'")
        .collect()
    )
    assert len(test_rows) > 200
    assert mean(row.predicted_column == row.label for row in test_rows) > 0.75


def test_every_non_empty_column_gets_a_deterministic_prediction(
    spark, odd_dir, request
):
    expected = [
        (
            name,
            column.number,
            column.named,
            assign_split(column.named, len(workbook.rows), 4),
        )
        for name, workbook in exports.workbooks(
            table_rows(odd_dir, "workbook_rows")
        ).items()
        for column in workbook.columns
        if column.sample
    ]
    predictions = run_with_type_check(
        workbooks.learned_column_match, spark, odd_dir
    ).collect()
    assert_same_rows([row[:4] for row in predictions], expected)
    train_labels = {row.label for row in predictions if row.split == "train"}
    assert all(
        row.predicted_column in train_labels and 0 < row.confidence <= 1
        for row in predictions
    )

    request.getfixturevalue("as_if_large")
    assert_same_rows(
        run_with_type_check(workbooks.learned_column_match, spark, odd_dir), predictions
    )


def test_column_prediction_is_null_without_labeled_columns(spark):
    grid_df = frame(
        spark, [("a", 0, ["Dato"]), ("a", 1, ["x"])], INPUT_SCHEMAS["workbook_rows"]
    )
    assert_same_rows(
        predict_column_names(ExportPipeline(grid_df)),
        [("a", 0, None, "unlabelled", None, 0.0)],
    )
