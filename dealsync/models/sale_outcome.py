"""Predict which deals will end in a sale, training on the outcomes that users have recorded."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, log, median, rint, upper

from dealsync.functions.amounts import whole_amount
from dealsync.models.splits import TRAIN, assign_split
from dealsync.plans.sheet import build_snapshot
from dealsync.schema import DEAL_KEY_COLUMNS
from dealsync.session import checkpoint, new_work_dir

HOLDOUT_INTERVAL = 5

_FEATURES = ["kind", "branch", "has_email", "has_price", "price_level"]
_NUM_HASHED_FEATURES = 1 << 12

# Prices are log-transformed and rounded to 0.1, then clipped at this distance from the median so
# that a misparsed separator is not mistaken for a luxury car price.
_PRICE_LEVEL_LIMIT = 1.5


def predict_sales(sheet: DataFrame) -> DataFrame:
    """Return the recorded ``label``, ``split`` and ``sale_probability`` of each deal in the sheet.

    Fits a logistic regression on sale type, branch, price and whether the customer has an email
    address. Deals with identical features and label are aggregated into one weighted training row.
    """
    deals = _build_features(sheet)
    is_training = col("split") == TRAIN
    sale_rate, median_log_price = (
        deals.where(is_training).agg(avg("label"), median("log_price")).first()
    )
    if sale_rate in (None, 0.0, 1.0):
        # Training needs both classes, so fall back to a constant probability.
        probability = lit(0.5 if sale_rate is None else sale_rate)
        return deals.select(
            "sheet_row", "label", "split", probability.alias("sale_probability")
        )

    price_level = f"coalesce(log_price - {median_log_price or 0}, 0)"
    deals = deals.selectExpr(
        "*",
        "log_price IS NOT NULL AS has_price",
        f"double(greatest(least({price_level}, {_PRICE_LEVEL_LIMIT}), -{_PRICE_LEVEL_LIMIT})) AS price_level",
    )
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    train_df = checkpoint(deals.where(is_training).groupBy("label", *_FEATURES).count())
    regression = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-5)
    # Save and reload the model to drop its training summary. The summary references the session,
    # which is no longer serializable once an Observation has been used on it.
    path = new_work_dir(sheet.sparkSession, "sale-model")
    regression.fit(hasher.transform(train_df)).save(path)
    scored = LogisticRegressionModel.load(path).transform(hasher.transform(deals))
    # Round to six decimals to mask nondeterminism from floating-point summation order in the fit.
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return scored.select(
        "sheet_row", "label", "split", probability.alias("sale_probability")
    )


def _build_features(sheet: DataFrame) -> DataFrame:
    input_columns = (
        "sheet_row",
        *DEAL_KEY_COLUMNS,
        "tipoventa",
        "precioventa",
        "email",
        "vendido",
    )
    label = expr(
        "CASE upper(vendido) WHEN 'VENDIDO' THEN 1 WHEN 'NO VENDIDO' THEN 0 END"
    )
    price = whole_amount("precioventa").try_cast("bigint")
    return checkpoint(
        build_snapshot(sheet.select(*input_columns))
        .withColumn("label", label)
        .select(
            "sheet_row",
            "label",
            assign_split("sheet_row", HOLDOUT_INTERVAL).alias("split"),
            upper("tipoventa").alias("kind"),
            upper("sucursal_origen").alias("branch"),
            (col("email") != "").alias("has_email"),
            (rint(log(price) * 10) / 10).alias("log_price"),
        )
    )
