"""Entity resolution for customers and households across branches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    length,
    lower,
    min_by,
    size,
    when,
)

from dealsync.functions.expressions import let
from dealsync.functions.patterns import PATTERNS
from dealsync.functions.text import clean, decompose_unicode, extract_digits
from dealsync.operators.components import connected_components
from dealsync.operators.latest import keep_first_n
from dealsync.operators.skew import skew_join
from dealsync.session import checkpoint

TAX_ID_DIGITS = 11

# A contact shared by more customers than this is a placeholder, such as the dealer's own phone.
MAX_CUSTOMERS_PER_CONTACT = 5


def deduplicate_customer_names(df: DataFrame) -> DataFrame:
    """Return one row per customer name, keeping the spelling that arrived first.

    As in the branch databases, matching ignores case and Unicode composition (NFC vs. NFD).
    """
    # Pre-aggregate by exact spelling, since Unicode decomposition is slow.
    spellings = (
        df.groupBy(clean("clienterazonsocial").alias("spelling"))
        .agg(
            F.min("arrival_no").alias("first_arrival_no"),
            count("*").alias("n_rows"),
            collect_set("source_db").alias("sources"),
        )
        .where("spelling != ''")
    )
    return (
        spellings.groupBy(
            lower(decompose_unicode("spelling", canonical=True)).alias("name")
        )
        .agg(
            F.min("first_arrival_no").alias("first_arrival_no"),
            min_by("spelling", "first_arrival_no").alias("customer_name"),
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_spellings"),
            size(array_distinct(flatten(collect_set("sources"))))
            .cast("bigint")
            .alias("n_sources"),
        )
        .drop("name")
    )


def group_households(df: DataFrame) -> DataFrame:
    """Group customers (identified by tax ID) linked directly or transitively by email or phone."""
    email = let(lower(clean("email")), lambda text: when(PATTERNS["email"](text), text))
    phone = when(PATTERNS["phone"](col("telefono")), extract_digits("telefono"))
    contacts = checkpoint(
        df.withColumn("tax_id", extract_digits("cuitcuil"))
        .where(length("tax_id") == TAX_ID_DIGITS)
        .select("tax_id", explode(array(email, phone)).alias("contact"))
        .distinct()
    )

    # Keeping one customer over the limit is enough to detect a placeholder, however common it is.
    capped_contacts = keep_first_n(
        contacts.where("contact IS NOT NULL"),
        ["contact"],
        "tax_id",
        MAX_CUSTOMERS_PER_CONTACT + 1,
    )
    edges = (
        capped_contacts.groupBy("contact")
        .agg(F.min("tax_id").alias("a"), collect_list("tax_id").alias("holders"))
        .where(size("holders").between(2, MAX_CUSTOMERS_PER_CONTACT))
        .select("a", explode("holders").alias("b"))
        .where("a != b")
        .distinct()
    )

    components = connected_components(edges)
    households = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    household_members = skew_join(
        components, households, ["component"]
    ).withColumnRenamed("node", "tax_id")
    return (
        contacts.select("tax_id")
        .distinct()
        .join(household_members, "tax_id", "left")
        .selectExpr(
            "tax_id",
            "coalesce(group_id, tax_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
