"""Customer identity resolution. Runs on the raw feeds because it needs unmasked contact details."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import strip_and_lower
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import top_per_group

MAX_IDS_PER_CONTACT = 10
PHONE_DIGITS = 10


def customer_identity_groups(
    sales: DataFrame, max_ids_per_contact: int = MAX_IDS_PER_CONTACT
) -> DataFrame:
    """Group customer ids that are transitively linked by a shared email or phone number.

    Returns each customer id with the smallest id in its group and the group size. Contacts shared by more than
    ``max_ids_per_contact`` ids are treated as placeholders, such as a shop's own phone number, and ignored.
    """
    customer_sales = sales.where(F.col("customer_id").isNotNull())
    components = connected_components(
        _build_contact_edges(customer_sales, max_ids_per_contact)
    ).toDF("customer_id", "component")
    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    members = lookup_join(components, groups, ["component"], spread_by=["customer_id"])
    return (
        customer_sales.select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _build_contact_edges(
    customer_sales: DataFrame, max_ids_per_contact: int
) -> DataFrame:
    """Link each contact's customer ids to the smallest one. This star graph avoids generating all pairs."""
    contacts = (
        customer_sales.select("customer_id", "email", "phone")
        .distinct()
        .select(
            "customer_id",
            F.explode(F.array(_email_match_key(), _phone_match_key())).alias("contact"),
        )
        .dropna()
        .distinct()
    )
    # One id over the limit is enough to detect a placeholder contact, so the rest need not be shuffled.
    capped_contacts = top_per_group(
        contacts,
        ["contact"],
        [F.col("customer_id")],
        max_ids_per_contact + 1,
        "user_no",
    )
    contact_window = Window.partitionBy("contact")
    return (
        capped_contacts.withColumns(
            {
                "users": F.count("*").over(contact_window),
                "first_user": F.min("customer_id").over(contact_window),
            }
        )
        .where(F.col("users") <= max_ids_per_contact)
        .select("customer_id", "first_user")
    )


def _email_match_key() -> Column:
    email = strip_and_lower(F.col("email"))
    return F.when(email.rlike(r"\A[^@]+@[^@]+\z"), email)


def _phone_match_key() -> Column:
    """Return the last ten digits, which drops any country code, or null if the number is too short."""
    digits = F.substring(
        F.regexp_replace("phone", r"\D", ""), -PHONE_DIGITS, PHONE_DIGITS
    )
    return F.when(F.length(digits) == PHONE_DIGITS, digits)
