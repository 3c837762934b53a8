"""Identity resolution for duplicate customer accounts that deduplication by id cannot detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.text import (
    extract_digits,
    lower_and_trim,
    lower_without_whitespace,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import distinct_ids
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.near_match import find_fuzzy_matches
from tillhouse.sources.scratch import materialize

# Default entered at the point of sale when a customer gives no email.
PLACEHOLDER_EMAIL = "unknown@till.example"


def find_likely_duplicates(customers: DataFrame) -> DataFrame:
    """Pair accounts with the same first name, city and state, and last names within one edit."""
    blocking_keys = ["first_name", "city", "state"]
    normalized_cols = (
        lower_without_whitespace(name).alias(name)
        for name in [*blocking_keys, "last_name"]
    )
    accounts = customers.select("customer_id", *normalized_cols).dropna()
    pairs = find_fuzzy_matches(accounts, "customer_id", blocking_keys, "last_name")
    return pairs.toDF("customer_id", "other_customer_id", "name_distance")


def _build_contact_edges(customers: DataFrame) -> DataFrame:
    """Link each account to the lowest id sharing its email or phone, so n accounts need n edges."""
    email = F.nullif(lower_and_trim("email"), F.lit(PLACEHOLDER_EMAIL))
    contact_cols = F.posexplode(F.array(email, extract_digits("phone"))).alias(
        "kind", "contact"
    )
    contacts = materialize(customers.select("customer_id", contact_cols).dropna())
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("lowest_id"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return lookup_join(contacts, shared_contacts, ["kind", "contact"])


def resolve_identities(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Map each account to a person using connected components over shared emails and phones."""
    components = connected_components(
        _build_contact_edges(customers), "customer_id", "lowest_id"
    )
    spend = orders.groupBy("customer_id").agg(F.sum("total_amount").alias("spend"))
    accounts = materialize(
        distinct_ids(customers, "customer_id")
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .join(spend, "customer_id", "left")
        .select(
            "customer_id", F.coalesce("root", "customer_id").alias("person_id"), "spend"
        )
    )
    person_totals = accounts.groupBy("person_id").agg(
        F.count("*").alias("account_count"), total("spend").alias("person_spend")
    )
    linked_accounts = lookup_join(accounts, person_totals, "person_id")
    return linked_accounts.select(
        "customer_id", "person_id", "account_count", "person_spend"
    )
