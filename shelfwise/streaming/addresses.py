"""Assign surrogate keys to users in a stream that identifies them only by email address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.operators.matrix import assign_email_keys
from shelfwise.plans.joins import skew_safe_join
from shelfwise.plans.lineage import materialize
from shelfwise.sources.store import Store
from shelfwise.streaming.sinks import batch_writer

KEYED_VIEWS_SCHEMA = (
    "seq bigint, user_id string, user_key bigint, is_new boolean, article_id string"
)


def write_keyed_views(
    feed: DataFrame, log: DataFrame, store: Store
) -> DataStreamWriter:
    """Deduplicate views and append each with the surrogate key of its email address.

    The `addresses` table is seeded with keys from `log`. A new address gets the next available key
    and is stored before any view references it, so replaying a batch never reassigns keys.
    """
    addresses = store.table("addresses")
    if not addresses.exists():
        addresses.replace(assign_email_keys(log).withColumn("is_new", F.lit(False)))

    def process_batch(views: DataFrame, batch_id: int) -> None:
        def filter_to_batch(df: DataFrame) -> DataFrame:
            return df.join(batch_emails, "email", "left_semi")

        batch_emails = materialize(
            views.groupBy("email").agg(F.min("seq").alias("seq"))
        )
        existing_keys = addresses.read()
        new_keys = assign_email_keys(
            batch_emails.join(filter_to_batch(existing_keys), "email", "left_anti")
        )
        key_cols = {
            "user_key": F.col("user_key") + existing_keys.count(),
            "is_new": F.lit(True),
        }
        addresses.append(new_keys.withColumns(key_cols), batch_id)

        keyed = skew_safe_join(
            views, filter_to_batch(addresses.read()), "email", "left"
        )
        keyed = keyed.select("seq", "user_id", "user_key", "is_new", "article_id")
        store.table("keyed_views").append(keyed, batch_id)

    deduped = feed.select("seq", "user_id", "email", "article_id").dropDuplicates(
        ["seq"]
    )
    return batch_writer(deduped, store, "keyed_views", process_batch)


def keyed_views(store: Store) -> DataFrame:
    """Read all views written by `write_keyed_views`."""
    return store.table("keyed_views").read(KEYED_VIEWS_SCHEMA)
