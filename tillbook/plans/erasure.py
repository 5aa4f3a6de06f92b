"""Erase the PII of lapsed customers from a stored fact table, preserving every sale and its revenue.

This applies to the plain fact table that is shared with analysts. It cannot be applied to the incrementally merged
ledger, which needs the customer ID to deduplicate later records of the same sale.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import start_of_day
from tillbook.functions.privacy import EMAIL_PLACEHOLDER, PHONE_PLACEHOLDER
from tillbook.operators.joins import lookup_join
from tillbook.operators.staging import scratch_scope, stage
from tillbook.schema import SALE_KEY
from tillbook.storage.commit_log import CommitLog
from tillbook.storage.files import Location, ScratchFolder

# Replacement values for the PII columns of an erased row.
ERASED_VALUES = {
    "customer_id": None,
    "customer_name": None,
    "email": EMAIL_PLACEHOLDER,
    "phone": PHONE_PLACEHOLDER,
}


class ErasableFact:
    """The cleaned fact table under ``folder``, with an ``erased`` flag. Readers always see one complete version.

    Versions written by this instance are deleted as soon as they are superseded. Versions written by earlier runs are
    not owned by this instance, so they are left on disk and reported by :meth:`superseded_folders`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        table = Location(spark, folder) / "erasable_fact"
        self._versions = table / "versions"
        self._log = CommitLog(table)
        self._own_versions: list[ScratchFolder] = []

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        if (current := self._current()) is None:
            raise FileNotFoundError(f"No fact has been stored in {self._versions.path}")
        return self._versions.spark.read.parquet(
            (self._versions / current / "rows").path
        )

    def replace(self, fact: DataFrame) -> None:
        """Atomically overwrite the table with the given cleaned sales."""
        df = (
            fact
            if "erased" in fact.columns
            else fact.withColumn("erased", F.lit(False))
        )
        base_commit = self._log.latest()
        version = ScratchFolder(self._versions, "fact")
        self._own_versions.append(version)
        df.write.parquet((version / "rows").path)
        self._log.append(base_commit, {"version": version.path.rpartition("/")[2]})
        while len(self._own_versions) > 1:
            self._own_versions.pop(0).remove()

    def superseded_folders(self) -> list[str]:
        """Return the paths of old and uncommitted versions still on disk, which may contain since-erased PII."""
        current = self._current()
        return [
            (self._versions / name).path
            for name in self._versions.names()
            if name != current
        ]

    def _current(self) -> str | None:
        return self._log.latest().manifest.get("version")


def erase_lapsed(fact_table: ErasableFact, cutoff: date) -> list[str]:
    """Erase the PII of customers with no sales since ``cutoff``, and of anonymous sales before it.

    Sales are linked by customer ID only. The table is rewritten once, or not at all if there is nothing to erase. Sales
    since the cutoff are never shuffled; earlier ones only if there are too many active customers to broadcast.

    :return: the folders from earlier runs that still contain old values. Erasure is complete once they are expired.
    """
    fact = fact_table.read()
    is_recent = F.col("transaction_date") >= start_of_day(cutoff)
    is_candidate = (~is_recent & ~F.col("erased")).eqNullSafe(True)
    with scratch_scope():
        active_ids = stage(
            fact.where(is_recent)
            .select("customer_id")
            .dropna()
            .distinct()
            .withColumn("_active", F.lit(True))
        )
        candidate_counts = stage(
            fact.where(is_candidate).groupBy("customer_id").count()
        )
        if not candidate_counts.join(active_ids, "customer_id", "left_anti").isEmpty():
            candidates = lookup_join(
                fact.where(is_candidate),
                active_ids,
                ["customer_id"],
                spread_by=SALE_KEY,
                key_counts=candidate_counts,
            )
            redacted = _redact_pii(
                candidates.withColumn("erased", F.isnull("_active")).drop("_active")
            )
            fact_table.replace(fact.where(~is_candidate).unionByName(redacted))
    return fact_table.superseded_folders()


def _redact_pii(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {
            name: F.when(F.col("erased"), F.lit(value)).otherwise(F.col(name))
            for name, value in ERASED_VALUES.items()
        }
    )
