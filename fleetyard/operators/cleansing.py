"""Cleansing of one raw table: empty columns, empty rows, white space, duplicates,
then key, email and phone checks, in that fixed order.

``tag_rows`` returns every surviving row once with the reason it is set aside
(NULL for clean rows), so the clean table, the quarantine and the metrics all
come from one evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetyard.operators import quality

REASONS = ["duplicate_pk", "invalid_email", "invalid_contact"]


@dataclass(frozen=True)
class TableRules:
    """Columns checked for one table: key columns, email columns and phone columns."""

    keys: Sequence[str] = field(default_factory=list)
    emails: Sequence[str] = field(default_factory=list)
    phones: Sequence[str] = field(default_factory=list)

    def present(self, columns: Sequence[str]) -> "TableRules":
        """Rules narrowed to the columns the table still has."""
        have = set(columns)
        return TableRules([c for c in self.keys if c in have], [c for c in self.emails if c in have],
                          [c for c in self.phones if c in have])


def rules_by_table(rules: DataFrame) -> dict[tuple[str, str], TableRules]:
    """Rules of every (schema, table) in a rule table (schema_name, table_name, column_name, type).

    Types are ``pk``, ``email`` and ``contact``, others are ignored. The result
    has one entry per table and type, so it is no larger than the catalog.
    """
    columns: dict[tuple[str, str], dict[str, list[str]]] = {}
    for r in quality.column_rules(rules).collect():
        columns.setdefault((r["schema_name"], r["table_name"]), {})[r["type"]] = list(r["columns"])
    return {table: TableRules(by_type.get("pk", []), by_type.get("email", []), by_type.get("contact", []))
            for table, by_type in columns.items()}


def prepare(df: DataFrame, day_column: str) -> DataFrame:
    """Steps before the checks: empty columns, empty rows, stripping, fingerprint dedup.

    The day column is never dropped, tested or hashed. The fingerprint is taken
    after stripping, over the remaining data columns; each fingerprint keeps
    its earliest day.
    """
    df = quality.drop_empty_columns(df, keep=[day_column])
    df = quality.drop_empty_rows(df, ignore=[day_column])
    df = quality.strip_whitespace(df)
    df = quality.with_row_hash(df, exclude=[day_column])
    return quality.dedup_by_hash(df, order_by=day_column)


def tag_rows(df: DataFrame, rules: TableRules, day_column: str) -> DataFrame:
    """Prepared rows with ``reason``: the first failing check, NULL when clean.

    The key step keeps, per key (NULL keys one group), the row with the newest
    day and then the smallest fingerprint. Winners are found by a grouped
    ``min_by`` and matched back on the fingerprint, which is unique after
    dedup, so no key has to fit in one task. A table without key columns
    skips the step.
    """
    prepared = prepare(df, day_column)
    rules = rules.present(prepared.columns)
    if rules.keys:
        winners = (quality.key_winners(prepared, rules.keys, day_column)
                   .select("row_hash", F.lit(True).alias("__winner")))
        prepared = prepared.join(winners, "row_hash", "left")
        duplicate = F.col("__winner").isNull()
    else:
        duplicate = F.lit(False)
    bad_email = quality.first_failing(rules.emails, quality.EMAIL_PATTERN)
    bad_phone = quality.first_failing(rules.phones, quality.PHONE_PATTERN)
    reason = (F.when(duplicate, F.lit("duplicate_pk"))
              .when(bad_email.isNotNull(), F.lit("invalid_email"))
              .when(bad_phone.isNotNull(), F.lit("invalid_contact")))
    columns = [c for c in prepared.columns if c != "__winner"]
    return prepared.select(*[F.col(f"`{c}`") for c in columns], reason.alias("reason"))


def anomaly_text(duplicate_pk: int, invalid_email: int, invalid_contact: int) -> str:
    """The stored anomaly summary of one table."""
    return (f"[duplicate_pk_count={duplicate_pk}],[invalidEmails_count={invalid_email}],"
            f"[invalidContacts_count={invalid_contact}]")
