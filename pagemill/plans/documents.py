"""Prose documents: cleaning and contact detection, as per-row expressions.

Both jobs are single projections over the document table (no shuffle); text of
any length is processed whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.functions.text import clean_text, contains_any, digit_count

# North American phone shapes, optionally after a "+1 " or "1 " prefix.
DOCUMENT_PHONE = r"(?:\+1 |1 )?(?:\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{4})"
DOCUMENT_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
# Addresses that are placeholders, not contacts.
PLACEHOLDER_EMAILS = ("example.com", "test.com", "noreply")


def clean_document_text(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", clean_text(F.col("text")).alias("clean"))


def document_contacts(documents: DataFrame) -> DataFrame:
    """Phones and e-mail addresses per document, in match order within each kind."""
    text = F.coalesce(F.col("text"), F.lit(""))
    phones = F.filter(
        F.regexp_extract_all(text, F.lit(DOCUMENT_PHONE), 0),
        lambda v: (digit_count(v) >= 10) & (digit_count(v) <= 15),
    )
    emails = F.filter(
        F.regexp_extract_all(text, F.lit(DOCUMENT_EMAIL), 0),
        lambda v: ~contains_any(F.lower(v), PLACEHOLDER_EMAILS),
    )

    def tagged(arr, kind: str):
        return F.transform(arr, lambda v, i: F.struct(F.lit(kind).alias("kind"), v.alias("value"), (i + 1).alias("position")))

    found = F.concat(tagged(phones, "phone"), tagged(emails, "email"))
    return documents.select("doc_id", F.inline(found))


# Plain-SQL statement (DuckDB dialect) of ``document_contacts``; the test suite
# compares the job with it.
DOCUMENT_CONTACTS_SQL = """
with found as (
  select doc_id,
         regexp_extract_all(coalesce(text, ''),
           '(?:\\+1 |1 )?(?:\\([0-9]{3}\\) [0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}|[0-9]{3}\\.[0-9]{3}\\.[0-9]{4})')
           as phones,
         list_filter(
           regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}'),
           lambda e: position('example.com' in lower(e)) = 0
                     and position('test.com' in lower(e)) = 0
                     and position('noreply' in lower(e)) = 0) as emails
  from documents
)
select doc_id, 'phone' as kind, unnest(phones) as value, unnest(range(1, len(phones) + 1)) as position
from found where len(phones) > 0
union all
select doc_id, 'email' as kind, unnest(emails) as value, unnest(range(1, len(emails) + 1)) as position
from found where len(emails) > 0
"""
