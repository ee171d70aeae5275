"""Pattern matching on SQL statements and messages. Case-insensitivity is ASCII-only, as SQL keywords require."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

# An optionally qualified object name, such as db.schema.table.
OBJECT_NAME = r"[\w.]+"

Phrase = str | tuple[str, ...]


def contains_any_phrase(text: ColumnOrName, *phrases: Phrase) -> Column:
    """Check whether the text contains any phrase. A tuple matches its words in order, with anything between them.

    Atomic groups match only the first occurrence of each word, so matching takes linear time. ``LIKE '%a%b%c%'``
    would backtrack through every combination of occurrences, which stalls on statements tens of kilobytes long.
    """
    sequences = [(phrase,) if isinstance(phrase, str) else phrase for phrase in phrases]
    patterns = [
        "".join(f"(?>.*?{re.escape(word)})" for word in words) for words in sequences
    ]
    return as_column(text).rlike(rf"(?is)\A(?:{'|'.join(patterns)})")


def extract_first_group(text: ColumnOrName, pattern: str) -> Column:
    """Return capture group 1 of the first match, or null if it is empty or there is no match."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def extract_name_after(text: ColumnOrName, *keywords: str) -> Column:
    """Extract the first object name that follows a keyword, trying the keyword patterns in order."""
    return F.coalesce(
        *[
            extract_first_group(text, rf"(?i)(?:{keyword})\s+({OBJECT_NAME})")
            for keyword in keywords
        ]
    )


def message_template(message: ColumnOrName) -> Column:
    """Mask quoted strings and identifiers containing a digit, '_' or inner dot with <*>, and collapse whitespace.

    Unmatched quotes and dots surrounding an identifier are preserved. Each step runs in linear time.
    """
    quotes_masked = F.regexp_replace(message, r"""'[^']*+'|"[^"]*+\"""", "<*>")
    names_masked = F.regexp_replace(
        quotes_masked, r"(?<!\w)(?![A-Za-z]++\.*+(?!\w))\w(?:[\w.]*\w)?", "<*>"
    )
    return F.trim(F.regexp_replace(names_masked, r"\s+", " "))


def ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def unqualified(name: ColumnOrName) -> Column:
    """Return the lowercased part of an object name after its last dot, or null if that part is empty."""
    return ascii_lower(F.nullif(F.substring_index(name, ".", -1), F.lit("")))


def qualify_name(name: ColumnOrName) -> Column:
    """Build a fully qualified name from the row's ``database_name`` and ``schema_name``."""
    return F.concat_ws(".", "database_name", "schema_name", name)


def concat_distinct(value: ColumnOrName) -> Column:
    """Aggregate: concatenate the sorted distinct values with ', ', or return null if there are none.

    Intended for low-cardinality columns.
    """
    values = F.sort_array(F.collect_set(value))
    return F.when(F.size(values) > 0, F.array_join(values, ", "))
