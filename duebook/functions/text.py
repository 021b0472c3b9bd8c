"""Normalize manually entered text: whitespace, case, controlled vocabularies and company names."""

import re
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions import ColumnOrName
from duebook.policy import UNKNOWN

# Words are delimited by a space or by ASCII punctuation other than apostrophe, backtick and "=".
_WORD_DELIMITERS = " " + "".join(
    char for char in string.punctuation if char not in "'`="
)


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def null_to_unknown(text: ColumnOrName) -> Column:
    """Replace null with 'Unknown'."""
    return F.coalesce(text, F.lit(UNKNOWN))


def clean_text(raw: ColumnOrName) -> Column:
    """Trim leading and trailing spaces; null if the result is empty."""
    return empty_to_null(F.trim(raw))


def clean_code(raw: ColumnOrName) -> Column:
    """Trim and uppercase a code, such as a currency code; null if the result is empty."""
    return F.upper(clean_text(raw))


def to_label(raw: ColumnOrName, labels: Iterable[str]) -> Column:
    """Map text to its canonical label, ignoring case; 'Unknown' if there is no match."""
    entries = [F.lit(item) for label in labels for item in (label.upper(), label)]
    return null_to_unknown(
        F.try_element_at(F.create_map(*entries), F.upper(F.trim(raw)))
    )


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each word. Unlike ``initcap``, punctuation also delimits words: 'Ash-Birch'."""
    words = F.split(F.lower(text), f"(?<=[{re.escape(_WORD_DELIMITERS)}])")
    capitalized = F.transform(
        words,
        lambda word: F.concat(
            F.upper(F.left(word, F.lit(1))), F.substr(word, F.lit(2))
        ),
    )
    return F.array_join(capitalized, "")


def company_name(raw: ColumnOrName) -> Column:
    """Title-case an all-uppercase or all-lowercase name; mixed case is assumed to be intentional."""
    name = clean_text(raw)
    is_single_case = (name == F.upper(name)) | (name == F.lower(name))
    return F.when(is_single_case, title_case(name)).otherwise(name)


def name_key(name: ColumnOrName) -> Column:
    """Build an uppercase match key without spaces or ASCII punctuation; null if it is empty."""
    return empty_to_null(F.regexp_replace(F.upper(name), r"[ \p{Punct}]+", ""))


def concat_flags(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions; null if there are none."""
    flags = [F.when(condition, name) for name, condition in conditions.items()]
    return empty_to_null(F.concat_ws(",", *flags))


def concat_row_values(columns: Iterable[ColumnOrName]) -> Column:
    """Concatenate a raw row's values with '|', treating nulls as empty strings."""
    return F.concat_ws("|", *map(null_to_empty, columns))


def pass_or_fail(passed: Column) -> Column:
    """Return 'PASS' if the control passed, otherwise 'FAIL'."""
    return F.when(passed, "PASS").otherwise("FAIL")
