"""Text rules for names, emails and import fields, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, newlines and no-break spaces
# included), the set a Python ``str.strip()`` removes from names.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"

# A name that marks a record not to be used: "do", then "not", then "use", in
# that order, anywhere in the lower-cased text.
PLACEHOLDER_PATTERN = "%do%not%use%"

DEFAULT_EMAIL_DOMAIN = "students.example.edu"


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_text(c: Column) -> Column:
    """NULL becomes ''; otherwise the text without edge white space."""
    return F.coalesce(strip_text(c), F.lit(""))


def is_placeholder_name(c: Column) -> Column:
    """True when the lower-cased name holds 'do' ... 'not' ... 'use'."""
    return F.lower(c).like(PLACEHOLDER_PATTERN)


def usable_name(c: Column) -> Column:
    """A name that is present, non-empty and not a placeholder marker."""
    return c.isNotNull() & (c != "") & ~is_placeholder_name(c)


def derive_email(first: Column, last: Column, domain: str = DEFAULT_EMAIL_DOMAIN) -> Column:
    """Institutional email: initial + last name without hyphens + '1@' + domain.

    Nothing is trimmed and only hyphens are removed, so spaces, apostrophes
    and accents stay; a NULL name part contributes nothing. The initial is
    the first code point, lower-cased on its own.
    """
    return F.concat_ws(
        "",
        F.lower(F.substring(first, 1, 1)),
        F.lower(F.replace(last, F.lit("-"), F.lit(""))),
        F.lit(f"1@{domain}"),
    )


def full_name(first: Column, last: Column) -> Column:
    """'first last' without edge white space."""
    return clean_text(F.concat_ws(" ", first, last))


def sortable_name(first: Column, last: Column) -> Column:
    """'last, first' with every leading and trailing comma and space removed."""
    return F.btrim(F.concat_ws(", ", last, first), F.lit(", "))


def login_id(email: Column, user_id: Column) -> Column:
    """Lower-cased email, or the campus id when there is no email."""
    return F.when(email != "", F.lower(email)).otherwise(user_id)
