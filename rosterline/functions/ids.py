"""Composite SIS identifiers and parsing of platform section ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical platform section id: six-digit term followed by the CRN.
_CANONICAL_SECTION_ID = r"(?U)^(\d{6})(\w+)\z"


def course_id(term: Column, subj: Column, crse: Column, seq: Column, crn: Column) -> Column:
    """term + subject + number + sequence + CRN; a NULL part counts as ''."""
    return F.concat_ws("", term, subj, crse, seq, crn)


def section_id(term: Column, crn: Column) -> Column:
    """term + CRN: the section id and integration id of a section."""
    return F.concat_ws("", term, crn)


def short_name(subj: Column, crse: Column, seq: Column) -> Column:
    """'subject number sequence' with literal spaces even around NULL parts."""
    return F.concat_ws("", subj, F.lit(" "), crse, F.lit(" "), seq)


def parse_section_id(sis_section_id: Column) -> Column:
    """Split a platform section's SIS id into a struct<term, crn>, or NULL.

    With a colon the text is split on every colon; two or three pieces give
    (first, second), unvalidated. Without a colon the whole text must be six
    digits followed by word characters. Empty or NULL text gives NULL.
    """
    parts = F.split(sis_section_id, ":", -1)
    pieces = F.size(parts)
    colon_form = F.when(
        (pieces == 2) | (pieces == 3),
        F.struct(F.get(parts, 0).alias("term"), F.get(parts, 1).alias("crn")),
    )
    canonical = F.when(
        sis_section_id.rlike(_CANONICAL_SECTION_ID),
        F.struct(
            F.regexp_extract(sis_section_id, _CANONICAL_SECTION_ID, 1).alias("term"),
            F.regexp_extract(sis_section_id, _CANONICAL_SECTION_ID, 2).alias("crn"),
        ),
    )
    return (
        F.when(sis_section_id.isNull() | (sis_section_id == ""), F.lit(None))
        .when(F.contains(sis_section_id, F.lit(":")), colon_form)
        .otherwise(canonical)
    )
