"""Service addresses: the one-line street address, its case-blind key and a normalized key."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def service_address(number: Column, directional: Column, name: Column) -> Column:
    """Trimmed number, directional and name joined by single spaces, then trimmed again.

    NULL when any part is NULL. An empty directional leaves two spaces inside the address, and a wholly
    blank street line gives ''. Only ASCII spaces are trimmed.
    """
    return F.trim(F.concat(F.trim(number), F.lit(" "), F.trim(directional), F.lit(" "), F.trim(name)))


def address_key(serv_addr: Column) -> Column:
    """The address compared without regard to case; two lots share an address when their keys are equal."""
    return F.upper(serv_addr)


@pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC composition, so a composed and a decomposed letter compare equal."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


# Whole-word spellings folded to one form by the normalized key.
DIRECTIONALS = {"NORTH": "N", "SOUTH": "S", "EAST": "E", "WEST": "W"}
STREET_SUFFIXES = {
    "STREET": "ST", "AVENUE": "AVE", "BOULEVARD": "BLVD", "DRIVE": "DR",
    "COURT": "CT", "LANE": "LN", "ROAD": "RD", "CIRCLE": "CIR",
}


def clean_part(part: Column) -> Column:
    """NFC, upper case, every character other than a letter, digit or space made a space, spaces collapsed."""
    text = F.upper(nfc(part))
    text = F.regexp_replace(text, r"[^\p{L}\p{Nd} ]", " ")
    return F.trim(F.regexp_replace(text, " {2,}", " "))


def normalized_key(number: Column, directional: Column, name: Column) -> Column:
    """Address key that reconciles case, punctuation, spacing, suffix spellings and Unicode forms.

    The directional NORTH, SOUTH, EAST or WEST becomes its letter, and a last word of the street name
    such as BOULEVARD becomes its abbreviation. The non-empty parts are joined by single spaces. NULL
    when the number or the name is NULL, or when both are empty; a NULL directional counts as empty.
    """
    num = clean_part(number)
    dirn = F.coalesce(clean_part(directional), F.lit(""))
    dirn = F.coalesce(F.create_map(*[F.lit(x) for kv in DIRECTIONALS.items() for x in kv])[dirn], dirn)
    street = clean_part(name)
    for word, short in STREET_SUFFIXES.items():
        street = F.regexp_replace(street, f"(^| ){word}$", f"$1{short}")
    parts = F.filter(F.array(num, dirn, street), lambda p: p != F.lit(""))
    return F.when(number.isNotNull() & name.isNotNull() & ((num != "") | (street != "")),
                  F.array_join(parts, " "))
