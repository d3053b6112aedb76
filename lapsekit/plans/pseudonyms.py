"""A copy of the tables without real names and addresses, on which every job still works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDRESSES = {
    "investigators": "email_address", "emails": "emailaddress", "projectemails": "emailaddress", "legacy_projectemails": "emailaddress",
    "delivery_recipients": "emailaddress",
}
NAMES = {"investigators": "name", "irb_submissions": "created_by"}
#: Free text that can hold names and is left out of the copy.
FREE_TEXT = {"deliveries": "error"}
TABLES = tuple(dict.fromkeys([*ADDRESSES, *NAMES, *FREE_TEXT]))
_HEX, _LETTERS = "0123456789abcdef", "abcdefghijklmnop"


def _keyed(secret: str, text: Column) -> Column:
    """64 letters that only a holder of the secret can work out from ``text``.

    The inner hash has a fixed length, so the outer one can't be extended.
    """
    inner = F.sha2(F.concat(F.lit(f"{secret}/inner/"), text), 256)
    return F.translate(F.sha2(F.concat(F.lit(f"{secret}/outer/"), inner), 256), _HEX, _LETTERS)


def _unless_blank(text: Column, replacement: Column) -> Column:
    return F.when(F.trim(text) == "", text).otherwise(replacement)


def name_pseudonym(secret: str, name: Column) -> Column:
    """Another name for each name as stored; NULL and blank ones stay."""
    return _unless_blank(name, F.initcap(F.substring(_keyed(secret, F.concat(F.lit("name/"), name)), 1, 32)))


def address_pseudonym(secret: str, address: Column) -> Column:
    """Another address for each address as stored; NULL and blank ones stay.

    Spellings that differ in case or surrounding spaces keep differing in just
    that: the letters come from the folded address, their case from the address
    as stored, and the spaces around it stay.
    """
    core = F.trim(address)
    folded = F.lower(core)
    letters = F.substring(_keyed(secret, F.concat(F.lit("address/"), folded)), 1, 32)
    # Each letter of the second text decides about the case of one of the first; lower case stays lower.
    pattern = _keyed(secret, F.concat(F.lit("case/"), core))
    cased = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(32)), lambda i: F.when(
        F.substr(pattern, i, F.lit(1)) < "i", F.upper(F.substr(letters, i, F.lit(1)))).otherwise(F.substr(letters, i, F.lit(1)))), "")
    local = F.when(core == folded, letters).otherwise(cased)
    leading = F.length(address) - F.length(F.ltrim(address))
    trailing = F.length(address) - F.length(F.rtrim(address))
    return _unless_blank(address, F.concat(F.repeat(F.lit(" "), leading), local, F.lit("@example.org"), F.repeat(F.lit(" "), trailing)))


def pseudonymised(tables: Mapping[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """Each table with its names and addresses replaced and its free text left out; everything else stays."""
    copies = {}
    for table, rows in tables.items():
        changes = {}
        if table in ADDRESSES:
            changes[ADDRESSES[table]] = address_pseudonym(secret, F.col(ADDRESSES[table]))
        if table in NAMES:
            changes[NAMES[table]] = name_pseudonym(secret, F.col(NAMES[table]))
        if table in FREE_TEXT:
            changes[FREE_TEXT[table]] = F.lit(None).cast("string")
        copies[table] = rows.withColumns(changes)
    return copies
