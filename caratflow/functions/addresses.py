"""Visitor address text: validation and a sortable fixed-width form.

Valid addresses are IPv4 dotted quads (four decimal parts 0-255, digits
only) and IPv6 text (eight hex groups, or a form shortened with ``::``).
Nothing is trimmed.  Each valid address maps to its family and a lower-case
hex string of fixed width (8 digits for IPv4, 32 for IPv6), so comparing two
addresses of one family as strings compares them as numbers.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|0[0-9]{1,2})"
IPV4_TEXT = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"
_G = r"[0-9A-Fa-f]{1,4}"
IPV6_FULL = rf"^{_G}(:{_G}){{7}}\z"
IPV6_SHORT = rf"^({_G}(:{_G})*)?::({_G}(:{_G})*)?\z"


def _ipv4_hex(c: Column) -> Column:
    parts = F.split(c, r"\.")
    return F.lower(F.concat(*[F.lpad(F.hex(parts[i].cast("int")), 2, "0") for i in range(4)]))


def _groups(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ":"))


def _ipv6_hex(c: Column) -> Column:
    halves = F.split(c, "::", 2)
    head = F.when(F.size(halves) == 2, _groups(halves[0])).otherwise(F.split(c, ":"))
    tail = F.when(F.size(halves) == 2, _groups(halves[1])).otherwise(F.array().cast("array<string>"))
    fill = F.array_repeat(F.lit("0"), F.lit(8) - F.size(head) - F.size(tail))
    groups = F.concat(head, fill, tail)
    return F.lower(F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), ""))


def address_family(col: Column | str) -> Column:
    """4, 6, or NULL when the text is not a valid address."""
    c = F.col(col) if isinstance(col, str) else col
    short_ok = (c.rlike(IPV6_SHORT)
                & (F.size(F.split(c, "::", -1)) == 2)
                & (F.size(F.filter(F.split(c, "[:]+"), lambda g: g != "")) <= 7))
    return (F.when(c.rlike(IPV4_TEXT), F.lit(4))
            .when(c.rlike(IPV6_FULL) | short_ok, F.lit(6)))


def address_hex(col: Column | str, family: Column | None = None) -> Column:
    """Fixed-width lower-case hex of a valid address (NULL otherwise)."""
    c = F.col(col) if isinstance(col, str) else col
    fam = address_family(c) if family is None else family
    return F.when(fam == 4, _ipv4_hex(c)).when(fam == 6, _ipv6_hex(c))


def address_error(col: Column | str) -> Column:
    """A short reason why an address cannot be looked up (NULL if it can)."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(address_family(c).isNotNull(), F.lit(None).cast("string"))
            .when(c.isNull() | (c == ""), "empty address")
            .when(c != F.trim(c), "surrounding white space")
            .when(c.rlike(r"^[0-9.]+\z"), "not a valid IPv4 address")
            .when(c.contains(":"), "not a valid IPv6 address")
            .otherwise("not an IP address"))
