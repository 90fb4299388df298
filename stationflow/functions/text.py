"""Payload text: decoding, splitting into fields, quoting and encoding.

The wire format is ``id,"name","address",lon,lat,elevation`` in UTF-8.  Name
and address are wrapped in double quotes that stay part of the value after
parsing; a comma separates fields only when an even number of double quotes
follows it up to the end of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field with the comma before it: runs without quotes or commas, and quoted runs.
FIELD = r',((?:[^",]++|"[^"]*+")*+)'

# A whole line as publishers send it: six fields, just the second and third in quotes.
REGULAR_LINE = r'\A[^",]*+,"[^"]*+","[^"]*+",[^",]*+,[^",]*+,[^",]++\z'


def decode_utf8(value: Column) -> Column:
    """Binary payload to text; each ill-formed UTF-8 sequence becomes U+FFFD.

    Null stays null and empty bytes give the empty string.
    """
    return F.make_valid_utf8(value.cast("string"))


def split_fields(line: Column) -> Column:
    """Split a payload line at separating commas, keeping quotes and spaces.

    Empty fields at the end of the list are removed (a line of commas only
    gives an empty list); leading and inner empty fields stay.  Trailing commas
    are always separators, so trimming them first is the same as dropping the
    trailing empty fields after the split.  Quotes pair up from the end of the
    line: if their number is odd, the first one closes a run that began with
    the line, so a quote is put before it and taken off again.
    """
    return split_trimmed(F.rtrim(line, F.lit(",")))


def split_trimmed(trimmed: Column) -> Column:
    """``split_fields`` of a line without trailing commas; it reads ``trimmed`` several times."""
    odd = (F.length(trimmed) - F.length(F.replace(trimmed, F.lit('"'), F.lit("")))) % 2 == 1

    def parts(text: Column) -> Column:
        return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1))

    # Few lines have an odd number of quotes: only these pay for the repair of their first field.
    paired = parts(F.concat(F.lit('"'), trimmed))
    repaired = F.concat(F.array(F.substr(F.get(paired, F.lit(0)), F.lit(2))), F.slice(paired, F.lit(2), F.size(paired)))
    empty = F.array().cast("array<string>")
    return F.when(trimmed == "", empty).when(odd, repaired).otherwise(parts(trimmed))


def quote(text: Column, escape: bool = False) -> Column:
    """Wrap text in double quotes; with ``escape`` inner quotes are doubled first."""
    inner = F.regexp_replace(text, '"', '""') if escape else text
    return F.concat(F.lit('"'), inner, F.lit('"'))


def encode_payload(
    id_text: Column,
    name: Column,
    address: Column,
    lon_text: Column,
    lat_text: Column,
    elevation_text: Column,
    *,
    quote_text: bool = True,
    escape_quotes: bool = False,
) -> Column:
    """Join six fields into a UTF-8 wire payload.

    Nulls are written as empty text so that there are always five separating
    commas.  With ``quote_text`` name and address are wrapped in double quotes
    (inner quotes doubled when ``escape_quotes``); otherwise they are written
    verbatim, for values that already carry their wire quotes.
    """
    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    name_out = quote(text(name), escape_quotes) if quote_text else text(name)
    address_out = quote(text(address), escape_quotes) if quote_text else text(address)
    line = F.concat_ws(
        ",", text(id_text), name_out, address_out, text(lon_text), text(lat_text), text(elevation_text)
    )
    return F.encode(line, "UTF-8")


def strip_wire_quotes(text: Column) -> Column:
    """Remove one outer pair of double quotes and undo doubled inner quotes.

    Only values of at least two characters that begin and end with a double
    quote change; white space, case and everything else are kept.
    """
    wrapped = (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')
    inner = F.substring(text, F.lit(2), F.length(text) - 2)
    return F.when(wrapped, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(text)
