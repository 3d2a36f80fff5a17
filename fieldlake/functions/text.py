"""Text helpers: CSV fields of a raw line, header and field-name rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a separating comma: either a double-quoted field with
# doubled quotes inside, or a run of non-comma characters. The line is
# prefixed with a comma so that every field, including an empty line's only
# field, follows one.
# Possessive runs keep the match from recursing, so a field may be of any length.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_raw_fields(line) -> Column:
    """The fields of one CSV line as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_FIELD), 1)


def csv_field_count(line) -> Column:
    """Number of CSV fields in a line; commas inside quotes do not split."""
    return F.size(csv_raw_fields(line))


def csv_fields(line) -> Column:
    """The field values of one CSV line.

    Quoted fields lose their outer quotes and doubled quotes become one; an
    empty field becomes NULL.
    """
    return F.transform(csv_raw_fields(line), _unquote)


def _unquote(x: Column) -> Column:
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(x), F.lit(""))


def normalized_header(name) -> Column:
    """Header rule: lower-case, spaces to '_', '?' removed, outer white space
    stripped ('Preference? Notes' becomes 'preference_notes')."""
    plain = F.replace(F.replace(F.lower(_col(name)), F.lit(" "), F.lit("_")), F.lit("?"), F.lit(""))
    return F.regexp_replace(plain, r"^\s+|\s+$", "")


def normalize_header_name(name: str) -> str:
    """The same header rule for a Python string."""
    return name.lower().replace(" ", "_").replace("?", "").strip()


def snake_case_name(name: str) -> str:
    """camelCase to snake_case: lower-case, '_' before each upper-case run
    ('gbifID' -> 'gbif_id', 'decimalLatitude' -> 'decimal_latitude')."""
    out = []
    prev_upper = False
    for i, ch in enumerate(name):
        upper = ch.isupper()
        if upper and not prev_upper and i > 0:
            out.append("_")
        out.append(ch.lower())
        prev_upper = upper
    return "".join(out)


def snake_case(c) -> Column:
    """The snake_case rule as a column expression."""
    return F.lower(F.regexp_replace(_col(c), r"(?<=.)([A-Z]+)", "_$1"))
