"""Reading locale-formatted text into exact types, without raising on bad input.

Spark 4 runs in ANSI mode, where ``cast`` and ``to_date`` throw on bad text.
Quality rules expect unreadable values to become NULL, so the ``try_`` forms
are used throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions._col import as_col


def decimal_from_text(
    text: Column | str,
    precision: int = 18,
    scale: int = 2,
    thousands_separator: str | None = None,
) -> Column:
    """Amount text with a decimal comma as ``decimal(precision, scale)``.

    Every comma becomes a decimal point, surrounding blanks are ignored, an
    optional sign and exponent are accepted, and the value is rounded half away
    from zero. Text that does not read as a finite number, or that needs more
    integer digits than the type holds, gives NULL. Only ASCII digits count.

    No thousands separator is understood unless one is given: by default
    ``1.234,56`` is NULL and ``1.234`` is 1.23.
    """
    raw = as_col(text)
    if thousands_separator is not None:
        raw = F.replace(raw, F.lit(thousands_separator), F.lit(""))
    dotted = F.replace(raw, F.lit(","), F.lit("."))
    target = f"decimal({precision},{scale})"
    # Spark counts a large exponent as integer digits even when the mantissa is
    # zero ("0e40" would overflow); a zero is zero whatever its exponent. The
    # pattern is only tried on text the cast rejected.
    zero = dotted.rlike("^\\s*[+-]?(0+\\.?0*|\\.0+)([eE][+-]?[0-9]+)?\\s*$")
    read = F.coalesce(dotted.try_cast(target), F.when(zero, F.lit(0).cast(target)))
    # as many bytes as characters: ASCII only, so other scripts' digits are not read
    return F.when(F.octet_length(dotted) == F.length(dotted), read)


def date_from_text(text: Column | str) -> Column:
    """Text written exactly as ``yyyy-MM-dd`` naming a real day, else NULL.

    Padding, one-digit months, other separators and time parts all give NULL.
    """
    raw = as_col(text)
    # the length test also rejects a trailing line break, which "$" would allow
    shaped = (F.length(raw) == 10) & raw.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(raw, "yyyy-MM-dd"))


def all_ascii_digits(text: Column | str) -> Column:
    """True when the text is non-null, non-empty and made only of 0-9; never NULL."""
    raw = as_col(text)
    return F.coalesce(
        (F.length(raw) > 0) & (F.length(F.translate(raw, "0123456789", "")) == 0),
        F.lit(False),
    )


def only_digits(text: Column | str) -> Column:
    """The text with every character other than ASCII 0-9 removed."""
    return F.regexp_replace(as_col(text), "[^0-9]", "")
