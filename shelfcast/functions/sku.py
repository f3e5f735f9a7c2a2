"""Product-key rules as native column expressions.

A SKU reads ``parent(6 digits)-style(4)-colour(3)-size``; the forecast SKU
drops the size. These expressions split, standardise and, when the SKU is
unusable, rebuild keys for a whole fact table without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.text import strip_ws

# Size codes folded into a standard size; anything else is kept upper-cased.
SIZE_TO_XL = ["XXL", "XXXL"]
SIZE_TO_S = ["XS", "XXS", "XXXS", ""]

_DIGITS = "^[0-9]+$"


def sku_pieces(sku: Column) -> Column:
    """The trimmed SKU cut at every hyphen."""
    return F.split(strip_ws(sku), "-", -1)


def split_sku(sku: Column, pieces: Column | None = None) -> dict[str, Column]:
    """Parent, style, colour and size parts of a SKU.

    Null gives null parts; empty text or ``null`` gives empty parts. Otherwise
    the trimmed text splits on ``-``: two to four pieces fill from the left,
    any other count puts the whole text in the parent.

    Every part looks at the pieces several times. Over many lines, put ``sku_pieces`` in a column first and pass it as
    ``pieces``, so that each SKU is cut once.
    """
    pieces = sku_pieces(sku) if pieces is None else pieces
    n = F.size(pieces)
    blank = (sku == F.lit("")) | (sku == F.lit("null"))
    regular = n.between(2, 4)

    def part(i: int) -> Column:
        if i == 0:
            value = F.when(regular, F.get(pieces, 0)).otherwise(F.array_join(pieces, "-"))
        else:
            value = F.when(regular & (n > i), F.get(pieces, i)).otherwise(F.lit(""))
        return F.when(sku.isNull(), F.lit(None).cast("string")).when(blank, F.lit("")).otherwise(value)

    return {
        "sku_parent": part(0),
        "sku_style": part(1),
        "sku_colour": part(2),
        "sku_size": part(3),
    }


def forecast_sku(parent: Column, style: Column, colour: Column) -> Column:
    """Size-free key ``parent-style-colour``; both hyphens stay when parts are empty."""
    return F.concat(parent, F.lit("-"), style, F.lit("-"), colour)


def normalize_size(size: Column) -> Column:
    """Trimmed, upper-cased size with XXL/XXXL folded to XL and XS-like or empty to S."""
    s = F.upper(strip_ws(size))
    return (
        F.when(s.isin(*SIZE_TO_XL), F.lit("XL"))
        .when(s.isin(*SIZE_TO_S), F.lit("S"))
        .otherwise(s)
    )


def _standard_parts(text: Column) -> Column:
    """Struct(base, size) of the 6-4-3 standard form, or null when unrecoverable."""
    pieces = F.split(strip_ws(text), "-", -1)
    n = F.size(pieces)
    p0, p1, p2, p3 = (F.get(pieces, i) for i in range(4))
    exact = p0.rlike("^[0-9]{6}$") & p1.rlike("^[0-9]{4}$") & p2.rlike("^[0-9]{3}$")
    base_exact = F.concat_ws("-", p0, p1, p2)
    digit_pieces = F.filter(pieces, lambda x: x.rlike(_DIGITS))
    padded = F.concat_ws(
        "-",
        F.lpad(F.get(digit_pieces, 0), 6, "0"),
        F.lpad(F.get(digit_pieces, 1), 4, "0"),
        F.lpad(F.get(digit_pieces, 2), 3, "0"),
    )
    return (
        F.when((n == 4) & exact & (F.length(p3) <= 3), F.struct(base_exact.alias("base"), normalize_size(p3).alias("size")))
        .when((n == 3) & exact, F.struct(base_exact.alias("base"), F.lit("S").alias("size")))
        .when(F.size(digit_pieces) >= 3, F.struct(padded.alias("base"), F.lit("S").alias("size")))
    )


def standard_sku(text: Column) -> Column:
    """SKU forced to ``ddddddd-dddd-ddd-SIZE`` form, or null."""
    p = _standard_parts(text)
    return F.when(p.isNotNull(), F.concat(p["base"], F.lit("-"), p["size"]))


def standard_forecast_sku(text: Column) -> Column:
    """Size-free standard form, or null."""
    return _standard_parts(text)["base"]


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit("")) & (c != F.lit("null"))


def md5_mod(text: Column, modulus: int) -> Column:
    """MD5 digest of the UTF-8 text read as an unsigned 128-bit integer, modulo ``modulus``.

    Horner's rule over four 32-bit words keeps every step inside a long.
    """
    digest = F.md5(text)
    acc = F.lit(0).cast("long")
    for i in range(4):
        word = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        acc = (acc * F.lit(1 << 32) + word) % F.lit(modulus)
    return acc


def recover_sku(style: Column, colour: Column, internal_id: Column, style_colour_code: Column) -> Column:
    """Struct(recovered_sku, rule): a plausible SKU rebuilt from other line fields.

    First hit wins: (1) the colour field holding a SKU; (2) a sized SKU inside
    the internal id; (3) the style-colour code when it holds a hyphen; (4) the
    code joined to the style; (5) an unsized SKU inside the internal id plus
    ``-S``; (6) a stable MD5 surrogate of style and colour plus ``-S``.
    """
    colour_ok = _present(colour)
    style_ok = _present(style)
    code_ok = _present(style_colour_code)
    id_ok = _present(internal_id)
    r1 = F.when(colour_ok & (F.size(F.split(colour, "-", -1)) >= 3), standard_sku(colour))
    r2 = F.when(id_ok, F.nullif(F.regexp_extract(internal_id, r"\d{6}-\d{4}-\d{3}-[A-Z]{2,3}", 0), F.lit("")))
    both = style_ok & code_ok
    r3 = F.when(both & style_colour_code.contains("-"), standard_sku(style_colour_code))
    r4 = F.when(both, standard_sku(F.concat(style_colour_code, F.lit("-"), style)))
    found5 = F.nullif(F.regexp_extract(internal_id, r"\d{6}-\d{4}-\d{3}", 0), F.lit(""))
    r5 = F.when(id_ok & found5.isNotNull(), F.concat(found5, F.lit("-S")))
    s = F.when(style_ok, style).otherwise(F.lit(""))
    c = F.when(colour_ok, colour).otherwise(F.lit(""))
    r6 = F.concat_ws(
        "-",
        F.lpad(md5_mod(F.concat(s, c), 10**6).cast("string"), 6, "0"),
        F.lpad(md5_mod(s, 10**4).cast("string"), 4, "0"),
        F.lpad(md5_mod(c, 10**3).cast("string"), 3, "0"),
        F.lit("S"),
    )
    rules = [r1, r2, r3, r4, r5]
    out = F.when(rules[0].isNotNull(), F.struct(rules[0].alias("recovered_sku"), F.lit(1).alias("rule")))
    for i, r in enumerate(rules[1:], start=2):
        out = out.when(r.isNotNull(), F.struct(r.alias("recovered_sku"), F.lit(i).alias("rule")))
    return out.otherwise(F.struct(r6.alias("recovered_sku"), F.lit(6).alias("rule")))
