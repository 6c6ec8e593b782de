"""Text rendering of values the way Python prints them, code decoding and CSV lines.

All of it is built from Spark SQL expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mother's race codes and the names the births CSV prints for them (code 39 is spelled
# "Samaon" on purpose, as in the published CSV files); any other code is "Unknown".
MOTHER_RACE_NAMES: dict[int, str] = {
    1: "White",
    2: "Black",
    3: "American Indian",
    4: "Chinese",
    5: "Japanese",
    6: "Hawaiian",
    7: "Filipino",
    18: "Asian Indian",
    28: "Korean",
    39: "Samaon",
    48: "Vietnamese",
}
UNKNOWN_NAME = "Unknown"


def decode_codes(code: Column, names: Mapping[int, str] = MOTHER_RACE_NAMES,
                 default: str = UNKNOWN_NAME) -> Column:
    """Map integer codes to names; NULL or an unlisted code gives ``default``."""
    pairs = []
    for key, value in names.items():
        pairs.extend([F.lit(key).cast("long"), F.lit(value)])
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code.cast("long")), F.lit(default))


def _subnormal_digits(magnitude: Column) -> Column:
    """Every precision tried in turn, for the rare subnormal numbers (fewer digits than normal)."""
    texts = F.transform(F.sequence(F.lit(0), F.lit(16)),
                        lambda p: F.call_function("format_string",
                                                  F.concat(F.lit("%."), p.cast("string"), F.lit("e")), magnitude))
    return F.element_at(F.filter(texts, lambda t: t.cast("double") == magnitude), 1)


def shortest_scientific(magnitude: Column) -> Column:
    """Scientific text of a positive finite double with the fewest digits that read back exactly.

    For normal numbers 15 to 17 significant digits find the shortest form (its trailing zeros are
    dropped later); next to a power of two the 16 digits that read back can be one above the
    closest ones.  Subnormal numbers carry fewer digits, so every precision is tried for them.  NULL, NaN, infinities and zero give NULL (they have fixed
    texts).
    """
    sixteen = F.format_string("%.15e", magnitude)
    above = (F.regexp_replace(F.substring_index(sixteen, "e", 1), r"\.", "").cast("long") + 1).cast("string")
    above = F.concat(F.substr(above, F.lit(1), F.lit(1)), F.lit("."), F.substr(above, F.lit(2)), F.lit("e"), F.substring_index(sixteen, "e", -1))
    shorter = F.when(sixteen.cast("double") == magnitude, sixteen).when(above.cast("double") == magnitude, above)
    normal = F.coalesce(F.when(F.format_string("%.14e", magnitude).cast("double") == magnitude, F.format_string("%.14e", magnitude)),
                        shorter, F.format_string("%.16e", magnitude))
    special = magnitude.isNull() | F.isnan(magnitude) | (magnitude == float("inf")) | (magnitude == 0)
    return (F.when(special, F.lit(None).cast("string"))
            .when(magnitude < F.lit(2.2250738585072014e-308), _subnormal_digits(magnitude))
            .otherwise(normal))


def _digits(scientific: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.substring_index(scientific, "e", 1), r"\.", ""), "0+$", "")


def _exponent(scientific: Column) -> Column:
    return F.substring_index(scientific, "e", -1).cast("int")


def _render(x: Column, digits: Column, exponent: Column) -> Column:
    """Python's layout of a double from its shortest digits and decimal exponent."""
    n_digits = F.length(digits)
    int_len = exponent + 1
    fixed_big = F.when(
        n_digits <= int_len,
        F.concat(digits, F.repeat(F.lit("0"), int_len - n_digits), F.lit(".0")),
    ).otherwise(
        F.concat(F.substr(digits, F.lit(1), int_len), F.lit("."),
                 F.substr(digits, int_len + 1, n_digits - int_len))
    )
    fixed_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    exp_abs = F.abs(exponent)
    exp_text = F.concat(
        F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(exp_abs < 10, F.concat(F.lit("0"), exp_abs.cast("string"))).otherwise(exp_abs.cast("string")),
    )
    scientific = F.concat(
        F.substr(digits, F.lit(1), F.lit(1)),
        F.when(n_digits > 1, F.concat(F.lit("."), F.substr(digits, F.lit(2), n_digits - 1))).otherwise(F.lit("")),
        F.lit("e"),
        exp_text,
    )
    body = (
        F.when((exponent >= 0) & (exponent < 16), fixed_big)
        .when((exponent < 0) & (exponent >= -4), fixed_small)
        .otherwise(scientific)
    )
    sign = F.when(F.startswith(x.cast("string"), F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when(x == 0, F.concat(sign, F.lit("0.0")))
        .otherwise(F.concat(sign, body))
    )


def python_float_str(x: Column) -> Column:
    """Render a double exactly as Python's ``str(float)`` does, as one column expression.

    Shortest round-trip digits; fixed notation for decimal exponents -4 to 15 ('7.5', '8.0',
    '0.0001'), exponent notation otherwise ('1e-05', '1.5e+16'); 'nan', 'inf', '-inf'.  The
    digits are bound once through a one-element array; ``with_python_text`` computes the
    same text in staged projections that stay in generated code, for large tables.
    """
    x = x.cast("double")
    bound = F.transform(F.array(shortest_scientific(F.abs(x))), lambda sci: _render(x, _digits(sci), _exponent(sci)))
    return F.element_at(bound, 1)


def with_python_text(df: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Add text columns rendered the way Python's ``str`` prints values; NULL becomes 'None'.

    ``columns`` maps each output name to ``(source column, kind)`` with kind 'bool', 'int',
    'float' or 'str'.  Floats go through three small projections (shortest digits, then
    digits and exponent, then the layout), so every step compiles to compact code.
    """
    floats = {target: source for target, (source, kind) in columns.items() if kind == "float"}
    staged = df
    if floats:
        staged = staged.withColumns({f"_sci_{t}": shortest_scientific(F.abs(F.col(s).cast("double")))
                                     for t, s in floats.items()})
        staged = staged.withColumns({**{f"_digits_{t}": _digits(F.col(f"_sci_{t}")) for t in floats},
                                     **{f"_exp_{t}": _exponent(F.col(f"_sci_{t}")) for t in floats}})
    rendered = {}
    for target, (source, kind) in columns.items():
        if kind == "float":
            text = _render(F.col(source).cast("double"), F.col(f"_digits_{target}"), F.col(f"_exp_{target}"))
            rendered[target] = F.coalesce(text, F.lit("None"))
        else:
            rendered[target] = python_str(F.col(source), kind)
    temporary = [f"_{part}_{t}" for t in floats for part in ("sci", "digits", "exp")]
    return staged.withColumns(rendered).drop(*temporary)


def python_str(x: Column, kind: str) -> Column:
    """Render a value as Python's ``str`` does; NULL becomes 'None'.

    ``kind`` is 'bool', 'int', 'float' or 'str'.
    """
    if kind == "bool":
        text = F.when(x, F.lit("True")).when(~x, F.lit("False"))
    elif kind == "int":
        text = x.cast("long").cast("string")
    elif kind == "float":
        text = python_float_str(x.cast("double"))
    else:
        text = x.cast("string")
    return F.coalesce(text, F.lit("None"))


def csv_line(fields: Sequence[Column], separator: str = ",") -> Column:
    """Join already-rendered text fields in order, without quoting.

    Render NULLs first (see ``python_str``): ``concat_ws`` would silently skip them.
    """
    return F.concat_ws(separator, *fields)
