"""Display text: card figures, percentages, location labels and plain decimals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def format_quantity(column: Column | str, prefix: str = "", suffix: str = "") -> Column:
    """Truncate toward zero and add comma thousands separators: ``1,234 m``.

    The cast to long truncates; ``format_number`` on the double would round.
    Doubles beyond a long have no fraction and are formatted as they are.
    """
    whole = F.coalesce(F.format_number(_c(column).try_cast("long"), 0), F.format_number(_c(column), 0))
    return F.concat(F.lit(prefix), whole, F.lit(suffix))


def format_percent(column: Column | str, digits: int = 1) -> Column:
    """Fixed decimals and a percent sign, rounding the exact binary value half to even.

    ``format_number`` rounds the exact double (6.25 -> 6.2, 0.35 -> 0.3) as the
    dashboard's ``:.1f`` does; its grouping commas are removed again.
    """
    fixed = F.regexp_replace(F.format_number(_c(column), digits), ",", "")
    return F.concat(fixed, F.lit("%"))


def location_label(
    regency: Column | str = "regency", district: Column | str = "district", village: Column | str = "village"
) -> Column:
    """``regency - district - village`` with 0 for a missing part."""
    parts = [F.coalesce(_c(c), F.lit("0")) for c in (regency, district, village)]
    return F.concat_ws(" - ", *parts)


def with_decimal_text(df: DataFrame, outputs: dict[str, str]) -> DataFrame:
    """Add, for each ``{output: source}``, the shortest round-trip decimal text of a double.

    The text is laid out as Python's ``repr`` lays it out: at least one fraction
    digit (``-6.5``, ``107.0``); exponent form (``1e-05``, ``1.5e+16``) only below
    1e-04 or from 1e16 in magnitude.  It is built from Spark's double-to-text
    cast and re-laid out with string functions, so it runs in the JVM.  Where
    the cast prints more than 15 significant digits the 15-, 16- and 17-digit
    forms are tried in turn and the first that reads back as the same double
    wins, which keeps the digits shortest.  The work is split into a few
    stacked projections, each doing one step for every output, so each step
    is computed once per value.

    Fast path: from 1e-3 to 1e7 in magnitude the cast already prints the same
    text, unless it printed more than 15 digits or a needless trailing zero
    (the old JDK's non-shortest forms); only the other values take the
    re-layout steps.
    """
    tmp = "__decimal_text_"
    items = list(outputs.items())

    def t(i: int, name: str) -> Column:
        return F.col(f"{tmp}{i}_{name}")

    def stage(build) -> None:
        nonlocal df
        df = df.withColumns({f"{tmp}{i}_{name}": col for i, (_, src) in enumerate(items) for name, col in build(i, F.col(src)).items()})

    stage(lambda i, x: {"java": x.cast("string")})

    def fast_path(i: int, x: Column) -> dict[str, Column]:
        java = t(i, "java")
        plain_range = (F.abs(x) >= F.lit(1e-3)) & (F.abs(x) < F.lit(1e7))
        tidy = (F.length(java) <= 17) & (~java.endswith("0") | java.endswith(".0"))
        return {"fast": F.coalesce(plain_range & tidy, F.lit(False))}

    stage(fast_path)

    def slow(i: int, expr: Column) -> Column:
        return F.when(~t(i, "fast"), expr)

    stage(lambda i, x: {"body": slow(i, F.ltrim(t(i, "java"), F.lit("-")))})

    def digits_and_exponent(i: int, x: Column) -> dict[str, Column]:
        b = t(i, "body")
        sci_form = b.contains("E")
        int_part = F.substring_index(b, ".", 1)
        frac_part = F.substring_index(b, ".", -1)
        frac_stripped = F.ltrim(frac_part, F.lit("0"))
        digits0 = F.rtrim(
            F.when(sci_form, F.replace(F.substring_index(b, "E", 1), F.lit("."), F.lit("")))
            .when(int_part != "0", F.concat(int_part, frac_part))
            .otherwise(frac_stripped),
            F.lit("0"),
        )
        exp0 = (
            F.when(sci_form, F.substring_index(b, "E", -1).cast("int"))
            .when(int_part != "0", F.length(int_part) - 1)
            .otherwise(F.length(frac_stripped) - F.length(frac_part) - 1)
        )
        return {"d0": slow(i, digits0), "e0": slow(i, exp0)}

    stage(digits_and_exponent)

    def shorter_candidate(i: int, x: Column) -> dict[str, Column]:
        # Only for long digit strings: %.Ne keeps N+1 significant digits.
        long_digits = F.length(t(i, "d0")) > 15
        cands = {n: F.format_string(f"%.{n - 1}e", F.abs(x)) for n in (15, 16, 17)}
        chosen = (
            F.when(~long_digits, F.lit(None).cast("string"))
            .when(cands[15].cast("double") == F.abs(x), cands[15])
            .when(cands[16].cast("double") == F.abs(x), cands[16])
            .otherwise(cands[17])
        )
        return {"cand": slow(i, chosen)}

    stage(shorter_candidate)

    def final_digits(i: int, x: Column) -> dict[str, Column]:
        cand = t(i, "cand")
        return {
            "d": F.when(cand.isNull(), t(i, "d0")).otherwise(
                F.rtrim(F.replace(F.substring_index(cand, "e", 1), F.lit("."), F.lit("")), F.lit("0"))
            ),
            "e": F.when(cand.isNull(), t(i, "e0")).otherwise(F.substring_index(cand, "e", -1).cast("int")),
        }

    stage(final_digits)

    def laid_out(i: int, x: Column) -> Column:
        d, e = t(i, "d"), t(i, "e")
        n = F.length(d)
        int_digits = F.when(
            e >= 0,
            F.when(n <= e + 1, F.concat(d, F.repeat(F.lit("0"), e + 1 - n))).otherwise(F.substr(d, F.lit(1), e + 1)),
        ).otherwise(F.lit("0"))
        frac_digits = F.when(
            e >= 0, F.when(n <= e + 1, F.lit("0")).otherwise(F.substr(d, e + 2, n))
        ).otherwise(F.concat(F.repeat(F.lit("0"), -e - 1), d))
        plain = F.concat(int_digits, F.lit("."), frac_digits)
        mantissa = F.when(
            n > 1, F.concat(F.substr(d, F.lit(1), F.lit(1)), F.lit("."), F.substr(d, F.lit(2), n))
        ).otherwise(d)
        abs_exp = F.abs(e).cast("string")
        exponent = F.concat(
            F.lit("e"),
            F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
            F.when(F.abs(e) < 10, F.concat(F.lit("0"), abs_exp)).otherwise(abs_exp),
        )
        text = F.when((e >= -4) & (e < 16), plain).otherwise(F.concat(mantissa, exponent))
        signed = F.concat(F.when(t(i, "java").startswith("-"), F.lit("-")).otherwise(F.lit("")), text)
        return (
            F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("nan"))
            .when(x == F.lit(float("inf")), F.lit("inf"))
            .when(x == F.lit(float("-inf")), F.lit("-inf"))
            .when(x == 0, t(i, "java"))
            .when(t(i, "fast"), t(i, "java"))
            .otherwise(signed)
        )

    df = df.withColumns({out: laid_out(i, F.col(src)) for i, (out, src) in enumerate(items)})
    return df.drop(*[c for c in df.columns if c.startswith(tmp)])
