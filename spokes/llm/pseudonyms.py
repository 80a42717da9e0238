"""Personal data replaced by pseudonyms of the same format.

A keyed Feistel network permutes all values of a format among themselves.
So equal values get equal pseudonyms in every document, different values
stay different, and a card number, an address or a date stays a valid one.
Digits that fail validation (a wrong check digit, a 31st of February) are no
personal data and stay. Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
# kind -> pattern; earlier kinds win where two start at the same place.
FORMATS = {
    "email": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)++",
    "address": rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])",
    "date": r"(?<![0-9-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])",
    "phone": r"(?<![0-9+])\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}|[ .-]?[0-9](?:[ .-]?[0-9]{2}){4})(?![0-9])",
    "local": r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}(?![0-9-])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9])(?:[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{5}|[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7})(?![0-9])",
}
# Calling codes of one and two digits; all others have three.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
ANY = "|".join(f"(?:{p})" for p in FORMATS.values())
# Dates are permuted within these days; their number is DATE_SIDES multiplied.
FIRST_DATE, DATE_SIDES = "1900-01-01", (270, 271)


def permuted(left: Column, right: Column, sides: tuple[Column, Column], key: str, kind: str | Column) -> Column:
    """A keyed permutation of pairs (left, right) below ``sides``, as a struct (a, b)."""
    kind = F.lit(kind) if isinstance(kind, str) else kind

    def turn(state: Column, i: Column) -> Column:
        side = F.when(i % 2 == 0, sides[0]).otherwise(sides[1])
        digest = F.substring(F.sha2(F.concat_ws(":", F.lit(key), kind, i, state["b"]), 256), 1, 15)
        return F.struct(state["b"].alias("a"),
                        F.pmod(state["a"] + F.conv(digest, 16, 10).cast("bigint"), side).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(left.alias("a"), right.alias("b")), turn)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the digit strings of each length (2 to 36 digits)."""
    n = F.length(digits)
    u = F.floor(n / 2).cast("int")
    sides = tuple(F.rpad(F.lit("1"), size + 1, "0").cast("bigint") for size in (u, n - u))
    out = permuted(F.substring(digits, F.lit(1), u).cast("bigint"), F.substring(digits, u + 1, n - u).cast("bigint"),
                   sides, key, F.concat_ws("-", F.lit(kind), n))
    return F.concat(F.lpad(out["a"].cast("string"), u, "0"), F.lpad(out["b"].cast("string"), n - u, "0"))


def check_sum(digits: Column) -> Column:
    """The sum modulo 10 of digits in which every other one, from the last on, counts twice (Luhn)."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(
        d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, d: a + d) % 10


def _filled(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced by ``digits`` in order."""
    done = F.aggregate(F.split(template, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), lambda s, c: F.when(
        c.rlike("^[0-9]$"), F.struct(F.concat(s["text"], F.substring(digits, s["next"], F.lit(1))).alias("text"),
                                     (s["next"] + 1).alias("next"))
    ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))))
    return done["text"]


def _is_kind(value: Column, *kinds: str) -> Column:
    return value.rlike("|".join(f"^(?:{FORMATS[kind]})$" for kind in kinds))


def is_valid(value: Column) -> Column:
    """Whether a matched value is a real date, or has the right check digit if it is like a card number."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(_is_kind(value, "card"), check_sum(F.concat(digits, F.lit("0"))) == 0)
            .when(_is_kind(value, "date"), F.try_to_date(value, "yyyy-MM-dd").isNotNull()).otherwise(True))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one valid value."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    moved = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    card = F.concat(moved, F.pmod(-check_sum(moved), F.lit(10)).cast("string"))
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("bigint"))
    pair = permuted(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (F.lit(65536), F.lit(65536)), key, "address")
    address = F.concat_ws(".", F.floor(pair["a"] / 256), pair["a"] % 256, F.floor(pair["b"] / 256), pair["b"] % 256)
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DATE).cast("date")).cast("bigint")
    moved_day = permuted(F.floor(day / DATE_SIDES[1]), day % DATE_SIDES[1], tuple(map(F.lit, DATE_SIDES)), key, "date")
    date = F.date_add(F.lit(FIRST_DATE).cast("date"), (moved_day["a"] * DATE_SIDES[1] + moved_day["b"]).cast("int")).cast("string")
    name = F.substring(F.sha2(F.concat_ws(":", F.lit(key), F.lower(value)), 256), 1, 12)

    # The same number has the same pseudonym in every notation, with or without its country code.
    plain = F.regexp_replace(value, "[^0-9+]", "")
    number = F.regexp_replace(plain, COUNTRY, "")
    country = F.substring(plain, F.lit(2), F.length(plain) - F.length(number) - 1)
    phone = _filled(value, F.concat(F.when(value.startswith("+"), country).otherwise(""), permuted_digits(number, key, "phone")))
    return (F.when(_is_kind(value, "email"), F.concat(name, F.lit("@"), F.substring_index(value, "@", -1)))
            .when(_is_kind(value, "address"), address)
            .when(_is_kind(value, "date"), date)
            .when(_is_kind(value, "phone", "local"), phone)
            .when(_is_kind(value, "social"), _filled(value, permuted_digits(digits, key, "social")))
            .otherwise(_filled(value, card)))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``.

    Found are email and network addresses, ISO dates, phone, social security
    and card numbers. The country code of a phone number and the domain of an
    email address stay. So do digits that only look like a date or a card
    number. A null text stays null with 0 replaced. A column ``n_replaced``
    of ``docs`` is replaced. Repeated rows are changed alike, and an empty
    table gives an empty result. ``key`` decides the pseudonyms;
    who has it can undo those of numbers and dates.
    """
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    between = F.split("text", ANY, -1)
    mixed = F.zip_with(between, F.transform(found, lambda v: F.when(is_valid(v), pseudonym(v, key)).otherwise(v)), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return (docs.withColumn("n_replaced", F.coalesce(F.size(F.filter(found, is_valid)), F.lit(0)))
            .withColumn("text", F.when(F.col("n_replaced") > 0, F.array_join(mixed, "")).otherwise(F.col("text"))))
