"""Format-preserving pseudonyms for personal data, by built-in Spark functions alone.

Card, phone and social security numbers, IP addresses, dates and the names in mail addresses are
replaced by others of the same format. A keyed Feistel network permutes the values of a format:
equal values get equal pseudonyms in every document, different values never meet, and only the
key's owner can link a pseudonym to its value. A number is replaced only if it is valid: a card
number needs the right check digit, and gets the right one again; a date must exist.

One projection does it all. Texts aren't shuffled, and texts without such values pass unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import let

_START, _END = r"(?<![\p{L}\p{N}_])", r"(?![\p{L}\p{N}_])"
_NAME = r"[\p{L}\p{N}_%+-]{1,64}+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|\d?\d)"

#: A digit behind others of a phone number, in any grouping; brackets only close behind the country code.
_NEXT = r"[ ./-]?(?:(?<=\+\d{1,3}[ ./-]?)\((?=\d{1,5}\)))?\d(?:(?<=\(\d{1,5})\))?"
#: Phone numbers with a country code of 7 to 15 digits, then national ones with a leading 0, then without.
#: Those of a fixed form come first, so that a number behind them isn't taken as a part.
_PHONES = [
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}", rf"\+\d(?:{_NEXT}){{6,14}}",
    r"(?<!\d[.,:/-])(?:0[1-9](?:[ .-]?\d\d){4}|0[1-9](?:[ ./-]?\d){7,10}|00[1-9](?:[ ./-]?\d){6,14})", r"\(0[1-9]\d{0,4}\)(?:[ ./-]?\d){5,9}",
    r"\(\d{3}\) ?\d{3}[ .-]\d{4}", r"\d{3}([ .-])\d{3}\3\d{4}",
]

#: Where two kinds match at the same place, the first one counts.
PATTERNS = {
    "mail": rf"(?<![\p{{L}}\p{{N}}_%+-]){_NAME}(?:\.{_NAME}){{0,15}}+@(?:[A-Za-z0-9-]{{1,63}}\.)+[A-Za-z]{{2,}}",
    "card": _START + r"(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}([ -])\d{6}\2\d{5})" + _END,
    "ssn": _START + r"\d{3}-\d\d-\d{4}" + _END,
    "ip": rf"(?<![\p{{L}}\p{{N}}_.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\p{{L}}\p{{N}}_]|\.\d)",
    "date": _START + r"(?:\d{4}-\d\d-\d\d(?=T\d\d:)|(?:\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}|(?<!\d\.)\d\d?\.\d\d?\.\d{4}(?!\.\d))" + _END + ")",
    "phone": rf"(?<![\p{{L}}\p{{N}}_+])(?:{'|'.join(_PHONES)})" + _END,
}
ANY = "|".join(PATTERNS.values())

#: Turns of the network, an even number; each changes one half by a keyed hash of the other.
TURNS = 8
#: Country codes of phone numbers; those not listed have three digits.
COUNTRY_CODE = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Dates from this one on for 250 * 292 days (into 2099) are exchanged with each other, as are those of
#: each other such period between the years 101 and 9894.
FIRST_DAY, DAY_HALVES, PERIODS = "1900-01-01", (250, 292), (-9, 39)


def _hash(key: str, *parts: Column) -> Column:
    """A number below 2^60 from the key and the parts."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256), 1, 15), 16, 10).cast("long")


def permuted(number: Column, high: Column, low: Column, key: str) -> Column:
    """`number`, of 0 to high * low - 1, exchanged with another of that range, one to one.

    The number is a digit of base `high` and one of base `low`. Turn by turn, a keyed hash of one
    digit is added to the other. Each turn can be undone, so no two numbers become one.
    """
    start = F.struct(F.expr("0L").alias("a"), F.expr("0L").alias("b"), high.cast("long").alias("m"), low.cast("long").alias("n"))
    start = start.withField("a", F.floor(number / low).cast("long")).withField("b", F.pmod(number, low).cast("long"))

    def turn(s: Column, k: Column) -> Column:
        moved = F.pmod(s["a"] + _hash(key, k, s["b"]) % s["m"], s["m"])
        return F.struct(s["b"].alias("a"), moved.alias("b"), s["n"].alias("m"), s["m"].alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TURNS)), start, turn, lambda s: s["a"] * s["n"] + s["b"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _permuted_digits(digits: Column, key: str) -> Column:
    """Up to 18 digits exchanged with as many others."""
    low = F.floor(F.length(digits) / 2)
    power = lambda n: F.rpad(F.lit("1"), n.cast("int") + 1, "0").cast("long")
    return F.lpad(permuted(digits.cast("long"), power(F.length(digits) - low), power(low), key).cast("string"), F.length(digits), "0")


def _refilled(value: Column, digits: Column) -> Column:
    """`value` with its digits replaced, in order, by `digits`."""
    def step(s: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(F.concat(s["out"], F.when(is_digit, F.substr(digits, s["at"], F.lit(1))).otherwise(c)).alias("out"),
                        (s["at"] + is_digit.cast("int")).alias("at"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), step, lambda s: s["out"])


def check_sum(digits: Column) -> Column:
    """The sum that is a multiple of ten in a valid card number."""
    def weighed(c: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, c.cast("int")).when(c > "4", c.cast("int") * 2 - 9).otherwise(c.cast("int") * 2)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighed), F.lit(0), lambda a, x: a + x)


def _card(value: Column, key: str) -> Column:
    """Permutes all but the first digit (the card's network) and the check digit."""
    def other(digits: Column) -> Column:
        inner = _permuted_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), key)
        body = F.concat(F.substr(digits, F.lit(1), F.lit(1)), inner)
        whole = let(body, lambda b: F.concat(b, F.pmod(-check_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(check_sum(digits) % 10 == 0, _refilled(value, whole))

    return let(_digits(value), other)


def _phone(value: Column, key: str) -> Column:
    """Permutes the number behind the country code and the 0 of national calls.

    So all spellings of a number, in any grouping, with + or 00 or as a national call, stay linked.
    """
    code = F.regexp_extract(value, rf"^(?:(?:\+|00){COUNTRY_CODE}(?:[ .-]?\(0\))?|\(?0)?", 0)
    rest = F.substr(value, F.length(code) + 1)
    return F.concat(code, let(rest, lambda r: _refilled(r, _permuted_digits(_digits(r), key))))


def _ssn(value: Column, key: str) -> Column:
    """Areas 001 to 899 but 666, groups 01 to 99 and serials 0001 to 9999 are valid."""
    area, group, serial = (F.split_part(value, F.lit("-"), F.lit(k)).cast("long") for k in (1, 2, 3))
    number = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1

    def written(n: Column) -> Column:
        place = F.floor(n / (99 * 9999)).cast("int")
        return F.format_string("%03d-%02d-%04d", place + 1 + (place >= 665).cast("int"), F.floor(n / 9999) % 99 + 1, n % 9999 + 1)

    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, let(permuted(number, F.lit(898 * 99), F.lit(9999), key), written))


def _ip(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda n, octet: n * 256 + octet.cast("long"))
    written = lambda n: F.concat_ws(".", *[(F.shiftright(n, k) % 256).cast("string") for k in (24, 16, 8, 0)])
    return let(permuted(number, F.lit(1 << 16), F.lit(1 << 16), key), written)


def _date(value: Column, key: str) -> Column:
    """A date that ends with the year is read day first, or else month first; its pseudonym likewise."""
    def other(date: Column, form: str) -> Column:
        number = F.datediff(F.try_to_date(date, form), F.lit(FIRST_DAY).cast("date"))
        days = DAY_HALVES[0] * DAY_HALVES[1]
        period = F.floor(number / days).cast("int")
        moved = permuted(F.pmod(number, F.lit(days)), *map(F.lit, DAY_HALVES), key).cast("int") + period * days
        return F.when(period.between(*PERIODS), F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), moved), form))

    mark = F.regexp_extract(value, "[./-]", 0)
    day, month, year = (F.split_part(F.translate(value, ".-", "//"), F.lit("/"), F.lit(k)) for k in (1, 2, 3))
    padded = F.concat_ws("/", F.lpad(day, 2, "0"), F.lpad(month, 2, "0"), year)
    moved = F.coalesce(other(padded, "dd/MM/yyyy"), other(padded, "MM/dd/yyyy"))
    short = (F.length(day) < 2) | (F.length(month) < 2)
    return F.when(F.length(day) == 4, other(value, "yyyy-MM-dd")).otherwise(
        F.replace(F.when(short, F.regexp_replace(moved, r"\b0", "")).otherwise(moved), F.lit("/"), mark))


def _mail(value: Column, key: str) -> Column:
    """Moves the name's letters within a to z or A to Z and its digits within 0 to 9.

    The name's halves take turns: one half's characters move by a keyed hash of the other half.
    Other characters and the domain stay.
    """
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    half = F.ceil(F.length(name) / 2).cast("int")

    def moved(text: Column, other: Column, turn: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            by = _hash(key, turn, i, domain, other)
            within = lambda first, size: F.char(F.lit(ord(first)) + F.pmod(F.ascii(c) - ord(first) + by, F.lit(size)))
            return F.when(c.between("a", "z"), within("a", 26)).when(c.between("A", "Z"), within("A", 26)).when(c.between("0", "9"), within("0", 10)).otherwise(c)

        return F.array_join(F.transform(F.split(text, ""), one), "")

    start = F.struct(F.substr(name, F.lit(1), half).alias("a"), F.substr(name, half + 1).alias("b"))
    turn = lambda s, k: F.struct(s["b"].alias("a"), moved(s["a"], s["b"], k).alias("b"))
    return F.concat(F.aggregate(F.sequence(F.lit(1), F.lit(TURNS)), start, turn, lambda s: F.concat(s["a"], s["b"])), F.lit("@"), domain)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that PATTERNS found; NULL if it isn't valid and stays."""
    makers = {"mail": _mail, "card": _card, "ssn": _ssn, "ip": _ip, "date": _date, "phone": _phone}
    # Each kind by itself, so back references count from its own first group.
    alone = {"card": PATTERNS["card"], "phone": PATTERNS["phone"].replace(r"\3", r"\1")}
    choice = F.lit(None).cast("string")
    for kind in reversed(makers):
        choice = F.when(value.rlike(f"^(?:{alone.get(kind, PATTERNS[kind])})$"), makers[kind](value, f"{key}/{kind}")).otherwise(choice)
    return choice


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """All rows and columns of `docs` with the text's personal data replaced.

    Adds `pseudonyms`, the number of values replaced (0 for a NULL text, which stays NULL), in
    place of a column of that name if there is one. `key` is a secret; runs with the same key
    give the same pseudonyms.
    """
    text = F.col(text_column)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    given = docs.withColumn("pseudonyms", F.when(F.size(found) > 0, F.transform(found, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))))
    replaced = F.zip_with(F.split(text, ANY, -1), "pseudonyms", lambda gap, v: F.concat(gap, F.coalesce(v["new"], v["old"], F.lit(""))))
    return given.withColumn(text_column, F.when(F.col("pseudonyms").isNull(), text).otherwise(F.array_join(replaced, ""))).withColumn(
        "pseudonyms", F.coalesce(F.size(F.filter("pseudonyms", lambda v: v["new"].isNotNull())), F.lit(0)))
