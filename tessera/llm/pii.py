"""Pseudonyms for personal data that keep its format, so that equal values stay linked across documents.

Numbers and dates are permuted by a keyed Feistel network within all values of their format: a card number becomes
another valid card number of as many digits, a date another date written alike. All of it is built from SQL
functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: Days from 1900-01-01 to 2099-12-31 are 17 * 4297, the two halves of the network for dates.
FIRST_DAY, DAY_HALVES = "1900-01-01", (17, 4297)
#: What is looked for, in this order at each place; dates and numbers are then validated.
PATTERNS = {
    "email": r"[A-Za-z0-9À-ɏ._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{24,64}|[0-9A-F]{24,64})(?![0-9A-Za-z])",
    "address": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?[0-9])",
    "date": r"(?<![0-9./-])(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3][0-9]\.[01][0-9]\.(?:19|20)[0-9]{2}|[01][0-9]/[0-3][0-9]/(?:19|20)[0-9]{2})(?![0-9./-]?[0-9])",
}
#: What ends a phone or card number that stands before it.
OTHER = "|".join(PATTERNS.values())
#: What ends a phone number: also the start of a time, fraction or short date, and a grouped card number.
SHORT = rf"{OTHER}|[0-9]{{1,2}}[.,:/][0-9]"
GROUPED_CARD = r"(?:[0-9]{4}(?: [0-9]{4}){3}|[0-9]{4}(?:-[0-9]{4}){3})(?![0-9]|[ -][0-9]{4}(?![0-9]))|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}(?![0-9])"
#: Country codes whose phone numbers have a fixed number of further digits.
PHONE_DIGITS = {10: "1|7|20|30|44|52|57|58|63|90|91|92", 9: "27|31|33|34|40|41|48|51|56|61|66|84|351|380|420", 8: "45|47|65|852"}
PHONE_LENGTHS = "|".join(rf"(?:{codes})(?:(?:[ -](?!{SHORT}))?\(?[0-9]\)?){{{n}}}(?![0-9])" for n, codes in PHONE_DIGITS.items())
PATTERNS |= {
    "phone": rf"(?<![0-9])\+(?:{PHONE_LENGTHS}|[0-9]{{1,3}} ?\(?[0-9]{{2,4}}\)?(?:(?:[ -](?!{SHORT}|{GROUPED_CARD}))?[0-9]{{2,4}}){{2,4}}(?![0-9]))",
    # all neighbouring groups of digits, among which card numbers are then looked for
    "card": rf"(?<![0-9])(?=[0-9](?:[ -]?[0-9]){{12}})[0-9]++(?:[ -](?!{OTHER})[0-9]++)*+",
}
ANY = "|".join(PATTERNS.values())
#: Lengths of the groups that card numbers are printed in, and the first digits that card issuers have.
CARD_GROUPS = ("4-4-4-4", "4-6-5", "4-6-4", "4-4-4-4-3")
ISSUERS = r"^(?:4|5[0-8]|6|3[04-9]|222[1-9]|22[3-9]|2[3-6]|27[01]|2720)"
#: Setting that names the secret key of the pseudonyms.
KEY = "spark.tessera.pseudonym.secret"
#: Formats of dates, as written in the patterns above.
DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """Keyed permutation of the pairs below ``sizes``: a struct of the new ``a`` and ``b``.

    Each round moves one half by a keyed hash of the other, modulo its own size, which can be undone.
    """
    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))

    def turn(state: Column, i: Column) -> Column:
        keyed = lambda other: F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(kind), i, other, F.lit(key)), 256), 1, 15), 16, 10).cast("long")
        moved = lambda half, other, size: F.pmod(half + F.pmod(keyed(other), size), size)
        return F.when(i % 2 == 0, F.struct(moved(state["a"], state["b"], sizes[0].cast("long")).alias("a"), state["b"].alias("b"))).otherwise(
            F.struct(state["a"].alias("a"), moved(state["b"], state["a"], sizes[1].cast("long")).alias("b"))
        )

    return F.aggregate(F.array(*(F.lit(i) for i in range(ROUNDS))), start, turn)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    other = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    new = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, other), (size(half), size(other)), key, kind)
    return F.transform(F.array(new), lambda x: F.concat(F.lpad(x["a"].cast("string"), half, "0"), F.lpad(x["b"].cast("string"), other, "0")))[0]


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a number whose check digit is the last."""
    each = F.split(F.reverse(digits), "(?<=.)(?=.)")
    return F.aggregate(F.transform(each, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))), F.lit(0), lambda s, d: s + d)


def valid_card(digits: Column) -> Column:
    return F.length(digits).between(13, 19) & (luhn_sum(digits) % 10 == 0)


def new_card(digits: Column, key: str) -> Column:
    """Permute all digits but the last, which then is the check digit of the new number."""
    payload = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    return F.transform(F.array(payload), lambda p: F.concat(p, F.pmod(-luhn_sum(F.concat(p, F.lit("0"))), F.lit(10)).cast("string")))[0]


def refill(shape: Column, digits: Column) -> Column:
    """Write ``digits`` over those of ``shape``, which has as many."""
    signs = F.split(shape, "(?<=.)(?=.)")
    state = F.aggregate(
        signs,
        F.struct(F.lit("").alias("out"), F.lit(1).alias("at")),
        lambda s, c: F.when(c.between("0", "9"), F.struct(F.concat(s["out"], F.substring(digits, s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at"))).otherwise(
            F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))
        ),
    )
    return state["out"]


def new_cards(value: Column, key: str) -> Column:
    """Replace the card numbers in a row of digit groups; all other groups stay.

    A candidate has 13 to 19 digits, a right check digit and an issuer's first digits. It is undivided, or grouped as cards are
    with one kind of separator, so that years, scores and rows of tables stay. Where some overlap, an undivided number goes
    first, then the length nearest to 16 digits.
    """

    def candidates(groups: Column, signs: Column) -> Column:
        def run(i: Column, j: Column) -> Column:
            own = F.slice(groups, i + 1, j - i + 1)
            digits, shape = F.array_join(own, ""), F.array_join(F.transform(own, lambda g: F.length(g).cast("string")), "-")
            printed = (i == j) | (shape.isin(*CARD_GROUPS) & (F.size(F.array_distinct(F.slice(signs, i + 1, j - i))) == 1))
            return F.struct((j > i).alias("divided"), F.abs(F.length(digits) - 16).alias("off"), i.alias("i"), j.alias("j"), digits.alias("digits"), printed.alias("printed"))

        last = F.size(groups) - 1
        runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.filter(F.transform(F.sequence(i, F.least(i + 4, last)), lambda j: run(i, j)), lambda c: c["printed"] & c["digits"].rlike(ISSUERS) & valid_card(c["digits"])))
        return F.array_sort(F.flatten(runs))

    def chosen(found: Column) -> Column:
        apart = lambda taken, c: ~F.exists(taken, lambda t: (t["i"] <= c["j"]) & (t["j"] >= c["i"]))
        taken = F.aggregate(found, F.slice(found, 1, 0), lambda taken, c: F.when(apart(taken, c), F.concat(taken, F.array(c))).otherwise(taken))
        return F.array_sort(F.transform(taken, lambda c: F.struct(c["i"].alias("i"), c["j"].alias("j"), c["digits"].alias("digits"))))

    def replaced(groups: Column, cards: Column) -> Column:
        def add(state: Column, c: Column) -> Column:
            start = F.length(F.array_join(F.slice(groups, F.lit(1), c["i"]), " ")) + F.when(c["i"] > 0, 2).otherwise(1)
            size = F.length(c["digits"]) + c["j"] - c["i"]
            new = refill(F.substring(value, start, size), new_card(c["digits"], key))
            return F.struct(F.concat(state["out"], F.substring(value, state["at"], start - state["at"]), new).alias("out"), (start + size).alias("at"))

        return F.aggregate(cards, F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), add, lambda s: F.concat(s["out"], F.substring(value, s["at"], F.length(value))))

    parts = F.struct(F.split(value, "[ -]").alias("groups"), F.regexp_extract_all(value, F.lit("[ -]"), F.lit(0)).alias("signs"))
    return F.transform(F.array(parts), lambda p: F.transform(F.array(chosen(candidates(p["groups"], p["signs"]))), lambda cards: replaced(p["groups"], cards))[0])[0]


def new_date(value: Column, pattern: str, key: str) -> Column:
    """Another date from 1900 to 2099 in the same format; what is no date stays."""
    day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    a, b = DAY_HALVES
    new = feistel(F.floor(day / b), day % b, (F.lit(a), F.lit(b)), key, "date")
    moved = F.transform(F.array(new), lambda x: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (x["a"] * b + x["b"]).cast("int")), pattern))[0]
    return F.coalesce(moved, value)


def new_address(value: Column, key: str) -> Column:
    """Another IPv4 address."""
    part = F.split(value, r"\.")
    number = lambda i: part[i].cast("long") * 256 + part[i + 1].cast("long")
    new = feistel(number(0), number(2), (F.lit(65536), F.lit(65536)), key, "address")
    octets = lambda x: F.concat_ws(".", F.floor(x["a"] / 256), x["a"] % 256, F.floor(x["b"] / 256), x["b"] % 256)
    return F.transform(F.array(new), octets)[0]


def pseudonym(value: Column, key: str) -> Column:
    """What stands for one match of the patterns."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    keyed = F.sha2(F.concat(F.lit(key), F.lower(value)), 256)
    secret = F.substring(F.concat(keyed, F.sha2(keyed, 256)), F.lit(1), F.length(value))
    code = F.regexp_extract(value, r"^\+(?:[0-9]{1,3}(?=[ (]))?", 0)  # the country stays
    matches = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    dates = F.when(value.contains("-"), new_date(value, DATE_FORMATS["-"], key)).when(value.contains("/"), new_date(value, DATE_FORMATS["/"], key)).otherwise(new_date(value, DATE_FORMATS["."], key))
    return (
        F.when(value.contains("@"), F.concat(F.lit("user"), F.substring(keyed, 1, 12), F.lit("@"), F.substring(keyed, 13, 8), F.lit(".example")))
        .when(matches("address"), new_address(value, key))
        .when(matches("date"), dates)
        .when(value.startswith("+"), F.concat(code, refill(F.substring(value, F.length(code) + 1, F.length(value)), permuted_digits(F.substring(digits, F.length(code), F.length(digits)), key, "phone"))))
        .when(value.rlike("[a-f]"), secret)
        .when(value.rlike("[A-F]"), F.upper(secret))
        .when(F.length(digits) >= 13, new_cards(value, key))
        .otherwise(value)
    )


def pseudonymize(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in the column ``text``; all other columns and texts without any stay as they are.

    Emails, IPv4 addresses, dates, international phone numbers, card numbers with a right check digit and long
    hexadecimal secrets are replaced, also next to other numbers. The same ``key`` gives the same pseudonym for the same value anywhere. A null
    text stays null.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0))
    between = F.split(F.col(text), ANY, -1)
    changed = F.array_join(F.flatten(F.zip_with(between, F.transform(found, lambda x: pseudonym(x, key)), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return df.withColumn(text, F.when(F.col(text).rlike("[0-9@]|[A-Fa-f]{24}") & F.col(text).rlike(ANY), changed).otherwise(F.col(text)))


def secret_key(spark: SparkSession) -> str:
    """The key that the setting ``spark.tessera.pseudonym.secret`` names.

    Without it the session gets a random one, so its pseudonyms are linked among each other but can't be repeated later.
    """
    if not spark.conf.get(KEY, None):
        spark.conf.set(KEY, secrets.token_hex(32))
    return spark.conf.get(KEY)


def pseudonymized(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by the session's key, and ``n_chars`` counted anew."""
    return pseudonymize(docs, secret_key(docs.sparkSession)).withColumn("n_chars", F.length("text").cast("long"))


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All rows of the ``documents`` table with their personal data replaced."""
    return pseudonymized(spark.read.parquet(f"{source_dir}/documents.parquet"))
