"""Replace personal data by format-preserving pseudonyms, keyed by a secret.

Phone numbers, payment cards, IP addresses and dates are validated, then permuted within
their own format by a keyed Feistel network: a card number becomes another one of its card network with a right
check digit, a date another date. The permutation has no collisions, so equal values stay
equal and different ones different, in and across documents. E-mail addresses get a keyed name at
``example.com``, since their format has no bound to permute within.

Everything is a column expression; texts are rewritten where they lie, without a shuffle. One
pass finds values of all kinds, so none is taken for a part of another or replaced twice.

Not replaced: dates written otherwise than ``YYYY-MM-DD``, IPv6 addresses, bank account and social security numbers, names
and street addresses.

Nulls and edge cases: a null text stays null with no replacements. Numbers that fail
their check (a wrong check digit, no card network's first digits and length, an impossible date) are left as they are. Digits stick to the
layout of the original, with its spaces, brackets and dashes. A column named ``replaced`` is overwritten;
all others are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orewatch.llm.tables import read

ROUNDS = 6
FIRST_DAY, DAYS = "1900-01-01", (256, 285)  # dates from here on for 256 x 285 days are permuted

NAME = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?<!{NAME}){NAME}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "date": r"(?<!\d)(?:19|20)\d\d-\d\d-\d\d(?!\d)",
    "card": "",  # set below
    # First numbers of country 1, which all have ten digits, then those of any other.
    "phone": r"(?<![\d+])\+(?:1[ -]?(?:\(\d{3}\)|\d{3})[ -]?\d{3}[ -]?\d{4}"
             r"|\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,3})(?!\.?\d)",
}
# First digits and lengths of the card networks.
CARDS = "|".join([
    r"4(?:\d{12}|\d{15}|\d{18})",  # Visa
    r"(?:5[1-5]\d\d|222[1-9]|22[3-9]\d|2[3-6]\d\d|27[01]\d|2720)\d{12}",  # Mastercard
    r"3[47]\d{13}",  # American Express
    r"3(?:0[0-5]|[689]\d)\d{11,16}",  # Diners Club
    r"6(?:011|4[4-9]\d|5\d\d)\d{12,15}",  # Discover
    r"35(?:2[89]|[3-8]\d)\d{12,15}",  # JCB
    r"62\d{14,17}",  # UnionPay
    r"(?:5018|5020|5038|5893|6304|6759|676[1-3])\d{9,15}",  # Maestro
])
NETWORK = 4  # first digits of a card that stay, as they name its network
# Without a country code, phone numbers need brackets, dashes or dots, so that plain numbers are spared.
NATIONAL = (r"(?<![\w+])(?:(?:\([2-9]\d\d\)[ -]?|[2-9]\d\d[.-])[2-9]\d\d[ .-]?\d{4}"
            r"|\(0\d{1,4}\)[ -]?\d{2,4}(?:[ -]?\d{2,4}){1,2})(?![.-]?\w)")
# Country codes have one or two digits if listed here, else three.
COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# A whole run of digit groups, up to a date, address or phone number: the card may be next to other numbers, as its expiry date.
PATTERNS["card"] = (r"(?<!\w)(?=\d(?:[ -]?\d){12})\d++(?!\w)"
                    rf"(?:[ -](?!{PATTERNS['date']}|{PATTERNS['ip']}|{NATIONAL})\d++(?!\w))*+")
ANY = "|".join([NATIONAL, *PATTERNS.values()])


def permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> tuple[Column, Column]:
    """Keyed Feistel permutation of pairs with left below left_size and right below right_size."""
    def mixed(half: Column, turn: int, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(turn), half, left_size, right_size), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 13), 16, 10).cast("long"), size)
    halves = F.array(left.cast("long"), right.cast("long"))
    # Each turn is bound to a one-element array, so its result is computed once and not copied into the next.
    def changed(turn: int):
        if turn % 2:
            return lambda h: F.array((h[0] + mixed(h[1], turn, left_size)) % left_size, h[1])
        return lambda h: F.array(h[0], (h[1] + mixed(h[0], turn, right_size)) % right_size)
    for turn in range(ROUNDS):
        halves = F.transform(F.array(halves), changed(turn))[0]
    return halves[0], halves[1]


def permute_digits(digits: Column, key: str) -> Column:
    """Permute the strings of so many digits, up to 36."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = F.struct(*[c.alias(n) for n, c in zip("ab", permute(
        F.substring(digits, F.lit(1), half).cast("long"), F.substring(digits, half + 1, rest).cast("long"), size(half), size(rest), key))])
    return F.transform(F.array(pair), lambda p: F.concat(
        F.lpad(p.a.cast("string"), half, "0"), F.lpad(p.b.cast("string"), rest, "0")))[0]


def check_digit(payload: Column) -> Column:
    """Luhn check digit of a string of digits."""
    total = F.aggregate(F.transform(F.split(F.reverse(payload), ""), lambda d, i: F.when(
        i % 2 == 0, F.get(F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])), d.cast("int"))).otherwise(d.cast("int"))),
        F.lit(0), lambda a, b: a + b)
    return ((10 - total % 10) % 10).cast("string")


def _lay_out(original: Column, digits: Column) -> Column:
    """The original with its digits replaced in order."""
    place = lambda i: F.length(F.regexp_replace(F.substring(original, F.lit(1), i + 1), r"\D", ""))
    return F.array_join(F.transform(F.split(original, ""), lambda c, i: F.when(
        c.rlike(r"\d"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), "")


def pseudonym(kind: str, value: Column, key: str) -> Column:
    """The value's pseudonym, or null if the value isn't valid."""
    digits = F.regexp_replace(value, r"\D", "")
    if kind == "email":
        return F.concat(F.lit("p"), F.substring(F.sha2(F.concat(F.lit(key), F.lower(value)), 256), 1, 16), F.lit("@example.com"))
    if kind == "ip":
        part = lambda i: F.split(value, r"\.")[i].cast("long")
        pair = F.struct(*[c.alias(n) for n, c in zip("ab", permute(
            part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), key))])
        return F.transform(F.array(pair), lambda p: F.concat_ws(
            ".", F.floor(p.a / 256), p.a % 256, F.floor(p.b / 256), p.b % 256))[0]
    if kind == "date":
        day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
        a, b = permute(F.floor(day / DAYS[1]), day % DAYS[1], F.lit(DAYS[0]), F.lit(DAYS[1]), key)
        return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.date_add(F.lit(FIRST_DAY).cast("date"), (a * DAYS[1] + b).cast("int")).cast("string"))
    if kind == "card":
        payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
        network = F.substring(digits, 1, NETWORK)
        new = F.concat(network, permute_digits(F.substring(payload, F.lit(NETWORK + 1), F.length(payload)), key))
        changed = F.transform(F.array(new), lambda p: _lay_out(value, F.concat(p, check_digit(p))))[0]
        return F.when(check_digit(payload) == F.substring(digits, -1, 1), changed)
    # The country code and the zero that stands for it stay, so a number has one pseudonym in all its layouts.
    country = F.regexp_extract(value, rf"^(?:{COUNTRY}(?:[ -]?\(0\))?|\(0)", 0)
    number = F.substring(value, F.length(country) + 1, F.length(value))
    new = permute_digits(F.regexp_replace(number, r"\D", ""), key)
    return F.concat(country, F.transform(F.array(new), lambda p: _lay_out(number, p))[0])


def replace_cards(run: Column, key: str) -> Column:
    """Struct of a run of digit groups with its cards replaced, null if it has none, and their number.

    From left to right, the longest groups in a row with a network's first digits and a right check digit are a card. Part of a run must
    start with four digits and have no single ones, so that few columns of plain numbers are taken for cards.
    """
    digits = lambda text: F.regexp_replace(text, r"\D", "")
    valid = lambda text: (digits(text).rlike(f"^(?:{CARDS})$") & (text.rlike(r"^[ -]?\d{4,}([ -]\d{2,})*$") | (text == run))
                          & (check_digit(F.substring(digits(text), F.lit(1), F.length(digits(text)) - 1))
                             == F.substring(digits(text), -1, 1)))

    def replaced(groups: Column) -> Column:
        def longest(i: Column) -> Column:
            return F.get(F.filter(F.transform(F.sequence(F.lit(19), F.lit(1), F.lit(-1)), lambda n: F.array_join(
                F.slice(groups, i + 1, n), "")), valid), F.lit(0))

        def following(done: Column, i: Column) -> Column:
            group = F.get(groups, i)
            fresh = F.transform(F.array(longest(i)), lambda card: F.struct(
                (F.coalesce(F.length(card), F.length(group)) - F.length(group)).alias("covered"),
                F.concat(done.text, F.coalesce(pseudonym("card", card, key), group)).alias("text"),
                (done.cards + card.isNotNull().cast("int")).alias("cards")))[0]
            return F.when(done.covered > 0, F.struct((done.covered - F.length(group)).alias("covered"), done.text.alias("text"),
                                                     done.cards.alias("cards"))).otherwise(fresh)
        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1), F.struct(
            F.lit(0).alias("covered"), F.lit("").alias("text"), F.lit(0).alias("cards")), following)
    return F.transform(F.transform(F.array(F.regexp_extract_all(run, F.lit(r"[ -]?\d+"), F.lit(0))), replaced), lambda r: F.struct(
        F.when(r.cards > 0, r.text).alias("new"), r.cards.alias("count")))[0]


def kind_of(value: Column) -> Column:
    """Which of the patterns a match of ``ANY`` belongs to."""
    return (F.when(value.contains("@"), "email").when(value.startswith("+") | value.rlike(f"^{NATIONAL}$"), "phone").when(value.contains("."), "ip")
            .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), "date").otherwise("card"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with ``text`` rewritten, and ``replaced``: how many values of each kind were."""
    def replacement(value: Column) -> Column:
        kind, new = kind_of(value), F.lit(None).cast("string")
        for name in [name for name in PATTERNS if name != "card"]:
            new = F.when(kind == name, pseudonym(name, value, key)).otherwise(new)
        single = F.transform(F.array(new), lambda n: F.struct(n.alias("new"), n.isNotNull().cast("int").alias("count")))[0]
        return F.transform(F.array(F.when(kind == "card", replace_cards(value, key)).otherwise(single)), lambda r: F.struct(
            kind.alias("kind"), value.alias("old"), r.new.alias("new"), r["count"].alias("count")))[0]

    found = F.transform(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)), replacement)
    # Text between the values, each followed by its value's pseudonym; the last has none.
    joined = F.array_join(F.zip_with(F.split("text", ANY), "replaced", lambda gap, value: F.concat(
        gap, F.coalesce(value.new, value.old, F.lit("")))), "")
    count = lambda kind: F.coalesce(F.aggregate("replaced", F.lit(0), lambda total, v: total + F.when(
        v.kind == kind, v["count"]).otherwise(0)), F.lit(0)).cast("long").alias(kind)
    return (docs.withColumn("replaced", F.when(F.col("text").rlike(ANY), found))
            .withColumn("text", F.when(F.col("replaced").isNotNull(), joined).otherwise(F.col("text")))
            .withColumn("replaced", F.struct(*map(count, PATTERNS))))


def pseudonymized_documents(spark: SparkSession, tables_dir: str, key: str = "orewatch") -> DataFrame:
    """Every document's text with pseudonyms, and the number of values replaced by kind. Pass a secret key in production."""
    found = replace_personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"), key)
    return found.select("doc_id", "text", *[F.col(f"replaced.{kind}").alias(f"n_{kind}") for kind in PATTERNS])
