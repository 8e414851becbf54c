"""Format-preserving pseudonyms for personal data in texts, in DataFrame functions only.

Every value is permuted within its own format by a keyed Feistel network: a card number
becomes another valid card number, a date another date. Equal values get equal pseudonyms in
all documents, so links between documents survive; the key decides which.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.workspace import read_documents

KEY_SETTING = "spark.lakeshore.pseudonymKey"
ROUNDS = 6
# Days from 1900-01-01 to 2099-12-31: 73,049 = 17 x 4,297.
FIRST_DAY, LAST_DAY, DAY_SIDES = "1900-01-01", "2099-12-31", (17, 4297)

# First letter and size of the alphabets, other than ASCII, that letters are turned within. Each
# has letters of one case.
ALPHABETS = [
    (0x00E0, 23), (0x00F8, 7), (0x00C0, 23), (0x00D8, 7),  # Latin-1, around the signs for times and divided
    (0x03B1, 25), (0x0391, 17), (0x03A3, 7),               # Greek
    (0x0430, 32), (0x0410, 32), (0x0450, 16), (0x0400, 16),  # Cyrillic
    (0x0561, 38), (0x0531, 38),                            # Armenian
    (0x05D0, 27), (0x0620, 32), (0x0641, 10),              # Hebrew, Arabic
    (0x0905, 53), (0x0E01, 46), (0x10D0, 43),              # Devanagari, Thai, Georgian
    (0x3041, 86), (0x30A1, 90),                            # Hiragana, Katakana
    (0x4E00, 20992), (0xAC00, 11172),                      # Chinese characters, Hangul
]
# Month-first dates that can't be read day first: days 13 and later of a common year.
LATE_DAYS = [f"{month:02}/{day:02}" for month, days in enumerate(
    (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31), 1) for day in range(13, days + 1)]

EMAIL = r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
SECRET = r"[0-9a-fA-F]{32,}+"
IBAN = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
_HEX = r"[0-9a-fA-F]{1,4}"
# All eight groups, or fewer around a double colon, with a digit in them.
IP6 = (rf"(?:{_HEX}:){{7}}{_HEX}"
       rf"|(?=[a-fA-F:]*\d)(?:{_HEX}(?::{_HEX}){{0,6}})?::(?:{_HEX}(?::{_HEX}){{0,6}})?")
IP = r"(?:\d{1,3}\.){3}\d{1,3}"
DATE = r"\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4}"
CARD = r"\d(?:[ -]?\d){12,18}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
# Groups of digits of which a card may be a part; a date or telephone number ends them.
_NO_OTHER = rf"(?!(?:{DATE}|{SOCIAL}|\d{{3}}[ -]\d{{3}}[ -]\d{{4}})(?!\d))"
_GROUP = (_NO_OTHER + r"\d++(?![\p{L}\p{N}]|[.,]\d)")
DIGIT_RUN = rf"{_GROUP}(?:[ -]{_GROUP})*+(?<=\d{r'[ -]?\d' * 12})"
# Inside a longer run, all groups of a card but the last have three digits or more.
CARD_PART = r"^(?=\d(?:[ -]?\d){12,18}$)(?:\d{3,}[ -])*\d+$"
USUAL_CARD = r"^(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})$"
# Area codes start with 0 where no country code stands before them.
NATIONAL = r"\(?0\d{1,4}\)?[ /-]\d{3,8}(?:[ -]\d{2,5}){0,2}|0\d(?:[ .-]\d{2}){4}"
PHONE = NATIONAL + r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}"
# A value starts and ends at the edge of a word or number.
VALUES = (rf"(?<![\p{{L}}\p{{N}}._%+-]){EMAIL}"
          rf"|(?<![\p{{L}}\p{{N}}])(?<!\d[.,-])"
          rf"(?:{SECRET}|{IBAN}|{IP6}|{IP}|{DATE}|{SOCIAL}|{DIGIT_RUN}|{_NO_OTHER}{CARD}|{PHONE})(?![\p{{L}}\p{{N}}]|[.,-]\d)")


def _keyed(key: Column, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, *parts), 256)


def _number(hashed: Column, start: int | Column, digits: int) -> Column:
    """A number from some hexadecimal digits of a hash."""
    return F.conv(F.substr(hashed, F.lit(start), F.lit(digits)), 16, 10).cast("long")


def _characters(text: Column) -> Column:
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text)))
    return F.transform(F.coalesce(places, F.array().cast("array<int>")),
                       lambda i: F.substr(text, i, F.lit(1)))


def _shift(text: Column, hashed: Column, letters: int, wide: bool) -> Column:
    """Turn each ASCII digit and letter, or if `wide` every letter, within its own alphabet."""
    def turned(c: Column, i: Column) -> Column:
        by = _number(hashed, i * 4 % 60 + 1, 4)
        code = F.ascii(c)
        turn = lambda first, size: F.char(first + (code - first + by) % size)
        other = c
        if wide:
            alphabets = F.array(*[F.struct(F.lit(a).alias("first"), F.lit(n).alias("size")) for a, n in ALPHABETS])
            own = F.filter(alphabets, lambda x: code.between(x["first"], x["first"] + x["size"] - 1))
            other = F.coalesce(F.get(F.transform(own, lambda x: F.decode(F.unhex(F.lpad(F.hex(
                x["first"] + (code - x["first"] + by) % x["size"]), 4, "0")), "UTF-16BE")), F.lit(0)), c)
            other = F.when(code > 127, other).otherwise(c)
        return (F.when(code.between(48, 57), turn(48, 10))
                .when(code.between(97, 96 + letters), turn(97, letters))
                .when(code.between(65, 64 + letters), turn(65, letters)).otherwise(other))
    return F.array_join(F.transform(_characters(text), turned), "")


def permuted_text(text: Column, key: Column, tweak: Column, letters: int = 26, wide: bool = False) -> Column:
    """A keyed permutation of the texts of one length and layout.

    The halves take turns: one is shifted by a hash of the other. Digits stay digits, letters
    stay letters of the same case, and all other characters stay where they are.
    """
    middle = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), middle).alias("a"),
                     F.substr(text, middle + 1, F.length(text)).alias("b"))

    def turn(halves: Column, i: Column) -> Column:
        a, b = halves["a"], halves["b"]
        odd = i % 2 == 1
        hashed = _keyed(key, tweak, i.cast("string"), F.when(odd, b).otherwise(a))
        moved = _shift(F.when(odd, a).otherwise(b), hashed, letters, wide)
        return F.struct(F.when(odd, moved).otherwise(a).alias("a"),
                        F.when(odd, b).otherwise(moved).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                       lambda halves: F.concat(halves["a"], halves["b"]))


def permuted_number(number: Column, sides: tuple[int, int], key: Column, tweak: str) -> Column:
    """A keyed permutation of the numbers below the product of two sides."""
    start = F.struct(F.floor(number / sides[1]).cast("long").alias("a"),
                     (number % sides[1]).cast("long").alias("b"))

    def turn(halves: Column, i: Column) -> Column:
        a, b = halves["a"], halves["b"]
        odd = i % 2 == 1
        by = _number(_keyed(key, F.lit(tweak), i.cast("string"),
                            F.when(odd, b).otherwise(a).cast("string")), 1, 12)
        return F.struct(F.when(odd, (a + by) % sides[0]).otherwise(a).alias("a"),
                        F.when(odd, b).otherwise((b + by) % sides[1]).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(2 * ROUNDS)), start, turn,
                       lambda halves: halves["a"] * sides[1] + halves["b"])


def check_sum(digits: Column) -> Column:
    """Luhn sum of a digit string, counted from its right end."""
    places = F.transform(F.reverse(_characters(digits)), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(
            c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda total, x: total + x)


def _card(value: Column, key: Column) -> Column:
    """Another valid card number in the same layout."""
    body = permuted_text(F.substr(value, F.lit(1), F.length(value) - 1), key, F.lit("card"))
    partial = check_sum(F.concat(F.regexp_replace(body, "[ -]", ""), F.lit("0")))
    return F.concat(body, ((10 - partial % 10) % 10).cast("string"))


def _let(value: Column, body) -> Column:
    """`body` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _card_at(groups: Column, i: Column) -> Column:
    """The card number that starts at a digit group, in a usual layout if possible, or null."""
    parts = F.transform(F.sequence(F.lit(1), F.lit(7)), lambda n: F.regexp_replace(
        F.array_join(F.slice(groups, i + 1, n), ""), "[ -]$", ""))
    valid = F.filter(parts, lambda part: part.rlike(CARD_PART) & (
        check_sum(F.regexp_replace(part, "[ -]", "")) % 10 == 0))
    return F.array_max(F.transform(valid, lambda part: F.struct(
        part.rlike(USUAL_CARD).alias("usual"), F.size(F.split(part, "[ -]")).alias("groups"),
        part.alias("text"))))


def _cards_inside(run: Column, key: Column) -> Column:
    """A run of digit groups with the card numbers in it replaced; other groups stay."""
    def replaced(groups: Column, cards: Column) -> Column:
        def take(state: Column, i: Column) -> Column:
            card = F.get(cards, i)
            within = F.slice(cards, i + 2, card["groups"] - 1)
            better = ~card["usual"] & F.exists(within, lambda c: F.coalesce(c["usual"], F.lit(False)))
            return F.when(card.isNotNull() & (i >= state["next"]) & ~better, F.struct(
                (i + card["groups"]).alias("next"), F.array_append(state["found"], F.struct(
                    state["next"].alias("after"), i.alias("at"))).alias("found"))).otherwise(state)

        def joined(state: Column) -> Column:
            text = lambda start, n: F.array_join(F.slice(groups, start + 1, n), "")
            def piece(place: Column) -> Column:
                card = F.get(cards, place["at"])
                old = text(place["at"], card["groups"])
                return F.concat(text(place["after"], place["at"] - place["after"]),
                                _card(card["text"], key),
                                F.substr(old, F.length(card["text"]) + 1, F.lit(1)))
            return F.concat(F.array_join(F.transform(state["found"], piece), ""),
                            text(state["next"], F.size(groups)))

        start = F.struct(F.lit(0).alias("next"),
                         F.array().cast("array<struct<after:int,at:int>>").alias("found"))
        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1), start, take, joined)

    return _let(F.regexp_extract_all(run, F.lit(r"\d+[ -]?"), F.lit(0)), lambda groups: _let(
        F.transform(groups, lambda _, i: _card_at(groups, i)),
        lambda cards: replaced(groups, cards)))


def _address(value: Column, key: Column) -> Column:
    parts = F.split(value, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p.cast("long"))
    moved = permuted_number(number, (65536, 65536), key, "ip")
    return F.concat_ws(".", *[(F.floor(moved / 256 ** k) % 256).cast("string")
                              for k in (3, 2, 1, 0)])


def _date(value: Column, layout: str, key: Column) -> Column | None:
    day = F.try_to_timestamp(value, F.lit(layout)).cast("date")
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    moved = permuted_number(number.cast("long"), DAY_SIDES, key, "date").cast("int")
    inside = day.between(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date"))
    return F.when(inside, F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), moved), layout))


def _late_date(value: Column, key: Column) -> Column:
    """Another month-first date with a day after the 12th, so that no day-first date has it too."""
    year = F.substr(value, F.lit(7), F.lit(4)).try_cast("long")
    days = F.array(*map(F.lit, LATE_DAYS))
    day = F.array_position(days, F.substr(value, F.lit(1), F.lit(5)))
    moved = permuted_number((year - 1900) * len(LATE_DAYS) + day - 1, (200, len(LATE_DAYS)), key, "late")
    leap = permuted_number(F.floor((year - 1904) / 4), (7, 7), key, "leap")
    return F.when(year.between(1900, 2099), F.when(day > 0, F.concat(
        F.element_at(days, (moved % len(LATE_DAYS)).cast("int") + 1), F.lit("/"),
        (1900 + F.floor(moved / len(LATE_DAYS))).cast("string")))
        .when(value.startswith("02/29/") & (year % 4 == 0) & (year != 1900),
              F.concat(F.lit("02/29/"), (1904 + 4 * leap).cast("string"))))


def _remainder(text: Column) -> Column:
    """Of the number that an account number stands for, letters as 10 to 35, divided by 97."""
    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97
    return F.aggregate(_characters(F.replace(text, F.lit(" "), F.lit(""))), F.lit(0), add)


def _account(value: Column, key: Column) -> Column:
    """An IBAN of the same country and layout with right check digits."""
    country = F.substr(value, F.lit(1), F.lit(2))
    body = permuted_text(F.substr(value, F.lit(5), F.length(value)), key, F.concat(F.lit("iban"), country))
    check = 98 - _remainder(F.concat(body, country, F.lit("00")))
    return F.concat(country, F.lpad(check.cast("string"), 2, "0"), body)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one matched value; a value that fails its check stays as it is."""
    is_a = lambda pattern: value.rlike(f"^(?:{pattern})$")
    digits = F.regexp_replace(value, r"\D", "")
    at = F.instr(value, "@")
    domain = F.substr(value, at, F.length(value))
    octets = F.forall(F.split(value, r"\."), lambda p: p.cast("int") <= 255)
    dates = F.coalesce(*[_date(value, layout, key) for layout in
                         ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy")], _late_date(value, key), value)
    name = F.substr(value, F.lit(1), at - 1)
    # Names in scripts without an alphabet above have no letter to turn.
    new_name = _let(permuted_text(name, key, F.lower(domain), wide=True), lambda new: F.when(
        (new == name) & name.rlike(r"\p{L}") & ~name.rlike("[a-zA-Z0-9]"),
        F.substr(_keyed(key, name, F.lower(domain)), F.lit(1), F.lit(16))).otherwise(new))
    account = F.concat(F.substr(value, F.lit(5), F.length(value)), F.substr(value, F.lit(1), F.lit(4)))
    # Two letters and digits before a card number look like an account number, too.
    start = F.regexp_extract(value, r"^(?:[A-Z]{2}\d{2} ?)?", 0)
    rest = F.substr(value, F.length(start) + 1, F.length(value))
    return (F.when(at > 0, F.concat(new_name, domain))
            .when(is_a(IBAN) & ~is_a(SECRET) & (_remainder(account) == 1), _account(value, key))
            .when(is_a(IP6), permuted_text(value, key, F.lit("ip6"), 6))
            .when(is_a(IP), F.when(octets, _address(value, key)).otherwise(value))
            .when(is_a(DATE), dates)
            .when(is_a(SOCIAL), permuted_text(value, key, F.lit("social")))
            .when(is_a(CARD) & (check_sum(digits) % 10 == 0), _card(value, key))
            .when(is_a(r"\d+(?:[ -]\d++)++|[A-Z]{2}\d{2} ?\d+(?: \d++)*+") & (F.length(digits) > 13),
                  F.concat(start, _cards_inside(rest, key)))
            .when(is_a(SECRET) & ~is_a(r"\d+"), permuted_text(value, key, F.lit("secret"), 6))
            .when(is_a(PHONE) & F.length(digits).between(8, 15), F.concat(
                F.regexp_extract(value, r"^(?:\+\d|\(?0)?", 0),
                permuted_text(F.regexp_replace(value, r"^(?:\+\d|\(?0)", ""), key, F.lit("phone"))))
            .otherwise(value))


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replace the personal values of a text column; all other columns stay.

    Covers e-mail addresses, IPv4 and IPv6 addresses, dates from 1900 to 2099, IBANs and card
    numbers with right check digits, cards also next to other numbers, social security numbers,
    international and national telephone numbers, and hexadecimal secrets. The text around the values stays as it is, and so do null and empty texts.
    """
    text, secret = F.col(column), F.lit(key)
    found = F.regexp_extract_all(text, F.lit(VALUES), F.lit(0))
    around = F.split(text, VALUES, -1)
    new = F.transform(found, lambda value: pseudonym(value, secret))
    joined = F.array_join(F.zip_with(around, new, lambda a, b: F.concat(
        a, F.coalesce(b, F.lit("")))), "")
    return docs.withColumn(column, F.when(text.rlike("[0-9@]"), joined).otherwise(text))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that the session sets, or else a new one, which links no other run's texts."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents of a source folder with pseudonyms in place of personal data."""
    return pseudonymize(read_documents(spark, source_dir), pseudonym_key(spark))
